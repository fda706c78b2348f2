"""The end-to-end refresh pipeline, from extracts to dashboard files, in five resumable stages."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.errors import DataError
from marginmill.files import Journal
from marginmill.jobs import checks, views
from marginmill.jobs.exports import export_marts
from marginmill.jobs.landing import LandingZone
from marginmill.jobs.load import load_warehouse
from marginmill.schemas import WAREHOUSE_SOURCES, Source
from marginmill.scratch import overwrite_table
from marginmill.session import run_concurrently, create_literal_df, disk_saving_mode
from marginmill.sources.extracts import Extracts
from marginmill.sources.warehouse import FACT, Warehouse

log = logging.getLogger(__name__)

STAGES = ("land", "load", "validate", "publish", "export")


class RefreshRun:
    """A single run of the refresh pipeline under ``root``. Reusing a ``run_id`` resumes that run.

    Each stage is recorded on completion and is safe to retry if interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts,
        root: str,
        run_id: str,
        database: str | None = None,
    ):
        self.spark = spark
        self.extracts = extracts
        self.database = database
        self.landing = LandingZone(spark, f"{root}/landing")
        self.warehouse_root = f"{root}/warehouse"
        self.export_root = f"{root}/exports"
        self.report_path = f"{root}/runs/{run_id}/validation"
        self._journal = Journal(spark, f"{root}/runs/{run_id}/stages")

    def run(self, stop_after: str = STAGES[-1]) -> bool:
        """Run the pending stages through ``stop_after``. Return False if validation blocks the run."""
        handlers = dict(
            zip(
                STAGES,
                (self._land, self._load, self._validate, self._publish, self._export),
            )
        )
        completed = {record["stage"]: record for record in self._journal.records()}
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            if stage not in completed:
                with disk_saving_mode(self.spark):
                    completed[stage] = handlers[stage]()
                self._journal.append(stage=stage, **completed[stage])
                log.info("finished %s: %d items", stage, completed[stage]["items"])
            if blockers := completed[stage].get("blockers"):
                log.error("nothing is published or exported, because of %s", blockers)
                return False
        if "publish" in completed:
            self._warehouse().register()
        return True

    def status(self) -> DataFrame:
        """Return one status row per stage: ``done`` (with its item count), ``blocked`` or ``pending``."""
        records = self._journal.records()
        completion_counts = Counter(record["stage"] for record in records)
        item_counts = {record["stage"]: record["items"] for record in records}
        incomplete_status = (
            "blocked"
            if any(record.get("blockers") for record in records)
            else "pending"
        )
        rows = [
            (
                stage_no,
                stage,
                "done" if stage in item_counts else incomplete_status,
                completion_counts[stage],
                item_counts.get(stage),
            )
            for stage_no, stage in enumerate(STAGES, start=1)
        ]
        schema = "stage_no int, stage_name string, status string, times_completed int, item_count bigint"
        return create_literal_df(self.spark, rows, schema)

    def _warehouse(self) -> Warehouse:
        return Warehouse.current(self.spark, self.warehouse_root)

    def _land(self) -> dict:
        def land_and_count(source: Source) -> int:
            self.landing.catch_up(source, self.extracts[source])
            return self.landing.read_with_supplements(source).count()

        return {
            "items": sum(run_concurrently(self.spark, land_and_count, self.extracts))
        }

    def _load(self) -> dict:
        landed_dfs = {
            source: self.landing.read_with_supplements(source)
            for source in WAREHOUSE_SOURCES
        }
        return {
            "items": load_warehouse(self.spark, landed_dfs, self.warehouse_root)
            .table(FACT)
            .count()
        }

    def _validate(self) -> dict:
        warehouse = self._warehouse()
        standard_results = checks.validate(
            warehouse,
            {source: self.landing.path(source) for source in WAREHOUSE_SOURCES},
        )
        extra_checks = [
            check
            for check in checks.BLOCKING_CHECKS
            if check not in checks.VALIDATION_CHECKS
        ]
        results = standard_results + checks.run_checks(warehouse, extra_checks)
        overwrite_table(checks.report(self.spark, results), self.report_path)
        blocking_keys = {(check.name, check.target) for check in checks.BLOCKING_CHECKS}
        blockers = [
            failure
            for failure in checks.failures(results)
            if (failure.check_name, failure.target) in blocking_keys
        ]
        if inconclusive_targets := [
            failure.target
            for failure in blockers
            if isinstance(failure, checks.Inconclusive)
        ]:
            raise DataError(
                f"the checks of {', '.join(inconclusive_targets)} could not run; start this run again to retry them"
            )
        return {"items": len(checks.failures(standard_results)), "blockers": blockers}

    def _publish(self) -> dict:
        return {"items": len(views.deploy_views(self._warehouse(), self.database))}

    def _export(self) -> dict:
        manifest_df = export_marts(
            self.spark,
            views.get_or_build_views(self._warehouse(), views.MARTS),
            self.export_root,
        )
        return {
            "items": manifest_df.filter(F.col("file_format") == "parquet")
            .agg(F.sum("row_count"))
            .first()[0]
        }
