"""End-to-end jobs over a directory of extracts. Each returns a report based on its persisted output."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.jobs import exports, views
from marginmill.jobs.landing import LandingZone
from marginmill.jobs.month_close import restate_months
from marginmill.jobs.refresh import RefreshRun
from marginmill.operators.joins import union_all
from marginmill.plans.warehouse import DEFAULT_CUTOFF
from marginmill.schemas import ALL_SOURCES
from marginmill.scratch import scratch_path, scratch_scope
from marginmill.session import create_literal_df, disk_saving_mode
from marginmill.sources.extracts import read_extracts, split_at_cutoff
from marginmill.sources.jdbc import (
    DEFAULT_BATCH_SIZE,
    URL_CONF_KEY,
    Database,
    embedded_database,
)
from marginmill.sources.warehouse import Warehouse
from marginmill.star import Star


def raw_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the six extracts by arrival month and return the batch manifest. Landing them again is a no-op."""
    landing_zone = LandingZone(spark, target or scratch_path(spark, "landing"))
    extracts = read_extracts(spark, data_dir, ALL_SOURCES)
    landing_zone.land(extracts)
    landing_zone.land(extracts)
    return landing_zone.manifest(ALL_SOURCES)


def month_close_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None, close_day: int = 6
) -> DataFrame:
    """Write a snapshot of each month's totals at close, and the lines that have since restated them."""
    return restate_months(
        read_extracts(spark, data_dir),
        target or scratch_path(spark, "closes"),
        close_day,
    )


def source_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the five cleaned sources as CSV, and return all records read back from the files."""
    staged = Star.read(spark, data_dir).staging
    exported = exports.export_sources(
        spark, staged, target or scratch_path(spark, "sources")
    )
    return union_all(
        records.select(
            F.lit(source.name).alias("source_name"),
            F.col(source.key).alias("record_id"),
            F.concat_ws("|", *records.columns).alias("record_text"),
        )
        for source, records in exported.items()
    )


def mart_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the seven marts as CSV and Parquet, and return their manifest."""
    target = target or scratch_path(spark, "marts")
    with scratch_scope(spark), disk_saving_mode(spark):
        marts = views.build_views(
            views.ViewInputs.from_star(Star.read(spark, data_dir)), views.MARTS
        )
        return exports.export_marts(spark, marts, target)


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "first"
) -> DataFrame:
    """Run a refresh through the load stage, resume it to completion, and return the status of each stage."""
    extracts = read_extracts(spark, data_dir)
    root = target or scratch_path(spark, "refresh")
    RefreshRun(spark, extracts, root, run_id).run(stop_after="load")
    resumed_run = RefreshRun(spark, extracts, root, run_id)
    resumed_run.run()
    return resumed_run.status()
