"""The landing zone: raw extracts stored unmodified, partitioned by source and month of arrival."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.errors import DataError
from marginmill.files import Journal
from marginmill.functions.dates import month_label
from marginmill.operators.joins import union_all
from marginmill.schemas import RECEIVED_AT, Source
from marginmill.session import run_concurrently
from marginmill.sources.extracts import Extracts

log = logging.getLogger(__name__)


def _with_batch_id(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("batch_id", month_label(F.col(RECEIVED_AT).cast("date")))


def _compute_batch_checksums(batched_df: DataFrame) -> dict[str, tuple]:
    """Return an order-independent checksum for each batch: its row count and the sum of its row hashes."""
    hash_inputs = [
        expr for name in batched_df.columns for expr in (F.isnull(name), F.col(name))
    ]
    checksum = F.struct(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    )
    return dict(batched_df.groupBy("batch_id").agg(checksum).collect())


@dataclass(frozen=True)
class LandingZone:
    """Append-only storage for raw extracts. A batch is immutable once committed to its source's journal.

    Late-arriving rows for a landed month are written to supplements, which are also immutable. Uncommitted
    output from an interrupted run is invisible to readers and is overwritten when its rows are ingested again.
    """

    spark: SparkSession
    root: str

    def path(self, source: Source) -> str:
        return f"{self.root}/{source.name}"

    def _journal(self, source: Source) -> Journal:
        return Journal(self.spark, f"{self.root}/journal/{source.name}")

    def batches(self, source: Source) -> dict[str, int]:
        """Return the row count of each landed batch, keyed by batch ID (yyyy-MM)."""
        return {
            batch: count
            for record in self._journal(source).records()
            for batch, count in record["batches"].items()
        }

    def land_source(self, source: Source, raw_df: DataFrame) -> list[str]:
        """Write the batches of ``raw_df`` that haven't landed yet and return their IDs."""
        batched_df = _with_batch_id(raw_df)
        incoming_counts = dict(batched_df.groupBy("batch_id").count().collect())
        landed_counts = self.batches(source)
        if None in incoming_counts:
            raise DataError(
                f"{incoming_counts[None]} rows of {source.name} have no {RECEIVED_AT}, and so belong to no batch"
            )
        if changed := sorted(
            batch
            for batch, count in incoming_counts.items()
            if landed_counts.get(batch, count) != count
        ):
            log.warning(
                "%s: batches %s have landed with other rows, and stay as they are",
                source.name,
                changed,
            )
        new_batches = {
            batch: count
            for batch, count in incoming_counts.items()
            if batch not in landed_counts
        }
        if new_batches:
            writer = batched_df.filter(F.col("batch_id").isin(*new_batches)).write.mode(
                "overwrite"
            )
            writer.option("partitionOverwriteMode", "DYNAMIC").partitionBy(
                "batch_id"
            ).parquet(self.path(source))
            self._journal(source).append(batches=new_batches)
        return sorted(new_batches)

    def land(self, extracts: Extracts) -> None:
        run_concurrently(
            self.spark, lambda extract: self.land_source(*extract), extracts.items()
        )

    def read(self, source: Source) -> DataFrame:
        """Read a source's committed batches, including the ``batch_id`` column."""
        batch_ids = list(self.batches(source))
        paths = [self.path(source)] if batch_ids else []
        df = self.spark.read.schema(f"{source.raw_schema}, batch_id string").parquet(
            *paths
        )
        return df.filter(F.col("batch_id").isin(batch_ids))

    def _supplements(self, source: Source) -> Journal:
        return Journal(self.spark, f"{self.root}/journal/{source.name}/supplements")

    def _supplement_path(self, source: Source, supplement_id: int) -> str:
        return f"{self.root}/supplements/{source.name}/{supplement_id}"

    def _supplement(
        self, source: Source, incoming_df: DataFrame, landed_df: DataFrame
    ) -> None:
        if missing_counts := dict(
            landed_df.exceptAll(incoming_df).groupBy("batch_id").count().collect()
        ):
            raise DataError(
                f"the extract of {source.name} lacks rows that have landed; by month: {missing_counts}"
            )
        supplement_id = len(self._supplements(source).records())
        incoming_df.exceptAll(landed_df).write.mode("overwrite").parquet(
            self._supplement_path(source, supplement_id)
        )
        self._supplements(source).append(number=supplement_id)

    def catch_up(self, source: Source, raw_df: DataFrame) -> None:
        """Ingest ``raw_df`` incrementally: new months as batches, and late-arriving rows as a supplement.

        Every month present in ``raw_df`` must be complete. Landed rows can't be deleted, so a month that is
        missing any of them raises ``DataError``.
        """
        landed_df = self.read_with_supplements(source)
        landed_months = list(self.batches(source))
        incoming_df = _with_batch_id(raw_df).select(landed_df.columns)
        has_landed = F.col("batch_id").isin(landed_months).eqNullSafe(True)
        if landed_months:
            landed_checksums = _compute_batch_checksums(landed_df)
            incoming_checksums = _compute_batch_checksums(
                incoming_df.filter(has_landed)
            )
            if changed := [
                month
                for month, checksum in incoming_checksums.items()
                if checksum != landed_checksums.get(month)
            ]:
                self._supplement(
                    source,
                    *[
                        df.filter(F.col("batch_id").isin(changed))
                        for df in (incoming_df, landed_df)
                    ],
                )
        self.land_source(source, incoming_df.filter(~has_landed))

    def read_with_supplements(self, source: Source) -> DataFrame:
        paths = [
            self._supplement_path(source, record["number"])
            for record in self._supplements(source).records()
        ]
        landed_df = self.read(source)
        return (
            landed_df.union(self.spark.read.schema(landed_df.schema).parquet(*paths))
            if paths
            else landed_df
        )

    def manifest(self, sources: Iterable[Source]) -> DataFrame:
        """Compute the row count and arrival time range of each landed batch from its data files."""
        arrivals_df = union_all(
            self.read(source).select(
                F.lit(source.name).alias("source_name"), "batch_id", RECEIVED_AT
            )
            for source in sources
        )
        return arrivals_df.groupBy("source_name", "batch_id").agg(
            F.count("*").alias("row_count"),
            F.min(RECEIVED_AT).alias("first_received"),
            F.max(RECEIVED_AT).alias("last_received"),
        )
