"""Data quality metrics for the order line feed: volume, rejects and defaulted discounts by arrival date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginmill.functions.money import percent
from marginmill.operators.cleansing import get_cleansing_rules
from marginmill.schemas import ORDER_LINES, RECEIVED_AT, Source
from marginmill.scratch import materialize
from marginmill.session import overridden
from marginmill.sources.batch_table import BatchTable
from marginmill.streaming.base import StreamJob

_COUNT_COLUMNS = (
    "row_count",
    "missing_value_rows",
    "oversize_rows",
    "defaulted_discounts",
)

# Regardless of feed volume, the state is one row per day, updated from partial aggregates.
_STATE_PARTITIONS = 4


def _get_latest_counts(updates_df: DataFrame) -> DataFrame:
    """Return each day's latest counts. Counts never decrease, so the maximum is the latest."""
    return updates_df.groupBy("received_day").agg(
        *[F.max(name).alias(name) for name in _COUNT_COLUMNS]
    )


class FeedQuality(StreamJob):
    """A streaming aggregation that writes updated daily counts after each batch. Counts include duplicates."""

    sources = (ORDER_LINES,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = ", ".join(
            ["received_day date", *[f"{name} bigint" for name in _COUNT_COLUMNS]]
        )
        self.days = BatchTable(
            spark, f"{root}/feed_quality", schema, ["received_day"], _get_latest_counts
        )

    def start(
        self, feeds: Mapping[Source, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
        ):
            return super().start(feeds, trigger_interval)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reason = F.col("reason")
        return (
            stream_df.withColumn(
                "reason", get_cleansing_rules(stream_df, ORDER_LINES).reason
            )
            .groupBy(F.col(RECEIVED_AT).cast("date").alias("received_day"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(reason == "missing_value").alias("missing_value_rows"),
                F.count_if(reason == "oversize").alias("oversize_rows"),
                F.count_if(reason.isNull() & F.isnull("discount_percent")).alias(
                    "defaulted_discounts"
                ),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: sorting samples its input, which would update the streaming state twice.
        self.days.write(batch_id, materialize(batch_df))

    def result(self) -> DataFrame:
        rejected_count = F.col("missing_value_rows") + F.col("oversize_rows")
        return self.days.read().withColumn(
            "reject_pct", percent(rejected_count, "row_count")
        )
