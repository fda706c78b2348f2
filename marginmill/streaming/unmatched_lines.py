"""Alerts on order lines whose header doesn't arrive within the grace period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators.cleansing import get_valid_rows
from marginmill.schemas import ORDER_LINES, ORDERS, RECEIVED_AT
from marginmill.sources.batch_table import BatchTable
from marginmill.streaming.base import StreamJob, get_source_rows

_DELIVERY_KEY = ("order_line_id", "order_id", RECEIVED_AT)
_ALERT_SCHEMA = f"order_line_id string, order_id string, {RECEIVED_AT} timestamp_ntz, is_cleared boolean"


def _get_first_arrivals(headers: DataFrame) -> DataFrame:
    return headers.groupBy("order_id").agg(F.min("header_at").alias("header_at"))


def _get_open_alerts(changes_df: DataFrame) -> DataFrame:
    """Return alerts that were never cleared. Clearing is final because a matched delivery stays matched."""
    return (
        changes_df.groupBy(*_DELIVERY_KEY)
        .agg(F.bool_or("is_cleared").alias("is_cleared"))
        .filter("NOT is_cleared")
    )


class UnmatchedLines(StreamJob):
    """Tracks an alert for each line delivery that has no header timestamped at most ``grace_hours`` later.

    An alert is raised as soon as a line arrives without a matching header, and is cleared if any later
    batch contains a header whose timestamp meets the deadline.
    """

    sources = (ORDERS, ORDER_LINES)

    def __init__(self, spark: SparkSession, root: str, grace_hours: int = 24):
        super().__init__(spark, root)
        self.grace_hours = grace_hours
        schema = "order_id string, header_at timestamp_ntz"
        self.headers = BatchTable(
            spark, f"{root}/header_arrivals", schema, ["order_id"], _get_first_arrivals
        )
        alert_key = ["order_id", "order_line_id", RECEIVED_AT]
        self.alerts = BatchTable(
            spark, f"{root}/alerts", _ALERT_SCHEMA, alert_key, _get_open_alerts
        )

    def _match(self, deliveries: DataFrame, headers: DataFrame, how: str) -> DataFrame:
        """Semi or anti join deliveries to on-time headers. Any match suffices, so headers needn't be deduplicated."""
        deadline = F.col(RECEIVED_AT) + F.make_dt_interval(
            hours=F.lit(self.grace_hours)
        )
        join_condition = (F.col("order_id") == F.col("header_id")) & (
            F.col("header_at") <= deadline
        )
        return deliveries.join(
            headers.withColumnRenamed("order_id", "header_id"), join_condition, how
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        headers = get_valid_rows(
            get_source_rows(batch_df, ORDERS), ORDERS
        ).withColumnRenamed(RECEIVED_AT, "header_at")
        new_headers = self.headers.write(batch_id, _get_first_arrivals(headers))
        deliveries = get_valid_rows(
            get_source_rows(batch_df, ORDER_LINES), ORDER_LINES
        ).select(*_DELIVERY_KEY)
        known_headers = self.headers.changes_near(
            batch_id, deliveries.select("order_id")
        )
        new_alerts = self._match(deliveries, known_headers, "left_anti").withColumn(
            "is_cleared", F.lit(False)
        )
        previous_alerts = self.alerts.changes_near(
            batch_id - 1, new_headers.select("order_id")
        ).filter("NOT is_cleared")
        cleared_alerts = self._match(
            previous_alerts, new_headers, "left_semi"
        ).withColumn("is_cleared", F.lit(True))
        self.alerts.write(batch_id, new_alerts.unionByName(cleared_alerts).distinct())

    def result(self) -> DataFrame:
        return self.alerts.read_in_order().select(*_DELIVERY_KEY)
