"""Alerts on products whose incoming order lines reach a loss threshold within a sliding window."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import epoch
from marginmill.functions.money import MONEY, sum_columns
from marginmill.functions.pricing import line_measures
from marginmill.operators.cleansing import get_valid_rows
from marginmill.operators.joins import filter_by_keys
from marginmill.schemas import ORDER_LINES, RECEIVED_AT
from marginmill.scratch import materialize
from marginmill.sources.batch_table import BatchTable, compute_deltas, sum_deltas
from marginmill.streaming.base import StreamJob

# The date is the leading key column because a batch affects most products but few days.
_DAY_KEY = ("received_day", "product_id")
_WINDOW_KEY = ("window_start", "product_id")
_MEASURES_SCHEMA = f"order_line_count bigint, net_revenue {MONEY}, gross_profit {MONEY}"


def first_versions(lines: DataFrame) -> DataFrame:
    """Deduplicate by line ID, keeping the earliest received version and breaking ties by greatest values."""
    negated_timestamp = epoch() - F.col(RECEIVED_AT)
    version = F.struct(
        negated_timestamp.alias("earliness"), *ORDER_LINES.columns[1:], RECEIVED_AT
    )
    earliest_df = lines.groupBy(ORDER_LINES.key).agg(F.max(version).alias("first"))
    return earliest_df.select(ORDER_LINES.key, "first.*").drop("earliness")


def daily_product_deltas(lines: DataFrame, previous_lines: DataFrame) -> DataFrame:
    """Compute line count, revenue and profit deltas against ``previous_lines``, per product and arrival date."""

    def select_measures(df: DataFrame) -> DataFrame:
        day = F.col(RECEIVED_AT).cast("date").alias("received_day")
        line_count = F.lit(1).cast("bigint")
        priced_df = df.withColumns(line_measures(MONEY))
        return priced_df.select(
            "product_id",
            day,
            line_count.alias("order_line_count"),
            "net_revenue",
            "gross_profit",
        )

    return compute_deltas(
        select_measures(lines), select_measures(previous_lines), _DAY_KEY
    )


def find_loss_windows(
    daily_df: DataFrame, window_days: int, loss_threshold: Decimal
) -> DataFrame:
    """Return the sliding windows (one-day slide) in which a product loses at least ``loss_threshold``.

    A day is exploded into its windows only if the daily losses across their combined range reach the
    threshold. Otherwise none of those windows can qualify, with or without that day, so it is safe to prune.
    """
    product_window = Window.partitionBy("product_id").orderBy(
        F.unix_date("received_day")
    )
    range_window = product_window.rangeBetween(1 - window_days, window_days - 1)
    # Floor to integers for a cheap sum that can only overestimate the losses.
    day_loss = F.floor(
        F.greatest(F.least("gross_profit", F.lit(0)), F.lit(-loss_threshold))
    ).cast("long")
    return (
        daily_df.withColumn("day_loss", day_loss)
        .withColumn("nearby_losses", F.sum("day_loss").over(range_window))
        .filter(F.col("nearby_losses") <= -loss_threshold)
        .withColumn("days_in", F.explode(F.lit(list(range(window_days)))))
        .groupBy(
            "product_id", F.date_sub("received_day", "days_in").alias("window_start")
        )
        .agg(
            F.sum("order_line_count").alias("order_line_count"),
            *sum_columns("net_revenue", "gross_profit"),
        )
        .filter(F.col("gross_profit") <= -loss_threshold)
    )


class LossAlerts(StreamJob):
    """Raises loss alerts from the first version of each line, without waiting for corrections.

    A late-arriving earlier version replaces the one already counted, so an alert can also be retracted.
    """

    sources = (ORDER_LINES,)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_days: int = 7,
        loss_threshold: Decimal = Decimal(100),
    ):
        super().__init__(spark, root)
        self.window_days = window_days
        self.loss = loss_threshold
        line_schema = f"{ORDER_LINES.clean_schema}, {RECEIVED_AT} timestamp_ntz"
        self.lines = BatchTable(
            spark,
            f"{root}/first_versions",
            line_schema,
            [ORDER_LINES.key],
            first_versions,
        )
        day_schema = f"product_id string, received_day date, {_MEASURES_SCHEMA}"
        self.days = BatchTable(
            spark, f"{root}/product_days", day_schema, _DAY_KEY, sum_deltas(_DAY_KEY)
        )
        alert_schema = f"product_id string, window_start date, {_MEASURES_SCHEMA}"
        self.alerts = BatchTable(
            spark, f"{root}/alerts", alert_schema, _WINDOW_KEY, sum_deltas(_WINDOW_KEY)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.lines.write(
            batch_id, first_versions(get_valid_rows(batch_df, ORDER_LINES))
        )
        previous_df = materialize(
            self.lines.read(batch_id - 1, incoming_df.select(ORDER_LINES.key))
        )
        deltas_df = self.days.write(
            batch_id,
            daily_product_deltas(
                self.lines.combined(previous_df, incoming_df), previous_df
            ),
        )

        def expand_changed_dates(
            min_offset: int, max_offset: int, output_col: str
        ) -> DataFrame:
            offset = F.explode(F.lit(list(range(min_offset, max_offset + 1)))).alias(
                "shift"
            )
            offsets_df = deltas_df.select("received_day").distinct().select("*", offset)
            return F.broadcast(
                offsets_df.select(
                    F.date_add("received_day", "shift").alias(output_col)
                ).distinct()
            )

        overlap_days = self.window_days - 1
        product_ids = deltas_df.select("product_id").distinct()
        window_starts = expand_changed_dates(-overlap_days, 0, "window_start")
        # Each product has one row per day and stored batch, so the join, aggregation and windows share one shuffle.
        history_df = self.days.changes(
            batch_id, expand_changed_dates(-overlap_days, overlap_days, "received_day")
        ).repartition("product_id")
        daily_df = self.days.combined(history_df.join(product_ids, "product_id"))
        alerts_df = filter_by_keys(
            find_loss_windows(daily_df, self.window_days, self.loss), window_starts
        )
        self.alerts.write(
            batch_id,
            compute_deltas(
                alerts_df,
                filter_by_keys(
                    self.alerts.read(batch_id - 1, window_starts), product_ids
                ),
                _WINDOW_KEY,
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
