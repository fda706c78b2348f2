"""Daily sales time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.money import to_money, zero_if_null, sum_columns
from marginmill.operators.metrics import order_totals


def daily_sales(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate revenue, profit, units, lines and distinct orders for each day and group with sales."""
    return (
        order_totals(sales, "order_date", *group_cols)
        .groupBy("order_date", *group_cols)
        .agg(
            *sum_columns("net_revenue", "gross_profit"),
            F.sum("quantity").alias("units_sold"),
            F.sum("order_line_count").alias("order_line_count"),
            F.count("*").alias("order_count"),
        )
    )


def fill_missing_days(
    daily: DataFrame, date_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add rows for missing days between each group's first and last date, flagged by ``is_filled``.

    ``daily`` must have one row per group and day. All other columns must be numeric and are 0 in added rows.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    is_filled = F.col("_days_after") > 0
    metric_cols = [
        name for name in daily.columns if name not in (date_col, *group_cols)
    ]
    return (
        daily.withColumn("_gap", zero_if_null(F.datediff(next_date, date_col) - 1))
        .withColumn("_days_after", F.explode(F.sequence(F.lit(0), "_gap")))
        .select(
            *group_cols,
            F.date_add(date_col, "_days_after").alias(date_col),
            *[
                F.when(is_filled, 0).otherwise(F.col(name)).alias(name)
                for name in metric_cols
            ],
            is_filled.alias("is_filled"),
        )
    )


def sales_trend(
    sales: DataFrame, group_cols: Sequence[str], trailing_days: int = 28
) -> DataFrame:
    """Return a gap-filled daily series per group, with rolling revenue over the last ``trailing_days`` days."""
    daily = sales.groupBy(*group_cols, F.col("order_date").alias("sales_date")).agg(
        *sum_columns("net_revenue", "gross_profit"),
        F.count("*").alias("order_line_count"),
    )
    trailing_window = (
        Window.partitionBy(*group_cols)
        .orderBy("sales_date")
        .rowsBetween(1 - trailing_days, 0)
    )
    return fill_missing_days(daily, "sales_date", group_cols).withColumn(
        f"trailing_{trailing_days}d_revenue",
        to_money(F.sum("net_revenue").over(trailing_window)),
    )
