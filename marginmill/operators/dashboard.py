"""The five dashboard measures.

The dashboard counts order ids without deduplicating them, so its "orders" are order lines and its average
order value is revenue per line. ``distinct_orders`` is the count that the monthly metrics use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from marginmill.functions.money import zero_if_null, total, sum_columns
from marginmill.operators.metrics import order_totals


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return zero_if_null(
        F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))
    )


def _additive_measures(grouped_orders: GroupedData) -> DataFrame:
    return grouped_orders.agg(
        total("net_revenue").alias("total_revenue"),
        total("gross_profit").alias("total_profit"),
        zero_if_null(F.sum("order_line_count")).alias("total_orders"),
        F.count("*").alias("distinct_orders"),
    )


def _with_ratio_measures(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return totals.select(
        *group_cols,
        "total_revenue",
        "total_profit",
        _safe_ratio("total_profit", "total_revenue").alias("profit_margin"),
        "total_orders",
        _safe_ratio("total_revenue", "total_orders").alias("average_order_value"),
        "distinct_orders",
    )


def compute_measures(
    sales: DataFrame,
    group_cols: Sequence[str] = (),
    count_distinct_orders: bool = False,
) -> DataFrame:
    """Compute revenue, profit, margin (as a fraction), order count and average order value per group."""
    totals = _additive_measures(order_totals(sales, *group_cols).groupBy(*group_cols))
    if count_distinct_orders:
        totals = totals.withColumn("total_orders", F.col("distinct_orders"))
    return _with_ratio_measures(totals, group_cols)


def build_measure_cube(
    sales: DataFrame, group_cols: Sequence[str], within_order: Sequence[str] = ()
) -> DataFrame:
    """Compute the measures for every subset of ``group_cols``; null marks a rolled-up column.

    ``within_order`` lists the grouping columns that can vary between the lines of an order. Distinct
    order counts are additive over all other columns, so only these require exploding the sales rows;
    the rest of the cube is built from pre-aggregated totals.
    """
    for name in within_order:
        sales = sales.withColumn(name, F.explode(F.array(name, F.lit(None))))
    base_totals = _additive_measures(
        order_totals(sales, *group_cols).groupBy(*group_cols)
    )
    for name in group_cols:
        if name not in within_order:
            base_totals = base_totals.withColumn(
                name, F.explode(F.array(name, F.lit(None)))
            )
    cube_totals = base_totals.groupBy(*group_cols).agg(
        *sum_columns("total_revenue", "total_profit"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("distinct_orders").alias("distinct_orders"),
    )
    return _with_ratio_measures(cube_totals, group_cols)
