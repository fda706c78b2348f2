"""Approximate aggregations using bounded-size sketches, for when an exact count or sort is too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.money import total, sum_columns
from marginmill.operators.customers import VALUE_TIERS
from marginmill.operators.metrics import order_totals
from marginmill.scratch import materialize

# 2**14 registers: about 8 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_PERIODS = (("year", "month"), ("year",), ())
BUYER_GROUPINGS = (*[("region_id", *period) for period in _PERIODS], *_PERIODS)


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and build mergeable HyperLogLog sketches of customers and orders per region and month."""
    return (
        order_totals(sales, "region_id", "order_date", "customer_id")
        .groupBy(
            "region_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(
            *sum_columns("net_revenue"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
            F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
        )
    )


def roll_up_buyer_sketches(
    sketches: DataFrame, grouping_sets: Sequence[Sequence[str]] = BUYER_GROUPINGS
) -> DataFrame:
    """Estimate distinct customers and orders per grouping set, using only ``build_buyer_sketches`` output."""
    return sketches.groupingSets(grouping_sets, "region_id", "year", "month").agg(
        *sum_columns("net_revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )


def order_value_percentiles(
    sales: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] = ORDER_VALUE_QUANTILES,
) -> DataFrame:
    """Compute approximate order value percentiles per group. Each estimate is the value of an actual order."""
    percentiles = F.percentile_approx(
        "net_revenue", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        order_totals(sales, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def customer_value_tiers(sales: DataFrame) -> DataFrame:
    """Assign customer value tiers using approximate spend tertiles, which avoids a global sort."""
    spend = materialize(
        sales.groupBy("customer_id").agg(total("net_revenue").alias("total_spend"))
    )
    cutoffs = spend.agg(
        F.percentile_approx("total_spend", [1 / 3, 2 / 3], PERCENTILE_ACCURACY)
    ).scalar()
    high, medium, low = VALUE_TIERS
    tier = (
        F.when(F.col("total_spend") > F.col("high_cut"), high)
        .when(F.col("total_spend") > F.col("low_cut"), medium)
        .otherwise(low)
    )
    return spend.withColumns(
        {"low_cut": cutoffs[0], "high_cut": cutoffs[1]}
    ).withColumn("customer_value_segment", tier)
