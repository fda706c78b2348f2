"""Discount recommendations from price tests that randomly assign a product's visits to discount depths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.money import mean, to_money, zero_if_null, total
from marginmill.functions.text import normalize_id
from marginmill.models.discounts import (
    GROUP_COLUMNS,
    recommendation_label,
    canonicalize_names,
    is_regular_sale,
)
from marginmill.operators.joins import lookup_join

_TEST_KEY_COLUMNS = ("offer_date", "product_id", "segment")


def estimate_demand_lifts(
    offers: DataFrame, products: DataFrame, prior_units: float = 5.0
) -> DataFrame:
    """Estimate the ``lift`` in units per visit relative to no discount, per category, segment and ``depth``.

    Each arm is compared only with the undiscounted control of its own test, so neither product selection nor an
    uneven traffic split confounds the estimate. Tests are pooled as a Mantel-Haenszel rate ratio, shrunk towards 1
    by adding ``prior_units`` to the numerator and denominator. ``error`` is the standard error of the log lift,
    estimated from order counts.
    """
    arms = (
        canonicalize_names(offers, ["segment"])
        .withColumns(
            {
                "product_id": normalize_id("product_id"),
                "depth": zero_if_null("discount_percent"),
            }
        )
        .filter(
            "visit_count > 0 AND units_sold >= 0 AND order_count >= 0 AND depth >= 0 AND depth < 100"
        )
        .dropna(subset=_TEST_KEY_COLUMNS)
        .groupBy(*_TEST_KEY_COLUMNS, "depth")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("visit_count", "order_count", "units_sold")
            ]
        )
    )
    control = F.when(
        F.col("depth") == 0, F.struct("visit_count", "order_count", "units_sold")
    )
    with_control = arms.withColumn(
        "base", F.max(control).over(Window.partitionBy(*_TEST_KEY_COLUMNS))
    ).filter("base IS NOT NULL")
    visit_share = F.col("visit_count") / (
        F.col("visit_count") + F.col("base.visit_count")
    )
    treatment_units = F.sum(F.col("units_sold") * (1 - visit_share))
    control_units = F.sum(F.col("base.units_sold") * visit_share)
    std_error = F.sqrt(
        1 / (F.sum("order_count") + 1) + 1 / (F.sum("base.order_count") + 1)
    )
    categories = canonicalize_names(
        products.select("product_id", "category"), ["category"]
    )
    return (
        lookup_join(with_control, categories, "product_id")
        .groupBy(*GROUP_COLUMNS, "depth")
        .agg(
            F.count("*").alias("test_count"),
            ((treatment_units + prior_units) / (control_units + prior_units)).alias(
                "lift"
            ),
            F.when(F.col("depth") == 0, 0.0).otherwise(std_error).alias("error"),
        )
    )


def recommend_discounts_from_tests(
    sales: DataFrame, offers: DataFrame, products: DataFrame, z_score: float = 2.0
) -> DataFrame:
    """Recommend the most profitable tested discount for each category and segment with sales.

    ``margin_at_depth_pct`` is the profit at the recommended discount as a percentage of the undiscounted price, and
    ``profit_gain_pct`` is the change in profit relative to no discount. Depths are ranked using a lower confidence
    bound on lift (``z_score`` standard errors on the log scale), so weak evidence does not trigger a discount.
    Groups without tests are labelled ``untested``.
    """
    cost, gross = (
        F.sum(F.when(is_regular_sale(), F.col(name))).cast("double")
        for name in ("cogs", "gross_revenue")
    )
    groups = (
        canonicalize_names(sales, GROUP_COLUMNS)
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("order_line_count"),
            total("gross_profit").alias("gross_profit"),
            mean("discount_percent").alias("current_discount_pct"),
            (100 * (1 - F.try_divide(cost, gross))).alias("full_margin"),
        )
    )
    margin = F.col("full_margin") - F.col("depth")
    profit_lower_bound = F.when(
        margin > 0, margin * F.col("lift") * F.exp(-z_score * F.col("error"))
    )
    rank_window = Window.partitionBy(*GROUP_COLUMNS).orderBy(
        profit_lower_bound.desc_nulls_last(), "depth"
    )
    profit_gain = F.when(
        F.col("full_margin") > 0,
        100 * (F.col("lift") * margin / F.col("full_margin") - 1),
    )
    recommendation = F.when(F.isnull("depth"), "untested").otherwise(
        recommendation_label(F.col("depth"))
    )
    return (
        groups.join(
            estimate_demand_lifts(offers, products), list(GROUP_COLUMNS), "left"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(
            *groups.columns[:-1],
            zero_if_null("test_count").alias("test_count"),
            to_money("depth").alias("advised_discount_pct"),
            to_money(100 * (F.col("lift") - 1)).alias("demand_lift_pct"),
            to_money(margin).alias("margin_at_depth_pct"),
            to_money(profit_gain).alias("profit_gain_pct"),
            recommendation.alias("advice"),
        )
    )
