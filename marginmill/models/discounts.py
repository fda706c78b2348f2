"""Estimate how order line quantity responds to discounts, to recommend discounts where no price tests were run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.money import to_money, total
from marginmill.functions.text import normalize_whitespace
from marginmill.scratch import materialize

GROUP_COLUMNS = ("category", "segment")

# Number of order lines at which a group's own estimate and the company-wide prior have equal weight.
_PRIOR_LINES = 200


def canonicalize_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize case and whitespace in ``columns`` so that variants of a name are grouped together."""
    return df.withColumns(
        {name: F.initcap(normalize_whitespace(name)) for name in columns}
    )


def is_regular_sale() -> Column:
    """Return a predicate that excludes returns and giveaways, which carry no demand signal."""
    return F.expr(
        "quantity > 0 AND unit_price > 0 AND discount_percent >= 0 AND discount_percent < 100"
    )


def recommendation_label(recommended_pct: Column) -> Column:
    change = recommended_pct - F.col("current_discount_pct")
    return F.when(change <= -1, "reduce").when(change >= 1, "deepen").otherwise("keep")


def _compute_regression_moments(
    sales: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's totals, plus exact sums over its regular sales for regressing quantity on discount."""

    def if_regular(name: str) -> Column:
        return F.when(is_regular_sale(), F.col(name))

    units = if_regular("quantity").cast("decimal(10,0)")
    discount = if_regular("discount_percent")
    num_lines = F.count(units)
    sum_x = F.sum(discount).cast("double")
    sum_y = F.sum(units).cast("double")
    return (
        canonicalize_names(sales, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_line_count"),
            total("gross_profit").alias("gross_profit"),
            num_lines.alias("fitted_lines"),
            F.try_divide(sum_x, num_lines).alias("current_discount_pct"),
            F.max(discount).cast("double").alias("deepest"),
            (
                F.sum(discount * discount).cast("double")
                - F.try_divide(sum_x * sum_x, num_lines)
            ).alias("variation"),
            (F.sum(discount * units).cast("double") * num_lines / sum_y - sum_x).alias(
                "covariation"
            ),
            F.sum(if_regular("gross_revenue")).cast("double").alias("gross"),
            F.sum(if_regular("cogs")).cast("double").alias("cost"),
        )
    )


def recommend_discounts_from_sales(
    sales: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return the profit-maximizing uniform discount and its expected gain for each group.

    Units per order line are assumed to be linear in the discount. ``unit_uplift_pct`` is their increase per
    percentage point of discount, shrunk towards the company-wide estimate for groups with little data. Profit
    is then quadratic in the discount, and the recommendation maximizes it between 0 and the group's largest
    observed discount. ``expected_gain`` is relative to applying the current mean discount to every line.

    The estimate is observational rather than experimental, and it ignores any effect of discounts on the
    number of orders.
    """
    group_stats = materialize(_compute_regression_moments(sales, group_cols))
    total_lines = F.sum("fitted_lines")
    prior = group_stats.agg(
        F.struct(
            *[
                F.try_divide(F.sum(name), total_lines).alias(name)
                for name in ("variation", "covariation")
            ]
        )
    ).scalar()

    def with_prior(name: str) -> Column:
        return F.col(name) + prior[name] * _PRIOR_LINES

    uplift = F.col("uplift")
    current_discount = F.col("current_discount_pct")

    def estimate_profit(discount: Column) -> Column:
        demand = F.greatest(1 + uplift * (discount - current_discount), F.lit(0.0))
        return demand * (F.col("gross") * (1 - discount / 100) - F.col("cost"))

    break_even = 100 * (1 - F.col("cost") / F.col("gross"))
    vertex = (break_even + current_discount - F.try_divide(F.lit(1.0), uplift)) / 2
    optimal_discount = F.when(
        uplift > 0, F.greatest(F.lit(0.0), F.least(vertex, break_even, "deepest"))
    ).otherwise(0.0)
    has_variance = with_prior("variation") > 1e-6 * F.col("fitted_lines")
    slope = F.when(
        has_variance, with_prior("covariation") / with_prior("variation")
    ).otherwise(0.0)
    return (
        group_stats.withColumn("uplift", F.greatest(slope, F.lit(0.0)))
        .withColumn("best", optimal_discount)
        .select(
            *group_cols,
            "order_line_count",
            "gross_profit",
            to_money(current_discount).alias("current_discount_pct"),
            F.round(uplift * 100, 4).alias("unit_uplift_pct"),
            to_money("best").alias("advised_discount_pct"),
            to_money(estimate_profit(F.col("best"))).alias("expected_profit"),
            to_money(
                estimate_profit(F.col("best")) - estimate_profit(current_discount)
            ).alias("expected_gain"),
            recommendation_label(F.col("best")).alias("advice"),
        )
    )
