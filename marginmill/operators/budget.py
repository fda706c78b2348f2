"""Budget versus actual variance analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.dates import month_start, order_month
from marginmill.functions.money import percent_change, to_money, zero_if_null, total
from marginmill.functions.text import trim_to_null


def _variance_columns(measure: str) -> list[Column]:
    actual = zero_if_null(f"actual_{measure}")
    budget = F.col(f"budget_{measure}")
    return [
        actual.alias(f"actual_{measure}"),
        budget,
        to_money(actual - budget).alias(f"{measure}_variance"),
        percent_change(actual, budget).alias(f"{measure}_variance_pct"),
    ]


def budget_variance(sales: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Compute actual minus budgeted revenue and profit for each month and category with sales or a budget.

    Missing sales count as 0, but a missing budget is unknown and gives a null variance.
    """
    grain = ["month_start_date", "category"]
    actual = sales.groupBy(order_month(), "category").agg(
        total("net_revenue").alias("actual_revenue"),
        total("gross_profit").alias("actual_profit"),
    )
    budget = (
        budget_lines.withColumns(
            {
                "month_start_date": month_start("budget_month"),
                "category": trim_to_null("category"),
            }
        )
        .dropna(subset=grain)
        .groupBy(grain)
        .agg(
            total("budget_revenue").alias("budget_revenue"),
            total("budget_profit").alias("budget_profit"),
        )
    )
    return actual.join(budget, grain, "full").select(
        *grain, *_variance_columns("revenue"), *_variance_columns("profit")
    )
