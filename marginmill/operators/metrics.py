"""Monthly metrics and growth rates, plus profit and discount aggregates at any grain.

The monthly metrics are all projections of ``sales_monthly``. That table has at most 2,400 rows, one per
month in the valid order date range, so windows over it need no partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import month_columns, order_month
from marginmill.functions.money import (
    percent_change,
    mean,
    to_money,
    percent,
    ratio,
    total,
    sum_columns,
)
from marginmill.functions.pricing import MEASURES, margin_pct

PERIOD_COLUMNS = ("year", "month", "month_name", "month_start_date", "year_month_key")

# Monthly metrics whose growth is tracked, keyed by the alias used in derived column names.
GROWTH_METRICS = {
    "revenue": "net_revenue",
    "profit": "gross_profit",
    "orders": "order_count",
    "aov": "average_order_value",
}


def order_totals(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate sales by order and ``group_cols``. Each group's row count is then its distinct order count."""
    measure_cols = [
        name
        for name in (*MEASURES, "quantity", "discount_percent")
        if name in sales.columns
    ]
    return sales.groupBy("order_id", *group_cols).agg(
        *[F.sum(name).alias(name) for name in measure_cols],
        F.count("*").alias("order_line_count"),
    )


def aggregate_with_distinct_counts(
    stored_df: DataFrame,
    group_cols: Sequence[Column | str],
    aggs: Sequence[Column],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute ``aggs`` and distinct counts per group; ``distinct_cols`` maps output names to the columns to count.

    A single aggregation would shuffle all the partial sums twice for every distinct value. Instead, each count runs
    in a separate pass and the sums are reduced map-side. As in the fact table, ``group_cols`` must not contain nulls.
    """
    grouped = stored_df.groupBy(*group_cols)
    join_keys = stored_df.select(*group_cols).columns
    result = grouped.agg(*aggs)
    for name, column in distinct_cols.items():
        result = result.join(
            grouped.agg(F.countDistinct(column).alias(name)), join_keys
        )
    return result


def _profit_statement_aggs() -> list[Column]:
    return [
        total("gross_revenue").alias("gross_revenue"),
        total("discount_amount").alias("total_discount_amount"),
        total("net_revenue").alias("net_revenue"),
        total("cogs").alias("total_cogs"),
        total("gross_profit").alias("gross_profit"),
    ]


def sales_monthly(sales: DataFrame, is_stored: bool = False) -> DataFrame:
    """Compute monetary totals, exact counts and units sold for every month with sales.

    Lines coming directly from their joins are still partitioned by order and are scanned once. For a stored fact
    table (``is_stored``), a separate column-pruned scan for each count shuffles far less data.
    """
    units_sold = F.sum("quantity").alias("units_sold")
    if is_stored:
        distinct_cols = {"order_count": "order_id", "customer_count": "customer_id"}
        aggs = [
            *_profit_statement_aggs(),
            F.count("*").alias("order_line_count"),
            units_sold,
        ]
        monthly = aggregate_with_distinct_counts(
            sales, [order_month()], aggs, distinct_cols
        )
        count_cols = [*distinct_cols, "order_line_count", "units_sold"]
        monthly = monthly.select(*monthly.drop(*count_cols).columns, *count_cols)
    else:
        monthly = (
            order_totals(sales, order_month(), "customer_id")
            .groupBy("month_start_date")
            .agg(
                *_profit_statement_aggs(),
                F.count("*").alias("order_count"),
                F.countDistinct("customer_id").alias("customer_count"),
                F.sum("order_line_count").alias("order_line_count"),
                units_sold,
            )
        )
    return monthly.withColumns(month_columns()).select(
        *PERIOD_COLUMNS, *monthly.columns[1:]
    )


def _rate_exprs() -> dict[str, Column]:
    return {
        "profit_margin_pct": margin_pct(),
        "discount_rate_pct": percent("total_discount_amount", "gross_revenue"),
        "cogs_pct_of_revenue": percent("total_cogs", "net_revenue"),
    }


def _order_average_exprs() -> dict[str, Column]:
    return {
        "average_order_value": ratio("net_revenue", "order_count"),
        "average_profit_per_order": ratio("gross_profit", "order_count"),
        "average_units_per_order": ratio("units_sold", "order_count"),
    }


def with_prior_month(
    monthly: DataFrame, metrics: Mapping[str, str] = GROWTH_METRICS
) -> DataFrame:
    """Add ``prior_month_*`` and ``*_mom_growth_pct``, comparing with the most recent earlier month with sales."""
    month_window = Window.orderBy("year", "month")
    prior_exprs = {
        f"prior_month_{alias}": F.lag(name).over(month_window)
        for alias, name in metrics.items()
    }
    return monthly.withColumns(prior_exprs).withColumns(
        {
            f"{alias}_mom_growth_pct": percent_change(name, f"prior_month_{alias}")
            for alias, name in metrics.items()
        }
    )


def with_prior_year(
    monthly: DataFrame,
    metrics: Mapping[str, str] = GROWTH_METRICS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``prior_year_*`` and ``*_yoy_growth_pct``, using the same month a year earlier, or null if it is missing."""
    prior_year_window = (
        Window.partitionBy(*group_cols, "month").orderBy("year").rangeBetween(-1, -1)
    )
    prior_exprs = {
        f"prior_year_{alias}": F.first(name).over(prior_year_window)
        for alias, name in metrics.items()
    }
    return monthly.withColumns(prior_exprs).withColumns(
        {
            f"{alias}_yoy_growth_pct": percent_change(name, f"prior_year_{alias}")
            for alias, name in metrics.items()
        }
    )


def _growth_columns(period: str, comparison: str) -> list[str]:
    value_cols = [
        column
        for alias, name in GROWTH_METRICS.items()
        for column in (name, f"prior_{period}_{alias}")
    ]
    return [
        *PERIOD_COLUMNS,
        *value_cols,
        *[f"{alias}_{comparison}_growth_pct" for alias in GROWTH_METRICS],
    ]


def profit_margin(monthly: DataFrame) -> DataFrame:
    """Compute each month's profit margin, discount rate and COGS as a percentage of revenue."""
    rates = _rate_exprs()
    amount_cols = (
        "net_revenue",
        "gross_profit",
        "gross_revenue",
        "total_cogs",
        "total_discount_amount",
    )
    return monthly.withColumns(rates).select(
        *PERIOD_COLUMNS, *amount_cols, *rates, "order_count", "customer_count"
    )


def average_order_value(monthly: DataFrame) -> DataFrame:
    """Compute average revenue, profit and units per order for each month."""
    averages = _order_average_exprs()
    return monthly.withColumns(averages).select(
        *PERIOD_COLUMNS, "net_revenue", "order_count", *averages
    )


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month growth. Average order values are rounded to cents before comparison."""
    return with_prior_month(monthly.withColumns(_order_average_exprs())).select(
        _growth_columns("month", "mom")
    )


def yoy_growth(monthly: DataFrame) -> DataFrame:
    """Compute year-over-year growth. Average order values are rounded to cents before comparison."""
    return with_prior_year(monthly.withColumns(_order_average_exprs())).select(
        _growth_columns("year", "yoy")
    )


def _with_monthly_metrics(monthly: DataFrame) -> DataFrame:
    return with_prior_year(
        with_prior_month(monthly.withColumns(_rate_exprs() | _order_average_exprs()))
    )


def monthly_trends(monthly: DataFrame) -> DataFrame:
    """Build a monthly executive summary with totals, margins, order averages, and MoM and YoY growth."""
    return _with_monthly_metrics(monthly).select(
        *PERIOD_COLUMNS,
        "gross_revenue",
        "total_discount_amount",
        "net_revenue",
        "gross_profit",
        "profit_margin_pct",
        "discount_rate_pct",
        "order_count",
        "customer_count",
        "order_line_count",
        "units_sold",
        "average_order_value",
        "average_profit_per_order",
        "average_units_per_order",
        *[
            f"{alias}_{comparison}_growth_pct"
            for comparison in ("mom", "yoy")
            for alias in GROWTH_METRICS
        ],
    )


def executive_kpis(monthly: DataFrame) -> DataFrame:
    """Return monthly KPIs with prior-month, prior-year and year-to-date values."""
    ytd_window = Window.partitionBy("year").orderBy("month")
    return _with_monthly_metrics(monthly).select(
        "year",
        "month",
        "month_start_date",
        "net_revenue",
        "gross_profit",
        "profit_margin_pct",
        "order_count",
        "average_order_value",
        "prior_month_revenue",
        "prior_month_profit",
        "prior_year_revenue",
        "prior_year_profit",
        to_money(F.sum("net_revenue").over(ytd_window)).alias("ytd_revenue"),
        to_money(F.sum("gross_profit").over(ytd_window)).alias("ytd_profit"),
    )


def yoy_growth_by(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute year-over-year revenue and profit growth for each group and month."""
    grouped = sales.groupBy(
        *group_cols,
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )
    metrics = {"revenue": "net_revenue", "profit": "gross_profit"}
    return with_prior_year(
        grouped.agg(*sum_columns(*metrics.values())), metrics, group_cols
    ).select(
        *group_cols,
        "year",
        "month",
        "net_revenue",
        "prior_year_revenue",
        "gross_profit",
        "prior_year_profit",
        "revenue_yoy_growth_pct",
        "profit_yoy_growth_pct",
    )


def with_year_and_quarter(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"year": F.year("order_date"), "quarter": F.quarter("order_date")}
    )


def discount_totals(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate discount amounts and rates for each group.

    ``discount_rate_pct`` is revenue-weighted and ``avg_discount_pct`` is unweighted. ``revenue_forgone``
    is gross minus net revenue, which can differ from the summed discounts due to rounding.
    """
    return sales.groupBy(*group_cols).agg(
        F.count("*").alias("order_line_count"),
        F.count_if(F.col("discount_percent") > 0).alias("discounted_line_count"),
        total("gross_revenue").alias("gross_revenue"),
        total("discount_amount").alias("total_discount_amount"),
        to_money(F.sum("gross_revenue") - F.sum("net_revenue")).alias(
            "revenue_forgone"
        ),
        percent(F.sum("discount_amount"), F.sum("gross_revenue")).alias(
            "discount_rate_pct"
        ),
        mean("discount_percent").alias("avg_discount_pct"),
    )


def profit_statement(sales: DataFrame, rollup_cols: Sequence[str]) -> DataFrame:
    """Roll up profit and margin with subtotals; ``detail_level`` counts the ``rollup_cols`` a row is grouped by."""
    base_totals = sales.groupBy(*rollup_cols).agg(*sum_columns(*MEASURES))
    detail_level = len(rollup_cols) - F.bit_count(F.grouping_id())
    statement = base_totals.rollup(*rollup_cols).agg(
        *_profit_statement_aggs(), detail_level.alias("detail_level")
    )
    return statement.select(
        "detail_level", *statement.columns[:-1], margin_pct().alias("profit_margin_pct")
    )
