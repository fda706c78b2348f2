"""Summary reports for an input dataset. Measures stay unrounded until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.money import mean, to_money, percent, ratio, sum_columns
from marginmill.functions.pricing import (
    UNROUNDED_AMOUNT_TYPE,
    line_measures,
    margin_pct,
)
from marginmill.operators.joins import combine_single_rows
from marginmill.operators.metrics import order_totals
from marginmill.operators.ordering import top_n_rows, with_running_totals
from marginmill.scratch import materialize


def _unrounded_totals(wide_sales: DataFrame, *group_cols: str) -> DataFrame:
    return wide_sales.groupBy(*group_cols).agg(
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("quantity").alias("units"),
    )


def _round_money_columns(*columns: str) -> list[Column]:
    return [to_money(name).alias(name) for name in columns]


def _format_ranking(ranked: DataFrame, label_col: str) -> DataFrame:
    return ranked.select(
        label_col,
        F.col("place").cast("int"),
        *_round_money_columns("net_revenue", "gross_profit"),
        margin_pct().alias("margin_pct"),
    )


def category_profitability(wide_sales: DataFrame) -> DataFrame:
    """Return revenue, profit and margin per category, ranked by revenue."""
    order_by = [F.desc("net_revenue"), "category"]
    ranked = with_running_totals(
        _unrounded_totals(wide_sales, "category"), order_by, {"place": F.lit(1)}
    )
    return _format_ranking(ranked, "category")


def top_regions(wide_sales: DataFrame, count: int = 5) -> DataFrame:
    """Return the top regions by revenue. Regions that share a name are aggregated together."""
    region_totals = _unrounded_totals(
        wide_sales.filter(F.isnotnull("region_name")), "region_name"
    )
    return _format_ranking(
        top_n_rows(region_totals, [F.desc("net_revenue"), "region_name"], count),
        "region_name",
    )


def worst_products(
    wide_sales: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the products with the largest losses, along with the total number of loss-making products."""
    loss_making = materialize(
        _unrounded_totals(wide_sales, "product_id").filter(F.col("gross_profit") < 0)
    )
    return (
        top_n_rows(loss_making, ["gross_profit", "product_id"], count)
        .join(products, "product_id")
        .select(
            "product_id",
            "place",
            "product_name",
            *_round_money_columns("gross_profit", "net_revenue"),
            "units",
            loss_making.agg(F.count("*")).scalar().alias("loss_making_products"),
        )
    )


def high_volume_products(
    wide_sales: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top products by units sold, with their actual profit and catalogue margin."""
    catalogue_margin = percent(F.col("unit_price") - F.col("unit_cost"), "unit_price")
    return (
        top_n_rows(
            _unrounded_totals(wide_sales, "product_id"),
            [F.desc("units"), "product_id"],
            count,
        )
        .join(products, "product_id")
        .select(
            "product_id",
            "place",
            "product_name",
            "units",
            *_round_money_columns("net_revenue", "gross_profit"),
            catalogue_margin.alias("catalog_margin_pct"),
        )
    )


def segment_performance(wide_sales: DataFrame) -> DataFrame:
    """Return order count, revenue and profit per customer segment."""
    return (
        order_totals(wide_sales, "segment")
        .groupBy("segment")
        .agg(
            F.count("*").alias("order_count"),
            *sum_columns("net_revenue", "gross_profit"),
        )
    )


def sales_totals(lines: DataFrame) -> DataFrame:
    """Return one row of totals over all staged order lines, before any join can drop rows."""
    return lines.withColumns(line_measures(UNROUNDED_AMOUNT_TYPE)).agg(
        F.count("*").alias("line_rows"),
        *sum_columns("gross_revenue", "net_revenue", "cogs", "gross_profit"),
        percent(F.sum("gross_profit"), F.sum("net_revenue")).alias("margin_pct"),
        mean("discount_percent").alias("avg_discount_pct"),
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Return one row with the order count and the percentage of ordering customers with multiple orders."""
    return (
        orders.groupBy("customer_id")
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("order_rows"),
            percent(F.count_if(F.col("count") > 1), F.count("*")).alias(
                "repeat_customer_pct"
            ),
        )
    )


def sales_extremes(wide_sales: DataFrame) -> DataFrame:
    """Return one row with the sales date range, highest and lowest revenue months, and loss-making product count.

    Ties resolve to the earliest month. Months and products are aggregated in a single pass.
    """
    subtotals = wide_sales.groupingSets(
        [("sales_month",), ("product_id",)], "sales_month", "product_id"
    ).agg(
        F.sum("net_revenue").alias("net"),
        F.sum("gross_profit").alias("profit"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )

    def find_month_with_min(score: Column) -> Column:
        return F.min(
            F.when(
                F.isnotnull("sales_month"),
                F.struct(score.alias("score"), "sales_month", "net"),
            )
        )

    peak = find_month_with_min(-F.col("net"))
    lowest = find_month_with_min(F.col("net"))
    return subtotals.agg(
        F.min("first").alias("first_sale_date"),
        F.max("last").alias("last_sale_date"),
        (F.datediff(F.max("last"), F.min("first")) + 1).alias("span_days"),
        peak["sales_month"].alias("peak_month"),
        to_money(peak["net"]).alias("peak_revenue"),
        lowest["sales_month"].alias("lowest_month"),
        to_money(lowest["net"]).alias("lowest_revenue"),
        F.count_if(F.isnotnull("product_id") & (F.col("profit") < 0)).alias(
            "loss_making_products"
        ),
    )


def profitability_summary(
    wide_sales: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Summarize a dataset in one row: row counts, date range, monetary totals, repeat rate and sales extremes."""
    summary = combine_single_rows(
        customers.agg(F.count("*").alias("customer_rows")),
        products.agg(F.count("*").alias("product_rows")),
        regions.agg(F.count("*").alias("region_rows")),
        repeat_customer_rate(orders),
        sales_totals(lines),
        sales_extremes(wide_sales),
    )
    return summary.select(
        "customer_rows",
        "product_rows",
        "region_rows",
        "order_rows",
        "line_rows",
        "first_sale_date",
        "last_sale_date",
        "span_days",
        "gross_revenue",
        "net_revenue",
        "cogs",
        "gross_profit",
        "margin_pct",
        "avg_discount_pct",
        ratio("line_rows", "order_rows").alias("lines_per_order"),
        "repeat_customer_pct",
        "peak_month",
        "peak_revenue",
        "lowest_month",
        "lowest_revenue",
        "loss_making_products",
    )
