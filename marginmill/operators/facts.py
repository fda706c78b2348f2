"""Order lines joined to their header and master data, with revenue, cost and profit.

The join to orders comes last. This leaves the result partitioned by order, so the per-order totals used
for distinct order counts need no extra shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.dates import date_key, month_key, month_label
from marginmill.functions.money import MONEY, zero_if_null, total
from marginmill.functions.pricing import (
    MEASURES,
    UNROUNDED_AMOUNT_TYPE,
    line_measures,
    measures_fit_fact_type,
)
from marginmill.operators.joins import lookup_join
from marginmill.schemas import ORDER_LINES, RECEIVED_AT, TIMES_RECEIVED

FACT_COLUMNS = (
    "order_line_id",
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "region_key",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_percent",
    *MEASURES,
    "order_date",
    "customer_id",
    "product_id",
    "region_id",
)

# Shuffle data is row-oriented and compresses best when the columns shared by an order's lines are adjacent.
_LINE_COLUMNS = (
    "product_key",
    "unit_price",
    "unit_cost",
    "quantity",
    "discount_percent",
)
_ORDER_COLUMNS = (
    "order_date",
    "customer_key",
    "region_key",
    "customer_id",
    "region_id",
    "order_id",
)
_SHUFFLED_COLUMNS = (*_LINE_COLUMNS, *_ORDER_COLUMNS, "order_line_id", "product_id")


def _select_parent_attributes(parent: DataFrame) -> DataFrame:
    """Drop ingestion metadata and catalogue pricing. Price and cost always come from the order line."""
    return parent.drop(RECEIVED_AT, TIMES_RECEIVED, "unit_price", "unit_cost")


def _enrich_lines(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    with_product = lookup_join(
        lines.select(ORDER_LINES.columns),
        _select_parent_attributes(products),
        "product_id",
    )
    return lookup_join(with_product, _select_parent_attributes(orders), "order_id")


def build_sales_lines(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Return valid sales lines with all parent attributes and measures rounded to cents.

    A line is dropped if it has no matching order, product, customer or region, or if an amount would
    overflow its storage type. Pass dimensions instead of staged master data to include their surrogate keys.
    """
    headers = lookup_join(
        lookup_join(orders, _select_parent_attributes(customers), "customer_id"),
        _select_parent_attributes(regions),
        "region_id",
    )
    return _enrich_lines(
        lines.filter(measures_fit_fact_type()), products, headers
    ).withColumns(line_measures())


def by_month(sales: DataFrame) -> DataFrame:
    """Rebalance sales by month, so that each month's file count scales with its data volume.

    Lines of the same order share half their values, so sorting them together improves compression.
    """
    sorted_sales = sales.sortWithinPartitions("order_id", "order_line_id")
    # The explode stops the optimizer from eliminating this sort in favour of a later one.
    month = F.explode(F.array(month_key("order_date")))
    return (
        sorted_sales.withColumn("_month", month)
        .hint("rebalance", "_month")
        .drop("_month")
    )


def build_sales_fact(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the sales fact table from staged lines and orders and the three master dimensions.

    ``repartition_fn`` repartitions the lines for writing. Measures are computed afterwards to reduce shuffle size.
    """
    sales = build_sales_lines(lines, orders, customers, products, regions)
    if repartition_fn:
        sales = repartition_fn(sales.select(*_SHUFFLED_COLUMNS)).withColumns(
            line_measures()
        )
    return sales.withColumn("date_key", date_key("order_date")).select(*FACT_COLUMNS)


def build_wide_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Denormalize order lines for reporting. Measures are unrounded, and lines with an unknown region are kept."""
    with_customer = lookup_join(
        orders, _select_parent_attributes(customers), "customer_id"
    )
    headers = lookup_join(
        with_customer, _select_parent_attributes(regions), "region_id", "left"
    )
    return (
        _enrich_lines(lines, products, headers)
        .withColumns(line_measures(UNROUNDED_AMOUNT_TYPE))
        .select(
            "order_line_id",
            "order_id",
            "product_id",
            "product_name",
            "category",
            "customer_id",
            "segment",
            "order_date",
            month_label(F.col("order_date")).alias("sales_month"),
            "region_id",
            "region_name",
            "country",
            "quantity",
            "discount_percent",
            *MEASURES,
        )
    )


def enrich_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Enrich order lines with voucher and rebate totals, which are reported separately from the measures."""
    discounts_per_line = discounts.groupBy("order_line_id").agg(
        F.count("*").alias("extra_discount_count"),
        total("discount_amount").alias("extra_discount_amount"),
    )
    # Staged lines are unique on their id and still partitioned by it, so this join comes first.
    with_discounts = lines.select(ORDER_LINES.columns).join(
        discounts_per_line, "order_line_id", "left"
    )
    with_product = lookup_join(
        with_discounts, _select_parent_attributes(products), "product_id"
    )
    return (
        lookup_join(with_product, _select_parent_attributes(orders), "order_id")
        .withColumns(line_measures(MONEY))
        .select(
            "order_line_id",
            "order_id",
            "order_date",
            "customer_id",
            "product_id",
            "category",
            *MEASURES,
            zero_if_null("extra_discount_count").alias("extra_discount_count"),
            zero_if_null("extra_discount_amount").alias("extra_discount_amount"),
        )
    )
