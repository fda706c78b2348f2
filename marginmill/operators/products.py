"""Product profitability: monthly ranks and flags, loss-making products, and recommended actions.

Sales are aggregated by product id before the catalogue is joined. Thresholds apply to the rounded
margin. A product without net revenue has a null margin and meets no margin threshold.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import month_columns, month_index, order_month
from marginmill.functions.money import mean, ratio, total, sum_columns
from marginmill.functions.pricing import margin_pct
from marginmill.operators.metrics import aggregate_with_distinct_counts
from marginmill.operators.ordering import with_rank
from marginmill.schemas import PRODUCTS
from marginmill.scratch import materialize, scaled_shuffle_partitions

LOSS_MAKING = "Loss Making"

_CATALOGUE_COLUMNS = ("product_key", *PRODUCTS.columns)
_MONTH_COLUMNS = ("year", "month", "month_name", "month_start_date")


def product_totals(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate sales metrics by product and any additional ``group_cols``."""
    return (
        sales.groupBy("product_id", *group_cols)
        .agg(
            *sum_columns("net_revenue", "gross_revenue", "gross_profit"),
            total("discount_amount").alias("total_discount_amount"),
            F.sum("quantity").alias("units_sold"),
            mean("discount_percent").alias("avg_discount_pct"),
            F.countDistinct("order_id").alias("order_count"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        )
        .withColumn("profit_margin_pct", margin_pct())
    )


class ProductMonths(NamedTuple):
    """Materialized product-month aggregates of a stored fact table, replacing its rows in the three product marts."""

    sums: DataFrame

    @classmethod
    def of(cls, fact: DataFrame) -> "ProductMonths":
        agg_exprs = [
            *sum_columns("net_revenue", "gross_revenue", "gross_profit"),
            total("discount_amount").alias("total_discount_amount"),
            F.sum("quantity").alias("units_sold"),
            F.sum("discount_percent").alias("discount_points"),
            F.count("discount_percent").alias("discount_count"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
        ]
        group_cols = ["product_id", order_month()]
        return cls(
            materialize(
                aggregate_with_distinct_counts(
                    fact, group_cols, agg_exprs, {"order_count": "order_id"}
                )
            )
        )

    @staticmethod
    def _with_rates(totals: DataFrame) -> DataFrame:
        rates = {
            "avg_discount_pct": ratio("discount_points", "discount_count"),
            "profit_margin_pct": margin_pct(),
        }
        return totals.withColumns(rates).drop("discount_points", "discount_count")

    def by_month(self) -> DataFrame:
        return self._with_rates(self.sums)

    def overall(self) -> DataFrame:
        """Roll up to one row per product. Monthly order counts are additive because each order has one date."""
        return self._with_rates(
            self.sums.groupBy("product_id").agg(
                *sum_columns(
                    "net_revenue",
                    "gross_revenue",
                    "gross_profit",
                    "total_discount_amount",
                ),
                *[
                    F.sum(name).alias(name)
                    for name in ("units_sold", "discount_count", "order_count")
                ],
                F.sum("discount_points")
                .cast(self.sums.schema["discount_points"].dataType)
                .alias("discount_points"),
                F.min("first_sale_date").alias("first_sale_date"),
                F.max("last_sale_date").alias("last_sale_date"),
            )
        )


def _monthly_product_totals(
    sales: DataFrame | ProductMonths, dim_product: DataFrame
) -> DataFrame:
    monthly_totals = (
        sales.by_month()
        if isinstance(sales, ProductMonths)
        else product_totals(sales, order_month())
    )
    return monthly_totals.join(dim_product, "product_id")


def product_profitability(
    sales: DataFrame | ProductMonths,
    dim_product: DataFrame,
    top_share: Decimal = Decimal("0.25"),
    low_margin: int = 8,
    high_margin: int = 25,
) -> DataFrame:
    """Rank products by revenue within each category and month, and flag them by margin.

    A product is "high revenue, low margin" when it ranks in the ``top_share`` of the products sold in its
    category that month, and its margin is below ``low_margin``.
    """
    monthly_totals = _monthly_product_totals(sales, dim_product).drop(
        "first_sale_date", "last_sale_date"
    )
    with scaled_shuffle_partitions(monthly_totals):
        ranked = with_rank(
            monthly_totals,
            -F.col("net_revenue"),
            "revenue_rank_in_category",
            "product_id",
            ["category", "month_start_date"],
        )
    margin = F.col("profit_margin_pct")
    is_loss_making = F.col("gross_profit") < 0
    is_high_revenue = F.col("revenue_rank_in_category") <= F.ceil(
        F.col("group_size") * top_share
    )
    is_high_revenue_low_margin = (is_high_revenue & (margin < low_margin)).eqNullSafe(
        True
    )
    flag = (
        F.when(is_loss_making, LOSS_MAKING)
        .when(is_high_revenue_low_margin, "High Revenue Low Margin")
        .when(margin >= high_margin, "High Margin")
        .otherwise("Standard")
    )
    return ranked.withColumns(month_columns()).select(
        *_CATALOGUE_COLUMNS,
        *_MONTH_COLUMNS,
        "net_revenue",
        "gross_revenue",
        "gross_profit",
        "profit_margin_pct",
        F.col("units_sold").alias("total_quantity_sold"),
        "total_discount_amount",
        "avg_discount_pct",
        "order_count",
        "revenue_rank_in_category",
        is_loss_making.cast("int").alias("is_loss_making"),
        is_high_revenue_low_margin.cast("int").alias("is_high_revenue_low_margin"),
        flag.alias("profitability_flag"),
    )


def loss_making_products(
    sales: DataFrame | ProductMonths,
    dim_product: DataFrame,
    critical_margin: int = -10,
    severe_margin: int = -5,
) -> DataFrame:
    """Return products with an overall loss, ranked among themselves and assigned a severity band by margin."""
    overall_totals = (
        sales.overall() if isinstance(sales, ProductMonths) else product_totals(sales)
    )
    loss_making = overall_totals.filter(F.col("gross_profit") < 0)
    with scaled_shuffle_partitions(loss_making):
        ranked_by_loss = with_rank(
            loss_making, F.col("gross_profit"), "loss_severity_rank", "product_id"
        )
    ranked_by_revenue = with_rank(
        ranked_by_loss, -F.col("net_revenue"), "revenue_rank", "product_id"
    )
    margin = F.col("profit_margin_pct")
    severity = (
        F.when(margin <= critical_margin, "Critical Loss")
        .when(margin <= severe_margin, "Severe Loss")
        .otherwise("Moderate Loss")
    )
    return ranked_by_revenue.join(dim_product, "product_id").select(
        *_CATALOGUE_COLUMNS,
        "net_revenue",
        "gross_revenue",
        "gross_profit",
        "profit_margin_pct",
        F.col("total_discount_amount").alias("total_discount_impact"),
        "units_sold",
        "order_count",
        "avg_discount_pct",
        "first_sale_date",
        "last_sale_date",
        "loss_severity_rank",
        "revenue_rank",
        severity.alias("loss_severity_band"),
    )


def loss_making_product_months(
    sales: DataFrame | ProductMonths, dim_product: DataFrame
) -> DataFrame:
    """Return each product's loss-making months, even if the product is profitable overall."""
    loss_months = _monthly_product_totals(sales, dim_product).filter(
        F.col("gross_profit") < 0
    )
    return loss_months.withColumns(month_columns()).select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        *_MONTH_COLUMNS,
        "net_revenue",
        "gross_profit",
        "profit_margin_pct",
        "units_sold",
        F.col("total_discount_amount").alias("total_discount_impact"),
        "avg_discount_pct",
        F.lit(LOSS_MAKING).alias("profitability_flag"),
    )


def top_products(sales: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the most profitable products per category. Each task shuffles only its local top N rows."""
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("gross_profit"), "product_id"
    )
    return (
        product_totals(sales)
        .join(products, "product_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select(
            "product_id",
            "category",
            "place",
            "product_name",
            "net_revenue",
            "gross_profit",
            "units_sold",
            "profit_margin_pct",
        )
    )


def product_actions(
    sales: DataFrame, invest_margin: int = 25, discontinue_margin: int = -10
) -> DataFrame:
    """Recommend whether to invest in, keep, review or discontinue each product, based on its overall margin."""
    profit = F.col("gross_profit")
    margin = F.col("profit_margin_pct")
    recommendation = (
        F.when((profit > 0) & (margin >= invest_margin), "invest")
        .when((profit < 0) & (margin <= discontinue_margin), "discontinue")
        .when(profit < 0, "review")
        .otherwise("keep")
    )
    return product_totals(sales, "category").select(
        "product_id",
        "category",
        "net_revenue",
        "gross_profit",
        "profit_margin_pct",
        recommendation.alias("advice"),
    )


def find_loss_streaks(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive loss months, flagging those that reach the latest month."""
    monthly_totals = materialize(
        sales.groupBy("product_id", order_month()).agg(
            *sum_columns("net_revenue", "gross_profit")
        )
    )
    latest_month = monthly_totals.agg(F.max("month_start_date")).scalar()
    loss_row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("month_start_date")
    )
    return (
        monthly_totals.filter(F.col("gross_profit") < 0)
        .withColumn("streak", month_index("month_start_date") - loss_row_number)
        .groupBy("product_id", "streak")
        .agg(
            F.min("month_start_date").alias("first_month"),
            F.max("month_start_date").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            *sum_columns("net_revenue", "gross_profit"),
        )
        .filter(F.col("month_count") >= min_months)
        .withColumn("is_ongoing", F.col("last_month") == latest_month)
        .drop("streak")
    )
