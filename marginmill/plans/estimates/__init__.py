"""Queries for sketch-based estimates and weighted samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators import sampling, sketches
from marginmill.operators.metrics import with_year_and_quarter
from marginmill.operators.sampling import DEFAULT_SEED
from marginmill.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from marginmill.scratch import materialize, scratch_path, overwrite_table
from marginmill.star import Star


def approx_buyer_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sketches per region and month, then roll them up into approximate buyer and order counts."""
    path = f"{target or scratch_path(spark, 'sketches')}/buyer_summaries"
    return sketches.roll_up_buyer_sketches(
        overwrite_table(
            sketches.build_buyer_sketches(Star.read(spark, data_dir).sales), path
        )
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles per year and channel."""
    sales = with_year_and_quarter(Star.read(spark, data_dir).sales)
    return sketches.order_value_percentiles(sales, ["year", "channel"])


def approx_customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to high, medium and low value tiers using approximate spend tertiles."""
    return sketches.customer_value_tiers(Star.read(spark, data_dir).sales)


def weighted_product_sample(
    spark: SparkSession, data_dir: str, draws: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample products from each category, weighted by units ordered, for price audits."""
    star = Star.read(spark, data_dir)
    weights = (
        star.staged(ORDER_LINES)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("weight"))
    )
    products = (
        star.staged(PRODUCTS)
        .select("product_id", "category")
        .join(weights, "product_id")
    )
    return sampling.weighted_sample(products, "product_id", ["category"], draws, seed)


def eligible_customer_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each order, sample a comparison customer who had joined by the order date, weighted by order count."""
    star = Star.read(spark, data_dir)
    orders = materialize(
        star.staged(ORDERS).select("order_id", "order_date", "customer_id")
    )
    weights = orders.groupBy("customer_id").agg(F.count("*").alias("weight"))
    customers = (
        star.staged(CUSTOMERS)
        .select("customer_id", "join_date")
        .join(weights, "customer_id")
    )
    return sampling.sample_eligible_members(
        orders.drop("customer_id"),
        "order_id",
        "order_date",
        customers,
        "customer_id",
        "join_date",
        seed,
    )
