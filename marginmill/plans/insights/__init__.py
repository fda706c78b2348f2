"""Analytical queries about customers, products, regions and prices."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import baskets, customers, products
from marginmill.operators.cleansing import get_valid_rows
from marginmill.schemas import CUSTOMERS, DISCOUNTS, ORDER_LINES, PRODUCTS, REGIONS
from marginmill.star import Star


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by profit."""
    star = Star.read(spark, data_dir)
    return customers.top_customers(star.sales, star.staged(CUSTOMERS))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's buyers who buy again in the next calendar month."""
    return customers.retention(Star.read(spark, data_dir).sales)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active share, revenue and value per customer for each first-purchase cohort."""
    return customers.cohort_lifetime_value(Star.read(spark, data_dir).sales)


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total profit earned from the top customers and lost on the least profitable."""
    return customers.profit_concentration(Star.read(spark, data_dir).sales)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products in each category."""
    star = Star.read(spark, data_dir)
    return products.top_products(star.sales, star.staged(PRODUCTS))


def product_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to invest in, keep, review or discontinue each product."""
    return products.product_actions(Star.read(spark, data_dir).sales)


def product_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's streaks of at least three consecutive loss-making months."""
    return products.find_loss_streaks(Star.read(spark, data_dir).sales)


def loss_leader_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loss-making product's loss is offset by other items in the same orders."""
    return baskets.loss_leader_baskets(Star.read(spark, data_dir).sales)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return baskets.pair_affinity(Star.read(spark, data_dir).staged(ORDER_LINES))


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with strong co-purchase affinity so that profit can be analyzed per bundle."""
    return baskets.find_bundle_groups(Star.read(spark, data_dir).staged(ORDER_LINES))
