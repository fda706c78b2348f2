"""Data marts used by the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import customers, daily, metrics, products
from marginmill.schemas import CUSTOMER_DIM, PRODUCT_DIM, REGION_DIM
from marginmill.star import Star


def mart_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one executive summary row per month: totals, margins, order averages and growth."""
    return metrics.monthly_trends(
        metrics.sales_monthly(Star.read(spark, data_dir).sales)
    )


def mart_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with prior-month, prior-year and year-to-date values."""
    return metrics.executive_kpis(
        metrics.sales_monthly(Star.read(spark, data_dir).sales)
    )


def mart_product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly product metrics, ranked within each category and flagged by margin."""
    return products.product_profitability(
        *Star.read(spark, data_dir).sales_with(PRODUCT_DIM)
    )


def mart_customer_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value, order frequency, margin and value tier for each customer with sales."""
    return customers.customer_profitability(
        *Star.read(spark, data_dir).sales_with(CUSTOMER_DIM)
    )


def mart_loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an overall loss, ranked and classified by severity."""
    return products.loss_making_products(
        *Star.read(spark, data_dir).sales_with(PRODUCT_DIM)
    )


def mart_loss_making_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's loss-making months."""
    return products.loss_making_product_months(
        *Star.read(spark, data_dir).sales_with(PRODUCT_DIM)
    )


def mart_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, profit, units and orders by region and channel."""
    return daily.daily_sales(
        Star.read(spark, data_dir).sales, ["region_id", "channel"]
    ).drop("order_line_count")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue, orders and margin per customer, avoiding the sort required for value tiers."""
    return customers.customer_metrics(Star.read(spark, data_dir).sales)
