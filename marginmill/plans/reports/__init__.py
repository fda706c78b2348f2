"""The profitability summary and its sections."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.jobs.summary import write_summary
from marginmill.operators import reports
from marginmill.schemas import ORDER_LINES, ORDERS, PRODUCTS
from marginmill.scratch import scratch_path
from marginmill.star import Star


def profitability_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return a one-row summary of the input data, and write it to ``target`` with the five sections below."""
    return write_summary(
        spark, Star.read(spark, data_dir), target or scratch_path(spark, "summary")
    )["summary"]


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and margin per product category."""
    return reports.category_profitability(Star.read(spark, data_dir).wide)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions by net revenue."""
    return reports.top_regions(Star.read(spark, data_dir).wide)


def worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the largest losses."""
    star = Star.read(spark, data_dir)
    return reports.worst_products(star.wide, star.staged(PRODUCTS))


def high_volume_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold."""
    star = Star.read(spark, data_dir)
    return reports.high_volume_products(star.wide, star.staged(PRODUCTS))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and profit per customer segment."""
    return reports.segment_performance(Star.read(spark, data_dir).wide)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monetary totals over all staged lines, including orphans, for reconciliation with the order system."""
    return reports.sales_totals(Star.read(spark, data_dir).staged(ORDER_LINES))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of ordering customers who placed more than one order."""
    return reports.repeat_customer_rate(Star.read(spark, data_dir).staged(ORDERS))
