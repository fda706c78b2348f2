"""Fitted models and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.models import (
    clusters,
    customer_outlook,
    discounts,
    margins,
    price_tests,
    revenue,
)
from marginmill.schemas import PRODUCTS
from marginmill.sources.extracts import read_table
from marginmill.star import Star


def margin_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer and product effects on order line margin."""
    return margins.margin_effects(Star.read(spark, data_dir).sales)


def discount_margin_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the margin points lost per additional discount point, by category."""
    return margins.discount_margin_slope(Star.read(spark, data_dir).sales)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per category three months ahead, with a backtest on the last three months."""
    return revenue.revenue_forecast(Star.read(spark, data_dir).sales)


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's churn risk as of 180 days before the last sale, alongside the actual outcome."""
    return customer_outlook.churn_scores(Star.read(spark, data_dir).sales)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual revenue per customer for the last 180 days."""
    return customer_outlook.value_forecast(Star.read(spark, data_dir).sales)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five behavioural clusters."""
    return clusters.cluster_customers(Star.read(spark, data_dir).sales)


def discount_depth_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most profitable discount per category and segment, based on price tests."""
    star = Star.read(spark, data_dir)
    offers = read_table(spark, data_dir, "discount_offers")
    return price_tests.recommend_discounts_from_tests(
        star.sales, offers, star.staged(PRODUCTS)
    )


def observed_discount_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend discounts without price tests, from the observed relationship between line quantity and discount."""
    return discounts.recommend_discounts_from_sales(Star.read(spark, data_dir).sales)
