"""Monthly metrics, dashboard measures and period-over-period comparisons."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import budget, daily, dashboard, metrics
from marginmill.sources.extracts import read_table
from marginmill.star import Star


def _sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_year_and_quarter(Star.read(spark, data_dir).sales)


def metric_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly monetary totals, with exact order, customer and line counts."""
    return metrics.sales_monthly(Star.read(spark, data_dir).sales)


def metric_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit margin, discount rate and cost share."""
    return metrics.profit_margin(metric_revenue(spark, data_dir))


def metric_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue, profit and units per order for each month."""
    return metrics.average_order_value(metric_revenue(spark, data_dir))


def metric_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth in revenue, profit, orders and order value against the previous month with sales."""
    return metrics.mom_growth(metric_revenue(spark, data_dir))


def metric_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth in revenue, profit, orders and order value against the same month a year earlier."""
    return metrics.yoy_growth(metric_revenue(spark, data_dir))


def metric_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of discounts by quarter, customer segment and channel."""
    return metrics.discount_totals(
        _sales_by_quarter(spark, data_dir), ["year", "quarter", "segment", "channel"]
    )


def metric_profit_and_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profit statement rollup by year, quarter, country and region, including the grand total."""
    return metrics.profit_statement(
        _sales_by_quarter(spark, data_dir), ["year", "quarter", "country", "region_id"]
    )


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the five dashboard measures over year, category, region and segment."""
    dimensions = ["year", "category", "region_id", "segment"]
    return dashboard.build_measure_cube(
        _sales_by_quarter(spark, data_dir), dimensions, within_order=["category"]
    )


def daily_sales_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series per region and category, with trailing 28-day revenue."""
    return daily.sales_trend(
        Star.read(spark, data_dir).sales, ["region_id", "category"]
    )


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue and profit with the budget, by month and category."""
    return budget.budget_variance(
        Star.read(spark, data_dir).sales, read_table(spark, data_dir, "budget_lines")
    )


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in revenue and profit for each category and month."""
    return metrics.yoy_growth_by(Star.read(spark, data_dir).sales, ["category"])
