"""Cleansing of raw extracts and uploads."""

from pyspark.sql import DataFrame, SparkSession
from marginmill.operators import standardize, uploads
from marginmill.operators.cleansing import get_rejected_rows
from marginmill.operators.joins import union_all
from marginmill.schemas import (
    CUSTOMERS,
    DISCOUNTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    RECEIVED_AT,
    REGIONS,
    WAREHOUSE_SOURCES,
    Source,
)
from marginmill.scratch import scratch_path, overwrite_table
from marginmill.session import run_concurrently
from marginmill.sources.extracts import read_extract, read_extracts, read_table


def load_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine rows that fail validation, and return the rejection reason and invalid column for each."""
    target = target or scratch_path(spark, "quarantine")

    def quarantine_rejects(source: Source) -> DataFrame:
        rejected_df = overwrite_table(
            get_rejected_rows(read_extract(spark, data_dir, source), source),
            f"{target}/{source.name}",
        )
        return rejected_df.drop(*source.columns)

    return union_all(run_concurrently(spark, quarantine_rejects, WAREHOUSE_SOURCES))


def upload_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV file and report the reason for any rejection."""
    return uploads.validate_uploads(read_table(spark, data_dir, "upload_files"))


def upload_order_lines_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted uploads into typed order lines."""
    return uploads.read_uploads(
        read_table(spark, data_dir, "upload_files"), ORDER_LINES
    )


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names and segments, and repair rows that staging would reject."""
    return standardize.standardize_customers(read_extract(spark, data_dir, CUSTOMERS))


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the product catalogue and flag suspect costs and categories."""
    return standardize.standardize_products(read_extract(spark, data_dir, PRODUCTS))


def standardize_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in region names."""
    return standardize.standardize_regions(read_extract(spark, data_dir, REGIONS))


def standardize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize order header keys and parse dates using fallback formats."""
    return standardize.standardize_orders(read_extract(spark, data_dir, ORDERS))
