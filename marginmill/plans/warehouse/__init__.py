"""Dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from marginmill.jobs.incremental import IncrementalFact, StoredDimension
from marginmill.operators import dimensions, facts, history
from marginmill.operators.cleansing import get_valid_rows
from marginmill.schemas import (
    CUSTOMER_DIM,
    CUSTOMERS,
    DISCOUNTS,
    ORDER_LINES,
    ORDERS,
    PRODUCT_DIM,
    PRODUCTS,
    REGION_DIM,
)
from marginmill.scratch import scratch_path, overwrite_table
from marginmill.session import disk_saving_mode
from marginmill.sources.extracts import read_extracts, split_at_cutoff
from marginmill.sources.warehouse import FACT, FACT_SCHEMA, write_fact
from marginmill.star import Star

DEFAULT_CUTOFF = "2025-07-01"


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension with surrogate keys."""
    return Star.read(spark, data_dir).dimension(REGION_DIM)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with surrogate keys and current catalogue values."""
    return Star.read(spark, data_dir).dimension(PRODUCT_DIM)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate keys."""
    return Star.read(spark, data_dir).dimension(CUSTOMER_DIM)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from distinct order dates, with calendar attributes."""
    return dimensions.build_date_dimension(Star.read(spark, data_dir).staged(ORDERS))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales channel dimension with surrogate keys."""
    return dimensions.build_channel_dimension(Star.read(spark, data_dir).staged(ORDERS))


def dim_order(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the order dimension with surrogate keys, and write the channel dimension it references to ``target``."""
    orders = Star.read(spark, data_dir).staged(ORDERS)
    target = target or scratch_path(spark, "dimensions")
    return dimensions.build_order_dimension(
        orders,
        overwrite_table(
            dimensions.build_channel_dimension(orders), f"{target}/dim_channel"
        ),
    )


def fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the sales fact table, with one row per order line, partitioned by month."""
    path = f"{target or scratch_path(spark, 'facts')}/{FACT}"
    with disk_saving_mode(spark):
        write_fact(Star.read(spark, data_dir).fact, path)
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*facts.FACT_COLUMNS)


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize order lines with product, order, region and segment attributes, leaving measures unrounded."""
    return Star.read(spark, data_dir).wide


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with measures and any additional discounts."""
    star = Star.read(spark, data_dir)
    return facts.enrich_lines(
        *map(star.staged, (ORDER_LINES, ORDERS, PRODUCTS, DISCOUNTS))
    )


def customer_account_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, and attribute each sale to the version in effect at the time."""
    star = Star.read(spark, data_dir)
    versions = history.build_customer_scd2(
        get_valid_rows(star.raw(CUSTOMERS), CUSTOMERS)
    )
    stored_versions = overwrite_table(
        versions, f"{target or scratch_path(spark, 'dimensions')}/customer_versions"
    )
    return history.with_sales_by_version(stored_versions, star.sales)


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the fact table as of the cutoff, merge all later rows, and return the merge outcome for each line."""
    initial_batch, incremental_batch = split_at_cutoff(
        read_extracts(spark, data_dir), cutoff
    )
    fact = IncrementalFact(spark, scratch_path(spark, "incremental"))
    fact.merge(initial_batch)
    return fact.changes_in(fact.merge(incremental_batch))


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Load customers as of the cutoff, upsert all later rows, and return the upsert outcome for each customer."""
    initial_batch, incremental_batch = split_at_cutoff(
        read_extracts(spark, data_dir, [CUSTOMERS]), cutoff
    )
    dimension = StoredDimension(spark, scratch_path(spark, "incremental"), CUSTOMER_DIM)
    dimension.upsert(initial_batch[CUSTOMERS])
    dimension.upsert(incremental_batch[CUSTOMERS])
    return dimension.changes_in(dimension.table.last_batch())
