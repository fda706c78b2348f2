"""Standardize master data and order headers, for users who prefer to keep imperfect records rather than reject them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.dates import (
    detect_date_format,
    to_iso_date_string,
    parse_date,
)
from marginmill.functions.text import (
    normalize_id,
    is_filled,
    normalize_whitespace,
    trim_to_null,
)
from marginmill.schemas import Kind, Source

UNKNOWN = "Unknown"


def _get_latest_records(raw: DataFrame, key: str, **column_exprs: Column) -> DataFrame:
    """Select ``column_exprs`` from each key's last received row. Ties resolve to the greatest values, nulls lowest."""
    version = F.struct(
        "received_at", *[expr.alias(name) for name, expr in column_exprs.items()]
    )
    return (
        raw.filter(is_filled(key))
        .select(normalize_id(key).alias(key), version.alias("version"))
        .groupBy(key)
        .agg(F.max("version").alias("latest"))
        .select(key, *[f"latest.{name}" for name in column_exprs])
    )


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Normalize whitespace, convert segments to title case and fill blank names and segments with ``Unknown``."""
    return _get_latest_records(
        raw,
        "customer_id",
        customer_name=F.coalesce(normalize_whitespace("customer_name"), F.lit(UNKNOWN)),
        segment=F.coalesce(F.initcap(normalize_whitespace("segment")), F.lit(UNKNOWN)),
        join_date=parse_date(F.trim("join_date")),
    )


def standardize_products(raw: DataFrame) -> DataFrame:
    """Standardize the product catalogue and add data quality flags for cost and category."""
    catalogue = _get_latest_records(
        raw,
        "product_id",
        product_name=trim_to_null("product_name"),
        category=trim_to_null("category"),
        unit_cost=F.bround("unit_cost", 2).cast("decimal(12,2)"),
        unit_price=F.bround("unit_price", 2).cast("decimal(12,2)"),
    )
    cost = F.col("unit_cost")
    return catalogue.withColumns(
        {
            "bad_cost": cost.isNull() | (cost < 0),
            "bad_category": F.isnull("category"),
            "cost_above_price": (cost > F.col("unit_price")).eqNullSafe(True),
        }
    )


def standardize_regions(raw: DataFrame) -> DataFrame:
    """Normalize whitespace in region and country names."""
    return _get_latest_records(
        raw,
        "region_id",
        region_name=normalize_whitespace("region_name"),
        country=normalize_whitespace("country"),
    )


def standardize_orders(raw: DataFrame) -> DataFrame:
    """Normalize order header keys and parse dates in any supported format, recording the format in ``date_form``."""
    date_string = F.trim("order_date")
    return _get_latest_records(
        raw.withColumn("day", parse_date(to_iso_date_string(date_string))),
        "order_id",
        customer_id=normalize_id("customer_id"),
        order_date=F.col("day"),
        region_id=normalize_id("region_id"),
        date_form=F.when(F.isnotnull("day"), detect_date_format(date_string)),
    )


def normalize_dates(raw: DataFrame, source: Source) -> DataFrame:
    """Convert raw dates in any supported format to yyyy-MM-dd so that they pass load validation."""
    date_cols = [field.name for field in source.fields if field.kind is Kind.DATE]
    return raw.withColumns(
        {name: F.coalesce(to_iso_date_string(F.trim(name)), name) for name in date_cols}
    )


def nullify_missing_markers(raw: DataFrame, markers: Collection[str]) -> DataFrame:
    """Replace missing-value markers, such as ``NA``, with null in all string columns."""
    string_cols = [name for name, data_type in raw.dtypes if data_type == "string"]
    return raw.withColumns(
        {
            name: F.when(~F.trim(name).isin(*markers), F.col(name))
            for name in string_cols
        }
    )


def with_insensitive_collation(df: DataFrame, *columns: str) -> DataFrame:
    """Apply a collation so that grouping and joining on ``columns`` ignore case, accents and trailing spaces."""
    return df.withColumns(
        {name: F.collate(name, "UNICODE_CI_AI_RTRIM") for name in columns}
    )
