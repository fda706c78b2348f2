"""Star schema dimensions, built from staged data. They do not track history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.dates import date_key, day_name, month_name
from marginmill.operators.joins import lookup_join
from marginmill.operators.ordering import with_surrogate_key
from marginmill.schemas import ORDERS, Dimension

_SUNDAY, _SATURDAY = 1, 7


def build_master_dimension(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the customer, product or region dimension with surrogate keys."""
    return with_surrogate_key(
        staged.select(dimension.source.columns), dimension.source.key, dimension.key
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct order date, rather than a full calendar."""
    date_col = "full_date"
    return (
        orders.select(F.col("order_date").alias(date_col))
        .distinct()
        .select(
            date_key(date_col).alias("date_key"),
            date_col,
            F.year(date_col).alias("year"),
            F.quarter(date_col).alias("quarter"),
            F.month(date_col).alias("month"),
            month_name(date_col).alias("month_name"),
            F.dayofmonth(date_col).alias("day_of_month"),
            F.dayofweek(date_col).alias("day_of_week"),
            day_name(date_col).alias("day_name"),
            F.dayofweek(date_col)
            .isin(_SUNDAY, _SATURDAY)
            .cast("int")
            .alias("is_weekend"),
        )
    )


def build_channel_dimension(orders: DataFrame) -> DataFrame:
    """Build the channel dimension from the distinct sales channels in ``orders``."""
    return with_surrogate_key(
        orders.select("channel").distinct(), "channel", "channel_key"
    )


def build_order_dimension(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the order dimension from order headers, adding order and channel surrogate keys."""
    keyed_orders = with_surrogate_key(
        orders.select(ORDERS.columns), "order_id", "order_key"
    )
    return lookup_join(keyed_orders, channels, "channel").select(
        "order_key",
        "order_id",
        "customer_id",
        "order_date",
        "region_id",
        "channel_key",
        "channel",
    )
