"""Per-category revenue forecast: an exponentially weighted level times a monthly seasonal index.

Only months with sales count as observed. Months without sales are treated as missing data, not zero revenue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.dates import month_index, order_month
from marginmill.functions.money import zero_if_null, sum_columns
from marginmill.scratch import materialize

_SERIES_KEY_COLUMNS = ("category", "row_kind")


def _seasonal_index(weight: Column, weighted_ratio: Column, shrinkage: float) -> Column:
    """Return a calendar month's weighted mean ratio to the centred moving average, shrunk towards 1."""
    return (zero_if_null(weighted_ratio) + shrinkage) / (
        zero_if_null(weight) + shrinkage
    )


def _with_seasonality(observed: DataFrame, shrinkage: float) -> DataFrame:
    """Add the seasonal index, weighting each month's ratio by how much of the surrounding year was observed."""
    centred_window = (
        Window.partitionBy(*_SERIES_KEY_COLUMNS).orderBy("month").rangeBetween(-6, 6)
    )
    ratio = F.try_divide("revenue", F.avg("revenue").over(centred_window))
    weight = F.when(ratio.isNotNull(), (F.count("*").over(centred_window) - 1) / 12)
    season_window = Window.partitionBy(*_SERIES_KEY_COLUMNS, F.col("month") % 12)
    index = _seasonal_index(
        F.sum("weight").over(season_window),
        F.sum("weighted_ratio").over(season_window),
        shrinkage,
    )
    return observed.withColumns(
        {"weight": weight, "weighted_ratio": weight * ratio}
    ).withColumn("index", index)


def revenue_forecast(
    sales: DataFrame,
    horizon: int = 3,
    decay: float = 0.6,
    shrinkage: float = 0.1,
    fade_months: int = 6,
) -> DataFrame:
    """Forecast each category's next ``horizon`` months, and backtest on a holdout of the last ``horizon`` months.

    In the level, each month has ``decay`` times the weight of the next. ``shrinkage`` is the weight, in years of
    data, of a prior seasonal index of 1. Forecasts for inactive categories are damped: halved after ``fade_months``
    without sales, then at an increasing rate. Categories whose first sale falls in the holdout are excluded.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be 1 to 12 months")
    monthly_revenue = materialize(
        sales.groupBy("category", order_month()).agg(*sum_columns("net_revenue"))
    )
    origins = F.create_map(
        F.lit("backtest"), F.add_months("latest", -horizon), F.lit("forecast"), "latest"
    )
    observed = (
        monthly_revenue.withColumn(
            "latest", monthly_revenue.agg(F.max("month_start_date")).scalar()
        )
        .withColumn(
            "first", F.min("month_start_date").over(Window.partitionBy("category"))
        )
        .filter(F.col("first") <= F.add_months("latest", -horizon))
        .select("*", F.explode(origins).alias("row_kind", "origin"))
        .filter(F.col("month_start_date") <= F.col("origin"))
        .withColumn("month", month_index("month_start_date"))
        .withColumn("revenue", F.greatest("net_revenue", F.lit(0)).cast("double"))
        .withColumn(
            "recency",
            decay
            ** (
                F.max("month").over(Window.partitionBy(*_SERIES_KEY_COLUMNS))
                - F.col("month")
            ),
        )
    )

    def sum_for_target_month(name: str) -> Column:
        return F.sum(
            F.when(F.month("month_start_date") == F.month("target"), F.col(name))
        )

    level = F.sum(F.col("recency") * F.col("revenue")) / F.sum(
        F.col("recency") * F.col("index")
    )
    seasonality = _seasonal_index(
        sum_for_target_month("weight"),
        sum_for_target_month("weighted_ratio"),
        shrinkage,
    )
    inactivity = F.min(month_index("origin") - F.col("month")) / fade_months
    forecasts = (
        _with_seasonality(observed, shrinkage)
        .withColumn("step", F.explode(F.lit(list(range(1, horizon + 1)))))
        .withColumn("target", F.add_months("origin", "step"))
        .groupBy(*_SERIES_KEY_COLUMNS, "target")
        .agg(
            F.round(level * seasonality * 0.5 ** (inactivity**2), 2).alias(
                "forecast_revenue"
            )
        )
        .withColumnRenamed("target", "month_start_date")
    )
    actual = F.when(F.col("row_kind") == "backtest", zero_if_null("net_revenue")).alias(
        "actual_revenue"
    )
    return forecasts.join(
        monthly_revenue, ["category", "month_start_date"], "left"
    ).select("category", "month_start_date", "row_kind", actual, "forecast_revenue")
