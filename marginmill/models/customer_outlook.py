"""Customer churn prediction and revenue forecasting over a future horizon.

Both models hold out the last ``horizon`` days. They train on customer snapshots from several dates
before that cutoff, predict as of the cutoff, and return predictions alongside actual outcomes.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.money import zero_if_null, total, sum_columns
from marginmill.operators.metrics import order_totals
from marginmill.scratch import materialize

HORIZON_DAYS = 180

# Training snapshot offsets, in days before the latest date with a known outcome: one snapshot per season.
TRAINING_LAGS = (0, 92, 185, 277)

# L2 penalty relative to the total loss over all examples, so small training sets are regularized more strongly.
_REGULARIZATION = 1.0

# Cap training labels at this multiple of the expected value so that one outlier account can't skew the fit.
_MAX_ORDER_DEVIATION = 4

# Each customer's order rate and order value are shrunk towards a prior equivalent to this much history.
_PRIOR_ORDERS, _PRIOR_DAYS = 1.0, 180


@dataclass(frozen=True)
class _History:
    """Daily order counts and revenue per customer, with the prediction cutoff date."""

    days: DataFrame
    cutoff: date
    horizon: int

    @classmethod
    def of(cls, sales: DataFrame, horizon: int, cutoff: date | None) -> "_History":
        daily_totals = materialize(
            order_totals(sales, "customer_id", "order_date")
            .groupBy("customer_id", "order_date")
            .agg(F.count("*").alias("orders"), *sum_columns("net_revenue"))
        )
        last_order_date = daily_totals.agg(F.max("order_date")).first()[0] or date(
            2000, 1, 1
        )
        return cls(
            daily_totals, cutoff or last_order_date - timedelta(horizon), horizon
        )

    def examples(self) -> DataFrame:
        return self._as_of([self.horizon + lag for lag in TRAINING_LAGS])

    def at_cutoff(self) -> DataFrame:
        return self._as_of([0])

    def _as_of(self, lags: list[int]) -> DataFrame:
        """Return features and outcomes for existing customers as of each lag, in days before the cutoff."""
        order_age = F.datediff(
            F.lit(self.cutoff.isoformat()).cast("date"), "order_date"
        ) - F.col("lag")
        is_past = order_age >= 0
        in_horizon = order_age.between(-self.horizon, -1)

        def sum_orders(in_period: Column) -> Column:
            return F.sum(F.when(in_period, F.col("orders")).otherwise(0))

        def sum_revenue(in_period: Column) -> Column:
            return zero_if_null(total(F.when(in_period, F.col("net_revenue"))))

        return (
            self.days.withColumn("lag", F.explode(F.lit(lags)))
            .groupBy("customer_id", "lag")
            .agg(
                F.min(F.when(is_past, order_age)).alias("recency_days"),
                F.max(order_age).alias("age_days"),
                sum_orders(is_past).alias("past_orders"),
                sum_revenue(is_past).alias("past_revenue"),
                sum_orders(in_horizon).alias("future_orders"),
                sum_revenue(in_horizon).alias("actual_revenue"),
            )
            .filter(F.col("past_orders") > 0)
        )


def _log_expected_orders(horizon: int) -> Column:
    """Return the log of the expected order count over the horizon at the customer's smoothed lifetime rate."""
    return F.log(
        (F.col("past_orders") + _PRIOR_ORDERS)
        / (F.col("age_days") + _PRIOR_DAYS)
        * horizon
    )


def _churn_features() -> list[Column]:
    """Return the churn features. All are bounded to avoid extrapolating for very large or very old accounts."""
    recency = F.col("recency_days")
    tenure = F.col("age_days")
    orders = F.col("past_orders")
    missed_orders = F.least(
        recency * orders / (tenure - recency + _PRIOR_DAYS), recency / 7
    )
    return [
        recency / (recency + 90),
        tenure / (tenure + 180),
        recency / (tenure + 30),
        missed_orders / (missed_orders + 3),
        1 / F.sqrt(orders),
        1 / orders,
    ]


def _fit_linear_predictor(examples: DataFrame, estimator: Estimator) -> Column:
    """Fit a generalized linear model to ``label`` and return its linear predictor as a column expression."""
    features = _churn_features()
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    # Round the coefficients for reproducibility: their low-order bits depend on task completion order.
    terms = [
        feature * round(float(weight), 6)
        for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, 6)))


def churn_scores(
    sales: DataFrame, horizon: int = HORIZON_DAYS, cutoff: date | None = None
) -> DataFrame:
    """Predict each customer's probability of placing no orders in the horizon, using logistic regression.

    Pass the latest order date as ``cutoff`` to score the future instead of backtesting. If the history has no
    known outcomes, or only one class, all customers get the same probability.
    """
    history = _History.of(sales, horizon, cutoff)
    churned = F.col("future_orders") == 0
    examples = materialize(
        history.examples().withColumn("label", churned.cast("double"))
    )
    num_examples, num_churned = examples.agg(F.count("*"), F.count_if(churned)).first()
    if 0 < num_churned < num_examples:
        # Standardization would leave a feature that varies for only one customer effectively unregularized.
        estimator = LogisticRegression(
            regParam=_REGULARIZATION / num_examples, standardization=False, tol=1e-4
        )
        log_odds = _fit_linear_predictor(examples, estimator)
    else:
        log_odds = F.lit(math.log((num_churned + 1) / (num_examples - num_churned + 1)))
    return history.at_cutoff().select(
        "customer_id",
        "recency_days",
        "past_orders",
        churned.alias("churned"),
        (1 / (1 + F.exp(-log_odds))).alias("churn_probability"),
    )


def value_forecast(
    sales: DataFrame, horizon: int = HORIZON_DAYS, cutoff: date | None = None
) -> DataFrame:
    """Forecast each customer's net revenue over the horizon as order count (Poisson regression) times order value.

    Pass the latest order date as ``cutoff`` to forecast the future instead of backtesting. If the history has no
    repeat orders, customers are assumed to keep their current order rate.
    """
    history = _History.of(sales, horizon, cutoff)
    log_orders = _log_expected_orders(horizon)
    # Downweight large accounts so that they don't dominate the fit.
    weight = 1 / (1 + F.exp(log_orders) / 10)
    label = F.least("future_orders", _MAX_ORDER_DEVIATION * (F.exp(log_orders) + 1))
    examples = materialize(
        history.examples().withColumns(
            {"label": label, "offset": log_orders, "weight": weight}
        )
    )
    num_examples, num_with_orders = examples.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_with_orders:
        estimator = GeneralizedLinearRegression(
            family="poisson",
            regParam=_REGULARIZATION / num_examples,
            tol=1e-3,
            offsetCol="offset",
            weightCol="weight",
        )
        log_orders += _fit_linear_predictor(examples, estimator)

    customers = history.at_cutoff()
    spend = F.greatest("past_revenue", F.lit(0))
    prior_order_value = (
        customers.agg(F.avg(spend / F.col("past_orders"))).scalar().cast("double")
    )
    order_value = (spend + prior_order_value * _PRIOR_ORDERS) / (
        F.col("past_orders") + _PRIOR_ORDERS
    )
    return customers.select(
        "customer_id",
        "past_revenue",
        "actual_revenue",
        (F.exp(log_orders) * order_value).alias("predicted_revenue"),
    )
