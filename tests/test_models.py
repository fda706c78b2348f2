"""Test models against exact solutions, synthetic data with known answers and holdout data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginmill.functions.pricing import line_measures
from marginmill.models.clusters import cluster_customers
from marginmill.models.customer_outlook import churn_scores, value_forecast
from marginmill.models.discounts import recommend_discounts_from_sales
from marginmill.models.margins import margin_effects
from marginmill.models.price_tests import recommend_discounts_from_tests
from marginmill.models.revenue import revenue_forecast
from marginmill.schemas import PRODUCTS
from marginmill.scratch import materialize
from marginmill.sources.extracts import read_table
from marginmill.star import Star
from tests.datasets import OFFERS_SCHEMA
from tests.support import as_text, assert_same_rows, make_df


@pytest.fixture(scope="module")
def medium_sales(spark, sample_data):
    return materialize(Star.read(spark, str(sample_data / "sf0.01")).sales)


@pytest.fixture(scope="module")
def example_sales(spark, example_dir):
    return materialize(Star.read(spark, example_dir).sales)


def to_pandas(df):
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


@pytest.mark.parametrize("dataset", ["medium_sales", "awkward_sales", "example_sales"])
def test_margin_effects_match_closed_form_ridge_solution(request, dataset):
    sales_df = request.getfixturevalue(dataset)
    effects = margin_effects(sales_df).collect()
    member_index = {
        (row.member_type, row.member_id): n for n, row in enumerate(effects)
    }
    lines = (
        sales_df.where("net_revenue > 0")
        .select("customer_id", "product_id", "gross_profit", "net_revenue")
        .collect()
    )
    margins = np.clip(
        [float(100 * line.gross_profit / line.net_revenue) for line in lines], -100, 100
    )
    matrix = 10 * np.eye(len(effects))
    target = np.zeros(len(effects))
    for line, residual in zip(lines, margins - margins.mean()):
        indices = [
            member_index["customer", line.customer_id],
            member_index["product", line.product_id],
        ]
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += residual
    assert [row.effect for row in effects] == pytest.approx(
        np.linalg.solve(matrix, target), abs=0.04
    )


def test_revenue_backtest_error_is_within_fifteen_percent(large_sales):
    backtest = to_pandas(revenue_forecast(large_sales).where("row_kind = 'backtest'"))
    actual = backtest.actual_revenue.astype(float)
    assert (backtest.forecast_revenue - actual).abs().sum() <= 0.15 * actual.sum()


def test_revenue_backtest_does_not_leak_holdout_months(medium_sales):
    holdout_start = medium_sales.agg(
        F.add_months(F.trunc(F.max("order_date"), "month"), -2)
    ).first()[0]
    is_holdout = F.col("order_date") >= holdout_start
    perturbed_df = medium_sales.withColumn(
        "net_revenue", F.col("net_revenue") * F.when(is_holdout, 9).otherwise(1)
    )
    backtests = [
        revenue_forecast(df).where("row_kind = 'backtest'")
        for df in (medium_sales, perturbed_df)
    ]
    assert_same_rows(backtests[0].drop("actual_revenue"), backtests[1])


def test_revenue_forecast_uses_observed_months_for_short_sparse_and_discontinued_series(
    spark,
):
    months = [
        date(year, month, 1) for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    months_by_category = {
        "gap": [month for month in months if month != date(2025, 2, 1)],
        "short": [months[-7], *months[-5:]],
        "stray": months[-8:],
        "withdrawn": months[:6],
    }
    sales = [
        (category, month, 1000)
        for category in months_by_category
        for month in months_by_category[category]
    ]
    sales += [("stray", date(2022, 10, 1), 1), ("returns", months[-4], -5)]
    forecast_df = revenue_forecast(
        make_df(
            spark, sales, "category string, order_date date, net_revenue decimal(14,2)"
        )
    )
    expected = [level for level in (1000, 0, 1000, 1000, 0) for _ in range(6)]
    assert list(to_pandas(forecast_df).forecast_revenue) == pytest.approx(
        expected, abs=1
    )


def roc_auc(scores):
    num_churned = scores.churned.sum()
    num_retained = (~scores.churned).sum()
    return (
        scores.churn_probability.rank()[scores.churned].mean() - (num_churned + 1) / 2
    ) / num_retained


@pytest.mark.parametrize("dataset", ["medium_sales", "large_sales"])
def test_churn_scores_meet_auc_threshold_and_beat_constant_baseline(request, dataset):
    scores = to_pandas(churn_scores(request.getfixturevalue(dataset)))
    assert roc_auc(scores) >= 0.80
    assert (
        (scores.churn_probability - scores.churned) ** 2
    ).mean() < scores.churned.var(ddof=0)


def test_customer_models_are_robust_to_one_old_order(medium_sales):
    start_date = medium_sales.agg(F.add_months(F.max("order_date"), -17)).first()[0]
    recent_df = medium_sales.where(F.col("order_date") > start_date)
    old_df = (
        recent_df.orderBy("order_line_id")
        .limit(1)
        .withColumn("order_date", F.lit(date(2015, 1, 1)))
    )
    baseline, with_old = (
        roc_auc(to_pandas(churn_scores(df)))
        for df in (recent_df, recent_df.union(old_df))
    )
    assert baseline > 0.75 and abs(with_old - baseline) < 0.02
    baseline, with_old = (
        to_pandas(value_forecast(df)).predicted_revenue
        for df in (recent_df, recent_df.union(old_df))
    )
    assert with_old.median() == pytest.approx(baseline.median(), rel=0.1)


@pytest.mark.parametrize("dataset", ["medium_sales", "large_sales"])
def test_value_forecast_approximates_actual_ranking_and_total(request, dataset):
    forecast = to_pandas(value_forecast(request.getfixturevalue(dataset)))
    actual = forecast.actual_revenue.astype(float)
    assert forecast.predicted_revenue.rank().corr(actual.rank()) >= 0.45
    assert 0.5 <= forecast.predicted_revenue.sum() / actual.sum() <= 2


@pytest.mark.parametrize("model", [churn_scores, value_forecast])
def test_customer_predictions_ignore_data_after_cutoff(medium_sales, model):
    cutoff = medium_sales.agg(F.max("order_date")).first()[0] - timedelta(180)
    predictions_df = model(
        medium_sales.where(F.col("order_date") <= cutoff).repartition(3), cutoff=cutoff
    )
    assert list(to_pandas(predictions_df).iloc[:, -1]) == list(
        to_pandas(model(medium_sales)).iloc[:, -1]
    )


@pytest.mark.parametrize("dataset", ["awkward_sales", "example_sales"])
@pytest.mark.parametrize(
    ("model", "highest"),
    [(churn_scores, 1), (value_forecast, 1e18), (revenue_forecast, 1e18)],
)
def test_predictions_stay_in_range_on_edge_case_data(request, dataset, model, highest):
    predictions = to_pandas(model(request.getfixturevalue(dataset))).iloc[:, -1]
    assert len(predictions) and predictions.between(0, highest).all()


@pytest.mark.parametrize("dataset", ["large_sales", "awkward_sales"])
def test_clusters_have_low_inertia_and_are_deterministic(request, dataset):
    sales_df = request.getfixturevalue(dataset)
    assignments = to_pandas(cluster_customers(sales_df))
    features = assignments[
        ["recency_days", "total_orders", "total_spend", "avg_discount_pct"]
    ].to_numpy(float)
    features[:, :3] = np.log(features[:, :3] + [1, 0, 0])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = assignments.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.9
    assert np.choose(labels, distances).sum() <= (points**2).sum() / 2
    assert list(
        to_pandas(cluster_customers(sales_df.repartition(7))).cluster_id
    ) == list(labels)


def test_clustering_warns_when_not_converged(awkward_sales):
    with pytest.warns(UserWarning, match="within 1 rounds"):
        cluster_customers(awkward_sales, max_rounds=1)


@pytest.mark.parametrize(
    ("condition", "clusters"), [("true", 4), ("customer_id = 'CUS1'", 1)]
)
def test_fewer_customers_than_clusters(example_sales, condition, clusters):
    assignments = cluster_customers(example_sales.where(condition)).collect()
    assert sorted(row.cluster_id for row in assignments) == list(range(clusters))


@pytest.mark.parametrize(
    ("units_per_point", "advised"), [(0, "0.00 reduce"), (10, "35.00 deepen")]
)
def test_discount_recommendation_finds_known_optimum(spark, units_per_point, advised):
    """With demand of 100 + 10d units and a unit margin of 80 - d, profit peaks at discount d = 35."""
    lines = [
        ("A", "B", 100 + units_per_point * discount, 100, discount, 20)
        for discount in (0, 10, 20, 40)
    ] * 5
    schema = (
        "category string, segment string, quantity int, "
        "unit_price decimal(12,2), discount_percent decimal(5,2), unit_cost decimal(12,2)"
    )
    ignored = [("A", "B", -500, 100, 0, 20), ("a", " b", 1, 100, 100, 20)]
    recommendations_df = recommend_discounts_from_sales(
        make_df(spark, lines + ignored, schema).withColumns(line_measures())
    )
    max_profit = max(
        Decimal(20 * (100 + units_per_point * discount) * (80 - discount))
        for discount in range(41)
    )
    assert as_text(
        recommendations_df, "advised_discount_pct", "advice", "expected_profit"
    ) == [f"{advised} {max_profit:.2f}"]
    assert recommendations_df.first().order_line_count == 22


def test_discount_recommendations_have_non_negative_expected_gain(awkward_sales):
    rows = recommend_discounts_from_sales(awkward_sales).collect()
    assert rows and all(
        row.expected_gain >= 0 and 0 <= row.advised_discount_pct < 100 for row in rows
    )


def test_price_tests_compare_arms_within_each_test_and_require_sufficient_evidence(
    spark, example_sales
):
    """In category A, 5% off doubles demand; 10% adds no lift, but its traffic skews to the higher-converting product."""
    arms = [
        ("prd1", None, 10_000, 1000),
        ("prd1", 5, 1000, 200),
        ("prd1", 10, 90_000, 18_000),
    ]
    arms += [
        (" PRD2", 0, 90_000, 900),
        ("PRD2", 5, 90_000, 1800),
        ("PRD2", 10, 1000, 20),
        ("PRD2", 15, 0, 99),
    ]
    arms += [("PRD4", 0, 10, 1), ("PRD4", 5, 10, 3)]
    offers = [
        (0, date(2024, 1, 1), key, "RETAIL", discount, visits, units, units)
        for key, discount, visits, units in arms
    ]
    products_df = example_sales.select("product_id", "category").distinct()
    columns = ("category", "advised_discount_pct", "demand_lift_pct")
    recommendations_df = recommend_discounts_from_tests(
        example_sales, make_df(spark, offers, OFFERS_SCHEMA), products_df
    )
    assert as_text(recommendations_df, *columns) == ["A 5.00 99.08", "B 0.00 0.00"]
    assert (
        as_text(
            recommend_discounts_from_tests(
                example_sales, make_df(spark, [], OFFERS_SCHEMA), products_df
            ),
            "advice",
        )
        == ["untested"] * 2
    )


def test_price_test_recommendations_beat_flat_discount_on_holdout(
    spark, sample_data, large_sales
):
    data_dir = str(sample_data / "sf0.1")
    offers_df = read_table(spark, data_dir, "discount_offers")
    products_df = Star.read(spark, data_dir).staged(PRODUCTS)
    recommendations_df = recommend_discounts_from_tests(
        large_sales, offers_df.where("year(offer_date) < 2025"), products_df
    )
    holdout_df = (
        offers_df.where(
            "year(offer_date) = 2025 AND visit_count > 0 AND units_sold >= 0"
        )
        .join(products_df, "product_id")
        .groupBy(
            "category",
            "segment",
            F.expr("double(coalesce(discount_percent, 0)) AS depth"),
        )
        .agg(F.expr("sum(units_sold) / sum(visit_count) AS rate"))
        .join(recommendations_df, ["category", "segment"])
        .withColumn(
            "profit",
            F.expr("rate * (margin_at_depth_pct + advised_discount_pct - depth)"),
        )
    )
    outcomes = to_pandas(holdout_df)
    recommended_profit = outcomes.profit[
        outcomes.depth == outcomes.advised_discount_pct.astype(float)
    ].sum()
    assert recommended_profit > 1.1 * outcomes.groupby("depth").profit.sum().max()
    assert (
        recommended_profit
        > 0.9 * outcomes.groupby(["category", "segment"]).profit.max().sum()
    )
