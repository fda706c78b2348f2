"""Test that sketches and samples match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from marginmill.operators import sampling, sketches
from marginmill.operators.metrics import with_year_and_quarter
from marginmill.plans import estimates
from marginmill.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from marginmill.star import Star
from tests.support import as_tuples, make_df


@pytest.fixture(scope="module")
def lines(large_sales):
    columns = (
        "region_id",
        "year",
        "month(order_date) AS month",
        "channel",
        "customer_id",
        "order_id",
        "net_revenue",
    )
    return with_year_and_quarter(large_sales).selectExpr(*columns).toArrow().to_pandas()


def assert_rank_within_tolerance(sorted_values, estimate, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.005 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate must be one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_distinct_buyers_and_orders_are_within_five_percent(large_sales, lines):
    rollup = {
        row[:3]: row
        for row in sketches.roll_up_buyer_sketches(
            sketches.build_buyer_sketches(large_sales)
        ).collect()
    }
    for grouping in sketches.BUYER_GROUPINGS:
        for group_key, group in (
            lines.groupby(list(grouping)) if grouping else [((), lines)]
        ):
            row = rollup.pop(
                tuple(
                    map(
                        dict(zip(grouping, group_key)).get,
                        ("region_id", "year", "month"),
                    )
                )
            )
            assert row.approx_customers == pytest.approx(
                group.customer_id.nunique(), rel=0.05, abs=2
            )
            assert row.approx_orders == pytest.approx(
                group.order_id.nunique(), rel=0.05, abs=2
            )
    assert not rollup


def test_percentiles_are_observed_order_values_within_rank_tolerance(
    large_sales, lines
):
    order_values = lines.groupby(["year", "channel", "order_id"]).net_revenue.sum()
    for row in sketches.order_value_percentiles(
        with_year_and_quarter(large_sales), ["year", "channel"]
    ).collect():
        for name, quantile in sketches.ORDER_VALUE_QUANTILES.items():
            assert_rank_within_tolerance(
                sorted(order_values[row.year, row.channel]), row[name], quantile
            )


def test_value_tier_cutoffs_approximate_tertiles(large_sales):
    customers = sketches.customer_value_tiers(large_sales).collect()
    [(low, high)] = {(row.low_cut, row.high_cut) for row in customers}
    spends = sorted(row.total_spend for row in customers)
    assert_rank_within_tolerance(spends, low, 1 / 3)
    assert_rank_within_tolerance(spends, high, 2 / 3)
    tiers = ("Low Value", "Medium Value", "High Value")
    assert all(
        row.customer_value_segment == tiers[bisect_left((low, high), row.total_spend)]
        for row in customers
    )


def test_products_are_sampled_in_proportion_to_demand(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    star = Star.read(spark, data_dir)
    sales_df = star.staged(ORDER_LINES).join(star.staged(PRODUCTS), "product_id")
    demand = sales_df.groupBy("category", "product_id").sum("quantity").collect()
    weights = {
        (category, product): units
        for category, product, units in sorted(demand)
        if units > 0
    }
    sampled_rows = estimates.weighted_product_sample(spark, data_dir).collect()
    assert all(
        weights[row.category, row.product_id] == row.weight for row in sampled_rows
    )
    sample_counts = Counter(row.product_id for row in sampled_rows)
    total_weights = Counter()
    cdf_errors = Counter()
    for (category, _), weight in weights.items():
        total_weights[category] += weight
    for (category, product), weight in weights.items():
        cdf_errors[category] += (
            sample_counts[product] / 1000 - weight / total_weights[category]
        )
        assert abs(cdf_errors[category]) <= 0.09


def test_weighted_sample_depends_on_seed_but_not_partitioning(spark, spread_out):
    members = [
        (f"M{n}", "AB"[n < 10], weight)
        for n, weight in enumerate([0, -5, None, 10**12, *range(1, 60)])
    ]

    def collect_sample(session, seed):
        members_df = make_df(session, members, "id string, team string, weight bigint")
        return as_tuples(sampling.weighted_sample(members_df, "id", ["team"], 50, seed))

    sample = collect_sample(spark, 1)
    assert len(sample) == 100 and {
        member for team, _, member, _ in sample if team == "B"
    } == {"M3"}
    assert sample == collect_sample(spread_out, 1) != collect_sample(spark, 2)


def test_eligible_customer_sample_matches_expected_frequencies(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    star = Star.read(spark, data_dir)
    customer_orders_df = star.staged(ORDERS).join(star.staged(CUSTOMERS), "customer_id")
    customers = customer_orders_df.groupBy("customer_id", "join_date").count().collect()
    sampled_rows = estimates.eligible_customer_sample(spark, data_dir).collect()
    assert all(row.drawn_join_date <= row.order_date for row in sampled_rows)
    expected_counts = Counter()
    for day, order_count in Counter(row.order_date for row in sampled_rows).items():
        eligible = [
            (customer, join_date, weight)
            for customer, join_date, weight in customers
            if join_date <= day
        ]
        samples_per_weight = order_count / sum(weight for _, _, weight in eligible)
        for customer, join_date, weight in eligible:
            expected_counts[customer] += samples_per_weight * weight
            expected_counts[day.year, join_date.year] += samples_per_weight * weight
    sample_counts = Counter(row.drawn_customer_id for row in sampled_rows)
    sample_counts.update(
        (row.order_date.year, row.drawn_join_date.year) for row in sampled_rows
    )
    assert set(sample_counts) <= set(expected_counts)
    assert all(
        abs(sample_counts[group] - mean) <= 10 + 6 * math.sqrt(mean)
        for group, mean in expected_counts.items()
    )


def test_members_eligible_on_request_date_are_sampled_by_weight(spark, spread_out):
    days = (date(2019, 12, 31), date(2020, 1, 1), date(2021, 12, 31), date(2022, 1, 1))
    members = [
        ("a", 1, days[1]),
        ("b", 3, days[1]),
        ("c", 96, days[3]),
        ("d", 0, days[0]),
    ]
    requests = [(f"{day}/{n}", day) for day in days for n in range(2000)]

    def collect_sample(session):
        requests_df = make_df(session, requests, "request string, day date")
        members_df = make_df(session, members, "id string, weight bigint, joined date")
        return as_tuples(
            sampling.sample_eligible_members(
                requests_df, "request", "day", members_df, "id", "joined"
            )
        )

    sample = collect_sample(spread_out)
    assert len(sample) == 6000 and sample == collect_sample(spark)
    sample_counts = Counter((day, member) for _, day, member, _ in sample)
    for day in days[1:]:
        eligible_weights = {
            member: weight for member, weight, join_date in members if join_date <= day
        }
        for member, _, _ in members:
            expected_count = (
                2000 * eligible_weights.get(member, 0) / sum(eligible_weights.values())
            )
            assert abs(sample_counts[day, member] - expected_count) <= 4 * math.sqrt(
                expected_count
            )
