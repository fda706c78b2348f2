"""Test the business rules against hand-calculated results for seven order lines."""

import pytest

from marginmill.operators import dashboard, reports
from marginmill.operators.standardize import with_insensitive_collation
from marginmill.plans import marts, warehouse
from marginmill.schemas import ORDERS
from marginmill.star import Star
from tests.support import as_text, make_df


def test_monthly_growth_skips_missing_months_and_uses_signed_denominator(
    spark, example_dir
):
    columns = (
        "year_month_key net_revenue gross_profit order_count profit_margin_pct average_order_value "
        "revenue_mom_growth_pct profit_mom_growth_pct revenue_yoy_growth_pct"
    )
    assert as_text(marts.mart_monthly_trends(spark, example_dir), *columns.split()) == [
        "202301 252.47 99.47 1 39.40 252.47 None None None",
        "202302 9.60 -60.41 1 -629.27 9.60 -96.20 -160.73 None",
        "202304 1000.00 50.00 1 5.00 1000.00 10316.67 -182.77 None",
        "202401 180.00 60.00 2 33.33 90.00 -82.00 20.00 -28.70",
    ]


def test_dim_date_covers_all_order_dates_and_starts_week_on_sunday(spark, example_dir):
    assert as_text(
        warehouse.dim_date(spark, example_dir),
        "date_key",
        "day_of_week",
        "day_name",
        "is_weekend",
    ) == [
        "20230131 3 Tuesday 0",
        "20230228 3 Tuesday 0",
        "20230415 7 Saturday 1",
        "20240107 1 Sunday 1",
        "20240229 5 Thursday 0",
    ]


def test_product_flags(spark, example_dir):
    mart_df = marts.mart_product_profitability(spark, example_dir)
    assert as_text(
        mart_df,
        "product_id",
        "is_loss_making",
        "is_high_revenue_low_margin",
        "profitability_flag",
    ) == [
        "PRD1 0 0 High Margin",
        "PRD1 0 0 High Margin",
        "PRD2 1 1 Loss Making",
        "PRD3 1 0 Loss Making",
        "PRD4 0 0 High Margin",
        "PRD5 0 1 High Revenue Low Margin",
    ]


def test_customer_frequency_and_tiers(spark, example_dir):
    columns = "customer_id total_spend average_order_value customer_tenure_days orders_per_month value_tertile"
    assert as_text(
        marts.mart_customer_profitability(spark, example_dir), *columns.split()
    ) == [
        "CUS1 262.07 131.04 28 2.00 1",
        "CUS2 1000.00 1000.00 0 1.00 1",
        "CUS3 90.00 90.00 0 1.00 2",
        "CUS4 90.00 90.00 0 1.00 3",
    ]


def test_zero_revenue_product_has_null_margin_and_moderate_loss_band(
    spark, example_dir
):
    columns = "product_id profit_margin_pct loss_severity_rank revenue_rank loss_severity_band"
    assert as_text(
        marts.mart_loss_making_products(spark, example_dir), *columns.split()
    ) == [
        "PRD2 -4.27 2 1 Moderate Loss",
        "PRD3 None 1 2 Moderate Loss",
    ]


def test_repeat_customer_rate_includes_orders_without_lines(spark, example_dir):
    assert as_text(
        reports.repeat_customer_rate(Star.read(spark, example_dir).staged(ORDERS))
    ) == ["6 50.00"]


@pytest.mark.parametrize(("distinct", "orders"), [(False, 7), (True, 5)])
def test_dashboard_counts_lines_as_orders_unless_distinct_is_enabled(
    spark, example_dir, distinct, orders
):
    totals = dashboard.compute_measures(
        Star.read(spark, example_dir).sales, count_distinct_orders=distinct
    ).first()
    assert (str(totals.total_revenue), str(totals.total_profit)) == (
        "1442.07",
        "149.06",
    )
    assert totals.total_orders == orders
    assert totals.profit_margin == pytest.approx(149.06 / 1442.07)
    assert totals.average_order_value == pytest.approx(1442.07 / orders)


def test_dashboard_margin_is_zero_without_revenue(spark, example_dir):
    by_product_df = dashboard.compute_measures(
        Star.read(spark, example_dir).sales, ["product_id"]
    )
    assert by_product_df.filter("product_id = 'PRD3'").first().profit_margin == 0


def test_insensitive_collation_ignores_case_accents_and_trailing_spaces(spark):
    df = make_df(spark, [("Café",), ("CAFE ",), ("cafe",), ("Tea",)], "category string")
    assert as_text(
        with_insensitive_collation(df, "category").groupBy("category").count(), "count"
    ) == ["1", "3"]
