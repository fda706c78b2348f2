"""Test boundary cases of named queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from marginmill.plans.catalog import named_queries
from tests.datasets import DEFAULT_TIMESTAMP, write_tables
from tests.support import as_text

EARLIER_TIMESTAMP = datetime(2022, 1, 1)


def make_sales_tables(*sales):
    """Build raw tables from "day customer product quantity price discount cost" strings, one order per customer per day."""
    sales = [sale.split() for sale in sales]
    return {
        "raw_regions": [
            ("R1", "North", "Aland", EARLIER_TIMESTAMP),
            ("R2", "South", "Aland", EARLIER_TIMESTAMP),
        ],
        "raw_customers": [
            (f"C{n}", "Name", "Retail", "2020-01-01", EARLIER_TIMESTAMP)
            for n in range(1, 5)
        ],
        "raw_products": [
            (f"P{n}", "Name", "Tools", 1, 2, EARLIER_TIMESTAMP) for n in range(1, 7)
        ],
        "raw_orders": [
            (day + customer, customer, day, "R1", "web", EARLIER_TIMESTAMP)
            for day, customer, *_ in sales
        ],
        "raw_order_lines": [
            (
                f"L{n}",
                day + customer,
                product,
                int(quantity),
                *prices,
                EARLIER_TIMESTAMP,
            )
            for n, (day, customer, product, quantity, *prices) in enumerate(
                sales, start=1
            )
        ],
    }


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, tables, *columns, **options):
        return as_text(
            named_queries()[name](
                spark, write_tables(tmp_path / "data", tables), **options
            ),
            *columns,
        )

    return run_query


VISIT_TABLES = make_sales_tables(
    "2023-12-31 C1 P1 1 10 0 4",
    "2023-12-01 C2 P1 1 20 0 4",
    "2024-01-01 C1 P1 1 5 0 4",
    "2024-03-01 C1 P1 -1 10 0 4",
    "2024-03-02 C3 P1 1 7 0 4",
)


def test_retention_is_zero_before_empty_month_and_null_for_last_month(answer):
    assert answer("customer_retention", VISIT_TABLES) == [
        "2023-12-01 2 2 1 50.00",
        "2024-01-01 1 0 0 0.00",
        "2024-03-01 2 1 None None",
    ]


def test_cohort_lifetime_value_is_cumulative_and_averaged_over_all_members(answer):
    assert answer("cohort_lifetime_value", VISIT_TABLES) == [
        "2023-12-01 0 2 2 100.00 30.00 22.00 15.00 11.00",
        "2023-12-01 1 2 1 50.00 5.00 1.00 17.50 11.50",
        "2023-12-01 3 2 1 50.00 -10.00 -6.00 12.50 8.50",
        "2024-03-01 0 1 1 100.00 7.00 3.00 7.00 3.00",
    ]


def test_variance_is_null_for_null_budget_and_percentage_is_null_for_zero_budget(
    answer,
):
    budget_rows = [
        (1, date(2024, 1, 15), " Tools ", "40", None),
        (2, date(2024, 1, 1), "Tools", "40", None),
        (3, date(2024, 2, 1), "Tools", "0", "-10"),
        (4, None, "Tools", "9", "9"),
        (5, date(2024, 1, 1), " ", "9", "9"),
    ]
    assert answer(
        "budget_variance",
        make_sales_tables("2024-01-31 C1 P1 1 100 0 70")
        | {"budget_lines": budget_rows},
    ) == [
        "2024-01-01 Tools 100.00 80.00 20.00 25.00 30.00 None None None",
        "2024-02-01 Tools 0.00 0.00 0.00 None 0.00 -10.00 10.00 -100.00",
    ]


def test_loss_streak_spans_year_boundary_but_ends_at_gap_or_break_even_month(answer):
    loss_months = {
        "P1": "23-11 23-12 24-01 24-03",
        "P2": "24-01 24-02 24-03",
        "P3": "23-11 23-12 24-02 24-03",
    }
    losses = [
        f"20{month}-09 C1 {product} 1 10 0 11"
        for product in loss_months
        for month in loss_months[product].split()
    ]
    assert answer(
        "product_loss_streaks", make_sales_tables(*losses, "2024-01-09 C1 P3 1 10 0 10")
    ) == [
        "P1 2023-11-01 2024-01-01 3 30.00 -3.00 False",
        "P2 2024-01-01 2024-03-01 3 30.00 -3.00 True",
    ]


def test_loss_leader_counts_each_basket_once_and_requires_positive_net_profit(answer):
    basket = ["2024-01-01 C1 P1 1 10 0 12"] * 2 + ["2024-01-01 C1 P2 1 10 0 4"]
    tables = make_sales_tables(*basket, "2024-01-02 C1 P1 1 10 0 12")
    assert answer("loss_leader_baskets", tables) == ["P1 -6.00 2 1 10.00 6.00 False"]


def test_product_actions_at_margin_threshold_boundaries(answer):
    pricing = {
        "P1": "0 75",
        "P2": "0 75.01",
        "P3": "0 110",
        "P4": "0 109.99",
        "P5": "100 1",
    }
    tables = make_sales_tables(
        *[
            f"2024-01-01 C1 {product} 1 100 {discount_and_cost}"
            for product, discount_and_cost in pricing.items()
        ]
    )
    assert answer(
        "product_actions", tables, "product_id", "profit_margin_pct", "advice"
    ) == [
        "P1 25.00 invest",
        "P2 24.99 keep",
        "P3 -10.00 discontinue",
        "P4 -9.99 review",
        "P5 None review",
    ]


def test_date_gaps_are_filled_and_trailing_total_spans_28_days(answer):
    tables = make_sales_tables(
        "2024-02-01 C1 P1 1 10 0 4",
        "2024-02-28 C1 P1 1 0 0 0",
        "2024-03-01 C1 P1 1 5 0 4",
    )
    daily_rows = answer(
        "daily_sales_gap_fill",
        tables,
        "sales_date",
        "is_filled",
        "trailing_28d_revenue",
    )
    assert (len(daily_rows), daily_rows[-3:]) == (
        30,
        ["2024-02-28 False 10.00", "2024-02-29 True 0.00", "2024-03-01 False 5.00"],
    )


def test_executive_kpis_skip_gaps_for_prior_month_but_not_prior_year(answer):
    months = ("2023-02", "2023-11", "2024-02", "2024-04")
    tables = make_sales_tables(
        *[
            f"{month}-05 C1 P1 1 {price} 0 0"
            for price, month in enumerate(months, start=1)
        ]
    )
    columns = (
        "month_start_date",
        "prior_month_revenue",
        "prior_year_revenue",
        "ytd_revenue",
    )
    assert answer("mart_executive_kpis", tables, *columns) == [
        "2023-02-01 None None 1.00",
        "2023-11-01 1.00 None 3.00",
        "2024-02-01 2.00 1.00 3.00",
        "2024-04-01 3.00 None 7.00",
    ]


ARCHIVE_TABLES = {
    "archived_fact": [
        (
            "L1",
            "O1",
            20210228,
            1,
            1,
            1,
            1,
            "10",
            "4",
            "0",
            "10.02",
            "0",
            "10.02",
            "4",
            "6.02",
        ),
        (
            "L1",
            None,
            20210229,
            2,
            None,
            1,
            1,
            "10",
            None,
            "0",
            "10.03",
            "0",
            "10.03",
            "4",
            "6.03",
        ),
    ],
    "archived_dim_keys": [
        (1, "customer", "A"),
        (1, "customer", "B"),
        (1, "product", "A"),
        (2, "region", "A"),
    ],
}


@pytest.mark.parametrize(
    ("source", "rows", "expected"),
    [
        (
            "customers",
            [
                (" c1", " A \t\n B ", "small  TRADE", "2023-02-30"),
                ("c2", " ", None, " 2024-02-29"),
                (" ", "", "", ""),
            ],
            ["C1 A B Small Trade None", "C2 Unknown Unknown 2024-02-29"],
        ),
        (
            "products",
            [
                ("p1", " Lamp", " ", "1.015", "1.005"),
                ("p2", None, "Toys", "-0.004", None),
                ("p3", "A", "B", None, "1"),
            ],
            [
                "P1 Lamp None 1.02 1.00 False True True",
                "P2 None Toys 0.00 None False False False",
            ]
            + ["P3 A B None 1.00 True False False"],
        ),
        (
            "regions",
            [("r1", "far\r\nNORTH", "\t"), ("R1 ", None, "Aland")],
            ["R1 far NORTH None"],
        ),
        (
            "orders",
            [
                (f"o{n}", "c1 ", day, "", "")
                for n, day in enumerate(
                    ("29.02.2024", "2024-01-05 24:00:00", "20240105")
                )
            ],
            [
                "O0 C1 2024-02-29 None dd.MM.yyyy",
                "O1 C1 None None None",
                "O2 C1 2024-01-05 None yyyyMMdd",
            ],
        ),
    ],
)
def test_master_data_is_standardized_instead_of_rejected(
    answer, source, rows, expected
):
    assert (
        answer(
            f"standardize_{source}",
            {f"raw_{source}": [(*row, DEFAULT_TIMESTAMP) for row in rows]},
        )
        == expected
    )


def test_sales_join_to_account_version_effective_on_order_date(answer):
    tables = make_sales_tables(
        *[
            f"{day} C1 P1 1 10 0 4"
            for day in ("2023-01-01", "2024-01-31", "2024-02-01", "2024-04-01")
        ]
    )
    segments = [(1, "Retail"), (2, "Public"), (2, "Trade"), (3, "Trade"), (4, "Retail")]
    tables["raw_customers"] = [
        ("C1", "Name", segment, "2020-01-01", datetime(2024, month, 1, 23))
        for month, segment in segments
    ]
    assert answer(
        "customer_account_history",
        tables,
        "version_no",
        "segment",
        "valid_to",
        "net_revenue",
    ) == [
        "1 Retail 2024-02-01 23:00:00 20.00",
        "2 Trade 2024-04-01 23:00:00 10.00",
        "3 Retail None 10.00",
    ]


def test_rows_received_at_or_after_close_restate_month_and_preserve_closed_totals(
    spark, answer, tmp_path
):
    close_time = datetime(2024, 2, 6)
    just_before_close = datetime(2024, 2, 5, 23, 59, 59, 999_999)
    tables = make_sales_tables(
        "2024-01-01 C1 P1 1 10 0 4",
        "2024-01-02 C1 P1 1 20 0 4",
        "2024-01-03 C1 P9 1 40 0 4",
    )
    for quantity, received_at in ((2, just_before_close), (3, close_time)):
        tables["raw_order_lines"].append(
            ("L1", "2024-01-01C1", "P1", quantity, 10, 0, 4, received_at)
        )
    tables["raw_orders"].append(
        ("2024-01-02C1", "C1", "2024-02-02", "R1", "web", close_time)
    )
    tables["raw_products"].append(("P9", "Late", "Tools", 1, 2, close_time))
    assert answer("month_close_restatement", tables, target=str(tmp_path)) == [
        "2024-01-01 40.00 28.00 70.00 54.00 1 1 1 40.00 20.00 10.00",
        "2024-02-01 20.00 16.00 20.00 16.00 0 0 0 0.00 0.00 0.00",
    ]
    restated_df = spark.read.parquet(f"{tmp_path}/restated_lines")
    assert as_text(restated_df, "order_line_id", "change") == [
        "L1 changed",
        "L2 removed",
        "L3 added",
    ]
