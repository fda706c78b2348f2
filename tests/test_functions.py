import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marginmill.functions import dates
from marginmill.functions.money import percent_change, percent, ratio
from marginmill.functions.pricing import (
    discount_band,
    line_measures,
    measures_fit_fact_type,
)
from tests.support import as_text, make_df

LINE_SCHEMA = "quantity int, unit_price decimal(12,2), discount_percent decimal(5,2), unit_cost decimal(12,2)"


def divide_half_up(dividend, divisor):
    if not divisor:
        return None
    quotient = Fraction(dividend) / Fraction(divisor)
    return Decimal(math.floor(abs(quotient) * 100 + Fraction(1, 2))).scaleb(-2) * (
        1 if quotient >= 0 else -1
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", ["decimal(24,2)", "decimal(38,6)"])
def test_division_is_exact_and_rounded_once(spark, data_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randint(-(10**n), 10**n)).scaleb(-2)
        for n in rng.choices((1, 3, 9, 18), k=1000)
    ]
    pairs = list(zip(amounts[::2], amounts[1::2]))
    just_below_midpoint = ("49999999999999.99", "10000000000000000")
    pairs += [
        ("2.01", "2"),
        ("-2.01", "2"),
        ("2.01", "-2"),
        ("1", "0"),
        just_below_midpoint,
    ]
    df = make_df(session, pairs, f"a {data_type}, b {data_type}")
    for a, b, *results in df.select(
        "a", "b", ratio("a", "b"), percent("a", "b"), percent_change("a", "b")
    ).collect():
        assert results == [
            divide_half_up(a, b),
            divide_half_up(100 * a, b),
            divide_half_up(100 * (a - b), b),
        ]


def test_ratio_of_integers_uses_decimal_division(spark):
    assert as_text(
        make_df(spark, [(201, 200)], "a bigint, b bigint").select(ratio("a", "b"))
    ) == ["1.01"]


def test_line_measures_are_rounded_independently(spark):
    lines_df = make_df(
        spark, [(1, "10.10", "5", "10"), (-1, "10.10", "5", "10")], LINE_SCHEMA
    )
    assert as_text(lines_df.withColumns(line_measures()), *line_measures()) == [
        "-10.10 -0.51 -9.60 -10.00 0.41",
        "10.10 0.51 9.60 10.00 -0.41",
    ]


def test_measures_fit_fact_type_is_false_if_any_measure_overflows(spark):
    cases = {
        (10_000, "1000000", "-999.99", "-1000000"): True,
        (1000, "999999999.99", "0", "0"): True,
        (1000, "1000000000", "0", "0"): False,
        (1000, "999999999.99", "-0.01", "0"): False,
        (1000, "600000000", "0", "-600000000"): False,
    }
    rows = (
        make_df(spark, list(cases), LINE_SCHEMA)
        .select(measures_fit_fact_type(), *line_measures().values())
        .collect()
    )
    assert (
        [row[0] for row in rows]
        == [None not in list(row) for row in rows]
        == list(cases.values())
    )


def test_discount_bands_include_their_upper_bound(spark):
    cases = {
        "-1": "0-5%",
        "5": "0-5%",
        "5.01": "5-10%",
        "10": "5-10%",
        "20": "10-20%",
        "20.01": "20%+",
    }
    df = make_df(
        spark, [(discount,) for discount in cases], "discount_percent decimal(5,2)"
    )
    assert [row[0] for row in df.select(discount_band()).collect()] == list(
        cases.values()
    )


def test_complete_months(spark):
    cases = {
        (date(2023, 1, 31), date(2023, 2, 28)): 0,
        (date(1999, 10, 3), date(1999, 11, 3)): 1,
        (date(2022, 12, 15), date(2024, 1, 14)): 12,
    }
    df = make_df(spark, list(cases), "first date, last date").select(
        dates.complete_months("first", "last")
    )
    assert [row[0] for row in df.collect()] == list(cases.values())


def test_date_functions_handle_day_skipped_by_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    day = dates.parse_date(F.lit("2011-12-30"))
    date_parts = (
        dates.date_key(day),
        dates.day_name(day),
        dates.month_name(day),
        dates.month_label(day),
    )
    assert tuple(session.range(1).select(*date_parts).first()) == (
        20111230,
        "Friday",
        "December",
        "2011-12",
    )
