from pyspark.sql import functions as F

from marginmill.operators.cleansing import (
    latest_versions,
    get_rejected_rows,
    stage_latest_records,
    get_valid_rows,
)
from marginmill.operators.standardize import nullify_missing_markers, normalize_dates
from marginmill.plans import staging
from marginmill.schemas import ALL_SOURCES, ORDER_LINES, ORDERS
from marginmill.sources.extracts import read_extract
from tests.datasets import DEFAULT_TIMESTAMP, write_tables
from tests.support import as_text, assert_same_rows, make_df

STRING_LINES_SCHEMA = ", ".join(
    f"{name} string" for name in (*ORDER_LINES.columns, "received_at")
)


def make_string_lines_df(spark, quantities_and_prices):
    rows = [
        (f"L{n}", "O", "P", *values, "", "1", str(DEFAULT_TIMESTAMP))
        for n, values in enumerate(quantities_and_prices)
    ]
    return make_df(spark, rows, STRING_LINES_SCHEMA)


def test_numeric_strings_of_any_length_round_half_to_even(spark):
    raw_values = [
        ("2.0", "0.125"),
        (" +3 ", "0.135"),
        ("-4.", "0.125" + "0" * 50 + "1"),
        (".0", "0" * 60 + "7."),
    ]
    assert as_text(
        get_valid_rows(make_string_lines_df(spark, raw_values), ORDER_LINES),
        "order_line_id",
        "quantity",
        "unit_price",
    ) == [
        "L0 2 0.12",
        "L1 3 0.14",
        "L2 -4 0.13",
        "L3 0 7.00",
    ]


def test_malformed_missing_and_overflowing_numbers_have_distinct_reject_reasons(spark):
    # Deliberately corrupted values, made up for this test.
    raw_values = [
        ("1.5", "1"),
        ("1", "1e3"),
        ("", "1"),
        ("2147483648", "1"),
        ("1", "9999999999.995"),
        ("9" * 50, "1"),
    ]
    assert as_text(
        get_rejected_rows(make_string_lines_df(spark, raw_values), ORDER_LINES),
        "record_id",
        "reason",
        "column_name",
    ) == [
        "L0 bad_number quantity",
        "L1 bad_number unit_price",
        "L2 missing_value quantity",
        "L3 oversize quantity",
        "L4 oversize unit_price",
        "L5 oversize quantity",
    ]


def test_every_raw_row_is_either_valid_or_rejected(spark, awkward_dir):
    for source in ALL_SOURCES:
        raw_df = read_extract(spark, awkward_dir, source)
        assert (
            get_valid_rows(raw_df, source).count()
            + get_rejected_rows(raw_df, source).count()
            == raw_df.count()
        )


def test_typed_and_string_extracts_produce_same_staged_rows(spark, awkward_dir):
    raw_df = read_extract(spark, awkward_dir, ORDER_LINES)
    string_df = raw_df.select([F.col(name).cast("string") for name in raw_df.columns])
    assert_same_rows(
        stage_latest_records(string_df, ORDER_LINES),
        stage_latest_records(raw_df, ORDER_LINES),
    )


def test_merging_staged_batches_matches_staging_full_extract(spark, awkward_dir):
    raw_df = read_extract(spark, awkward_dir, ORDER_LINES)
    first_df, second_df = (
        stage_latest_records(batch_df, ORDER_LINES)
        for batch_df in raw_df.randomSplit([1.0, 1.0], seed=1)
    )
    assert_same_rows(
        latest_versions(first_df.union(second_df), ORDER_LINES),
        stage_latest_records(raw_df, ORDER_LINES),
    )


def test_alternate_date_formats_and_null_markers_are_opt_in(spark):
    rows = [
        ("A", "C", "31.01.2024", "R", "NA", DEFAULT_TIMESTAMP),
        ("B", "NA", "2024-01-31", "R", "x", DEFAULT_TIMESTAMP),
    ]
    raw_df = make_df(spark, rows, ORDERS.raw_schema)
    normalized_df = normalize_dates(nullify_missing_markers(raw_df, ["NA"]), ORDERS)
    assert as_text(stage_latest_records(raw_df, ORDERS), *ORDERS.columns) == [
        "B NA 2024-01-31 R x"
    ]
    assert as_text(stage_latest_records(normalized_df, ORDERS), *ORDERS.columns) == [
        "A C 2024-01-31 R Unknown"
    ]
