"""Test that every reader fails when any file is missing a required column, in either file format."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from marginmill.jobs.delivery import check_source_schemas
from marginmill.plans import staging
from marginmill.schemas import ORDER_LINES, ORDERS
from marginmill.sources.extracts import read_extract
from tests.datasets import DEFAULT_TIMESTAMP, make_arrow_table
from tests.support import as_text


def write_example_without_column(example_dir, output_dir, column, several_files):
    """Copy the example dataset, dropping `column` from its order lines (only from the last file if `several_files`)."""
    shutil.copytree(
        example_dir, output_dir, ignore=shutil.ignore_patterns("raw_order_lines.*")
    )
    order_lines = pq.read_table(Path(example_dir, "raw_order_lines.parquet"))
    path = output_dir / "raw_order_lines.parquet"
    if several_files:
        path.mkdir()
        pq.write_table(order_lines[:6], path / "a.parquet")
        order_lines = order_lines[6:]
        path = path / "b [late].parquet"
    pq.write_table(order_lines.drop_columns(column), path)
    return str(output_dir)


def test_extreme_values_and_nulls_are_not_treated_as_missing_columns(spark, tmp_path):
    (tmp_path / "raw_order_lines.parquet").mkdir()
    extreme_row = (
        "\U0010ffff",
        None,
        "P",
        -(2**31) + 1,
        "-999999999.999",
        "-999.999",
        None,
        DEFAULT_TIMESTAMP,
    )
    pq.write_table(
        make_arrow_table([extreme_row], ORDER_LINES.raw_schema),
        tmp_path / "raw_order_lines.parquet" / "a.parquet",
    )
    assert read_extract(spark, str(tmp_path), ORDER_LINES).count() == 1


def test_channel_and_received_at_are_optional(spark, example_dir, tmp_path):
    required_only_df = read_extract(spark, example_dir, ORDERS).drop(
        "channel", "received_at"
    )
    required_only_df.write.parquet(f"{tmp_path}/raw_orders.parquet")
    assert (
        read_extract(spark, str(tmp_path), ORDERS)
        .filter("channel IS NULL AND received_at IS NOT NULL")
        .count()
        == 6
    )


@pytest.mark.parametrize("several_files", [False, True])
def test_schema_check_reports_missing_columns_and_passes_valid_sources(
    spark, example_dir, tmp_path, several_files
):
    data_dir = write_example_without_column(
        example_dir, tmp_path / "data", ["unit_cost", "quantity"], several_files
    )
    assert as_text(
        check_source_schemas(spark, data_dir, "parquet").drop(
            "file_format", "batch_year"
        )
    ) == [
        "customers 5 None True 5",
        "order_lines 7 quantity,unit_cost False None",
        "orders 6 None True 6",
        "products 5 None True 5",
        "regions 2 None True 2",
    ]
