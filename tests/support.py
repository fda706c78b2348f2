"""Helpers shared by the tests."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from marginmill.plans.specs import Spec
from tests.datasets import make_arrow_table


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def as_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by their non-float values."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def as_text(df: DataFrame, *columns: str) -> list[str]:
    """Format each row as a space-separated string for comparison with hand-computed results."""
    return [" ".join(map(str, row)) for row in as_tuples(df.select(*columns or "*"))]


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert as_tuples(actual) == as_tuples(expected.select(actual.columns))


def assert_matches_spec(result: pa.Table, spec: Spec, data_dir: str) -> None:
    """Assert that column names, types and rows match the spec's SQL result, within floating-point tolerance."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(spec.sql).to_arrow_table()
    actual = result.drop_columns(spec.open_columns)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert as_tuples(actual) == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in as_tuples(expected)
    ]


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
