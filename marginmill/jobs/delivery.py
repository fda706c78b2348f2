"""Check a multi-file delivery for schema drift before any job reads it."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill import files
from marginmill.operators.cleansing import stage_latest_records
from marginmill.schemas import RECEIVED_AT, WAREHOUSE_SOURCES, Source
from marginmill.session import run_concurrently, create_literal_df
from marginmill.sources import csv_files, extracts

_REPORT_SCHEMA = """
    file_format string, source_name string, batch_year int, row_count bigint, missing_columns string,
    may_read boolean, staged_rows bigint
"""


class _InspectionResult(NamedTuple):
    """A source's per-file row counts and missing columns, with a reader to call if validation passes."""

    rows: Mapping[str, int]
    missing: Mapping[str, Sequence[str]]
    read: Callable[[], DataFrame]


def _inspect_csv(spark: SparkSession, folder: str, source: Source) -> _InspectionResult:
    layouts = csv_files.source_layouts(spark, folder, source)
    return _InspectionResult(
        {
            file: count
            for layout in layouts
            for file, count in layout.rows.groupBy("file").count().collect()
        },
        {
            file: source.missing_from(layout.header)
            for layout in layouts
            for file in layout.files
        },
        lambda: csv_files.by_column_name(layouts, source),
    )


def _inspect_parquet(
    spark: SparkSession, folder: str, source: Source
) -> _InspectionResult:
    missing_columns = extracts.find_missing_columns(spark, folder, source)
    df = spark.read.schema(source.raw_schema).parquet(
        files.escape_glob(extracts.extract_path(folder, source))
    )
    row_counts = dict(df.groupBy("_metadata.file_path").count().collect())
    return _InspectionResult(
        row_counts,
        missing_columns,
        lambda: extracts.read_extract(spark, folder, source),
    )


def _parse_batch_year(file: str) -> int | None:
    match = re.search(r"/batch_year=(\d+)/[^/]*$", file)
    return match and int(match[1])


def check_source_schemas(
    spark: SparkSession, folder: str, file_format: str
) -> DataFrame:
    """Report the missing columns in a ``csv`` or ``parquet`` delivery, with one row per source and batch.

    A batch is a source's ``batch_year=<year>`` partition; all other files form a batch with a null year.
    ``may_read`` is true only if none of the source's files lacks a required column. In that case, ``staged_rows``
    counts the rows that would be staged, by year received; years without a batch count toward the null-year batch.
    """
    inspect = {"csv": _inspect_csv, "parquet": _inspect_parquet}[file_format]

    def validate_source(source: Source) -> list[tuple]:
        result = inspect(spark, folder, source)
        row_counts = Counter()
        missing_columns = defaultdict(set)
        staged_counts = Counter()
        for file, count in result.rows.items():
            row_counts[_parse_batch_year(file)] += count
        for file, names in result.missing.items():
            missing_columns[_parse_batch_year(file)] |= set(names) & set(
                source.public.columns
            )
        is_valid = not any(missing_columns.values())
        if is_valid and row_counts:
            for year, count in (
                stage_latest_records(result.read(), source)
                .groupBy(F.year(RECEIVED_AT))
                .count()
                .collect()
            ):
                staged_counts[year if year in row_counts else None] += count

        def build_report_row(year: int | None) -> tuple:
            names = (
                ",".join(
                    name for name in source.columns if name in missing_columns[year]
                )
                or None
            )
            return (
                file_format,
                source.name,
                year,
                row_counts[year],
                names,
                is_valid,
                staged_counts[year] if is_valid else None,
            )

        return list(map(build_report_row, row_counts))

    return create_literal_df(
        spark,
        [
            row
            for rows in run_concurrently(spark, validate_source, WAREHOUSE_SOURCES)
            for row in rows
        ],
        _REPORT_SCHEMA,
    )
