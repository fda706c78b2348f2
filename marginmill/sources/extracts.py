"""Readers for Parquet input tables, each a ``<name>.parquet`` file or directory in a single data directory."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marginmill import files
from marginmill.errors import MissingColumnsError, MissingInputError
from marginmill.functions.dates import to_utc
from marginmill.schemas import RECEIVED_AT, WAREHOUSE_SOURCES, Source
from marginmill.session import run_concurrently, apply_tuning

Extracts = dict[Source, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_tuning(spark).read.parquet(f"{data_dir}/{name}.parquet")


def extract_path(data_dir: str, source: Source) -> str:
    return f"{data_dir}/raw_{source.name}.parquet"


def _sentinel_sql(field: StructField) -> str:
    """Return a SQL literal for an extreme value of the column's type, for use as a sentinel."""
    data_type = field.dataType
    if data_type.typeName() == "decimal":
        return (
            "-"
            + "9" * (data_type.precision - data_type.scale)
            + "."
            + "9" * data_type.scale
        )
    sentinels = {
        "string": "'\U0010ffff'",
        "integer": "-2147483647",
        "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31'",
    }
    return sentinels[data_type.typeName()]


def _find_missing_columns_in_folder(
    spark: SparkSession, path: str, schema: StructType
) -> dict[str, list[str]]:
    """Detect each file's missing columns on the executors by defaulting them to sentinel values.

    Parquet statistics rule out sentinels in complete files, so little more than their footers is read. A file
    that returns a sentinel is reread without defaults, in case it actually contains that value.
    """
    sentinels = {field.name: _sentinel_sql(field) for field in schema}
    fields_with_defaults = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": _sentinel_sql(field)}
        )
        for field in schema
    ]
    sentinel_conditions = [
        f"{name} = {sentinel}" for name, sentinel in sentinels.items()
    ]

    def collect_columns_by_file(
        df: DataFrame, conditions: list[str]
    ) -> dict[str, list[str]]:
        name_exprs = [
            F.when(F.expr(condition), name)
            for name, condition in zip(sentinels, conditions)
        ]
        return dict(
            df.groupBy("_metadata.file_path")
            .agg(F.array_compact(F.array(*name_exprs)))
            .collect()
        )

    sentinel_df = (
        spark.read.schema(StructType(fields_with_defaults))
        .parquet(path)
        .filter(" OR ".join(sentinel_conditions))
    )
    candidates = collect_columns_by_file(
        sentinel_df, [f"bool_and({condition})" for condition in sentinel_conditions]
    )
    if not candidates:
        return {}
    raw_df = spark.read.schema(schema).parquet(
        *[files.escape_glob(unquote(uri)) for uri in candidates]
    )
    null_columns = collect_columns_by_file(
        raw_df, [f"count({name}) = 0" for name in sentinels]
    )
    return {
        file: [name for name in columns if name in null_columns[file]]
        for file, columns in candidates.items()
    }


def find_missing_columns(
    spark: SparkSession, data_dir: str, source: Source
) -> dict[str, list[str]]:
    """Map each incomplete file in an extract to its missing columns, both required and optional."""
    path = extract_path(data_dir, source)
    schema = StructType.fromDDL(source.raw_schema)
    if not files.exists(spark, path):
        raise MissingInputError(f"source {source.name} is missing in {data_dir}")
    if files.is_file(spark, path):
        actual_columns = files.read_parquet_columns(spark, path)
        missing_by_file = {
            path: [name for name in schema.names if name not in actual_columns]
        }
    else:
        missing_by_file = _find_missing_columns_in_folder(
            spark, files.escape_glob(path), schema
        )
    return {
        file: columns for file, columns in sorted(missing_by_file.items()) if columns
    }


def read_extract(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's raw rows using its declared schema.

    Spark reads missing columns as nulls, so the source is rejected if any file lacks a required column. The only
    optional columns are ``channel`` and ``received_at``; the latter defaults to the file modification time.
    """
    missing_by_file = find_missing_columns(apply_tuning(spark), data_dir, source)
    for file, columns in missing_by_file.items():
        if missing_required := [
            name for name in columns if name in source.public.columns
        ]:
            raise MissingColumnsError(source.name, missing_required, unquote(file))
    df = spark.read.schema(source.raw_schema).parquet(
        files.escape_glob(extract_path(data_dir, source))
    )
    if any(RECEIVED_AT in columns for columns in missing_by_file.values()):
        df = df.withColumn(
            RECEIVED_AT,
            F.coalesce(RECEIVED_AT, to_utc("_metadata.file_modification_time")),
        )
    return df.select(*source.columns, RECEIVED_AT)


def read_extracts(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = WAREHOUSE_SOURCES
) -> Extracts:
    """Read a job's input extracts, validating all their schemas before the job writes anything."""
    return dict(
        zip(
            sources,
            run_concurrently(spark, partial(read_extract, spark, data_dir), sources),
        )
    )


def split_at_cutoff(extracts: Extracts, cutoff: str) -> list[Extracts]:
    """Split extracts into rows received before the cutoff and rows received at or after it."""
    is_before_cutoff = F.col(RECEIVED_AT) < F.lit(cutoff).cast("timestamp_ntz")
    return [
        {source: raw_df.filter(condition) for source, raw_df in extracts.items()}
        for condition in (is_before_cutoff, ~is_before_cutoff)
    ]
