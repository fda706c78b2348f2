"""Parse and validate CSV uploads from branches, stored as text with one row per file and any column layout.

Files are split into records by regular expressions inside Spark, and the records then go through the
same cleansing rules as any other source row. Each file is accepted or rejected as a whole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions.records import RECORD, fields
from marginmill.functions.text import normalize_id, is_filled
from marginmill.operators.cleansing import get_cleansing_rules
from marginmill.operators.joins import filter_by_keys
from marginmill.schemas import WAREHOUSE_SOURCES, Kind, Source
from marginmill.scratch import materialize

# Validating records costs far more than extracting them, so large files are validated in parallel chunks.
_RECORDS_PER_CHUNK = 1000


def _case_by_source(exprs: dict[Source, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("source_name") == source.name, expr)
            for source, expr in exprs.items()
        ]
    )


def _parse_records(files: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Parse files into one row per record, with a named string column for each field.

    Record 0 represents the file itself, and is the only row for a file that has a ``file_fault``.
    """
    is_known_source = (
        F.col("source_name").isin([source.name for source in sources]).eqNullSafe(True)
    )
    text = F.regexp_replace("file_text", "^\N{BYTE ORDER MARK}", "")
    has_missing_column = _case_by_source(
        {
            source: F.size(F.array_except(F.lit(source.columns), "header")) > 0
            for source in sources
        }
    )
    file_error = (
        F.when(~is_known_source, "unknown_source")
        .when(F.isnull("header"), "empty")
        .when(has_missing_column, "missing_column")
    )
    columns = list(dict.fromkeys(name for source in sources for name in source.columns))
    raw_records = F.when(F.isnull("file_fault"), F.col("lines")).otherwise(F.lit([""]))
    return (
        files.withColumn(
            "lines",
            F.when(is_known_source, F.regexp_extract_all(text, F.lit(RECORD), 0)),
        )
        .withColumn("header", fields(F.get("lines", 0)))
        .withColumn("file_fault", file_error)
        .withColumns(
            {name: F.array_position("header", name).cast("int") - 1 for name in columns}
        )
        .select(
            "file_id",
            "source_name",
            "file_fault",
            *columns,
            F.posexplode(raw_records).alias("record_no", "record"),
        )
        .repartition("file_id", F.floor(F.col("record_no") / _RECORDS_PER_CHUNK))
        .withColumn("cells", fields(F.col("record")))
        .select(
            "file_id",
            "source_name",
            "file_fault",
            "record_no",
            *[F.get("cells", F.col(name)).alias(name) for name in columns],
        )
    )


def _record_reject_reason(records: DataFrame, source: Source) -> Column:
    """Return the reject reason used in a load, except that a blank quantity rejects the file, not just the record."""
    quantity_cols = [
        field.name for field in source.fields if field.kind is Kind.QUANTITY
    ]
    blank_checks = [F.when(~is_filled(name), "bad_number") for name in quantity_cols]
    return F.coalesce(*blank_checks, get_cleansing_rules(records, source).reason)


def _validate_records(files: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return parsed records with a normalized ``record_id`` and an ``outcome``: the reject reason or ``kept``."""
    records = _parse_records(files, sources)
    outcome = F.coalesce(
        _case_by_source(
            {source: _record_reject_reason(records, source) for source in sources}
        ),
        F.lit("kept"),
    )
    return records.withColumns(
        {
            "record_id": normalize_id(
                _case_by_source({source: F.col(source.key) for source in sources})
            ),
            "outcome": F.when(F.col("record_no") == 0, F.col("file_fault")).otherwise(
                outcome
            ),
        }
    )


def _aggregate_file_verdicts(validated: DataFrame) -> DataFrame:
    def count_records(outcome: str) -> Column:
        return F.sum(F.when(F.col("outcome") == outcome, F.col("count")).otherwise(0))

    reject_reasons = (
        "unknown_source",
        "empty",
        "missing_column",
        "bad_number",
        "bad_date",
        "oversize",
    )
    has_duplicate_keys = F.bool_or((F.col("outcome") == "kept") & (F.col("count") > 1))
    verdict = F.coalesce(
        *[F.when(count_records(reason) > 0, reason) for reason in reject_reasons],
        F.when(has_duplicate_keys, "duplicate_key"),
        F.lit("ok"),
    )
    return (
        validated.groupBy("file_id", "outcome", "record_id")
        .count()
        .groupBy("file_id")
        .agg(
            verdict.alias("verdict"),
            F.when(verdict == "ok", count_records("kept")).alias("rows_kept"),
            F.when(verdict == "ok", count_records("missing_value")).alias(
                "rows_dropped"
            ),
        )
    )


def validate_uploads(files: DataFrame) -> DataFrame:
    """Return each file's validation result: ``ok`` with kept and dropped row counts, or its first reject reason."""
    return _aggregate_file_verdicts(
        _validate_records(files, [source.public for source in WAREHOUSE_SOURCES])
    )


def read_uploads(files: DataFrame, source: Source) -> DataFrame:
    """Return the valid records from one source's accepted files, cleaned and typed."""
    validated = _validate_records(
        files.filter(F.col("source_name") == source.name), [source.public]
    )
    records = materialize(
        validated.select(
            "file_id",
            "record_no",
            *get_cleansing_rules(validated, source.public).cleaned,
            "record_id",
            "outcome",
        )
    )
    accepted_files = _aggregate_file_verdicts(records).filter(F.col("verdict") == "ok")
    valid_records = records.filter(F.col("outcome") == "kept").drop(
        "record_id", "outcome"
    )
    return filter_by_keys(valid_records, accepted_files.select("file_id"))
