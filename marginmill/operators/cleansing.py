"""From raw rows to staged rows: clean the values, reject what can't be stored, keep one version per id.

Raw numbers may be typed, as in Parquet extracts, or text, as in CSV files.
"""

from collections.abc import Collection, Mapping
from decimal import Decimal
from functools import cache, cached_property, partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.functions import text
from marginmill.functions.dates import parse_date
from marginmill.operators.ordering import combine_by_key_range
from marginmill.schemas import RECEIVED_AT, TIMES_RECEIVED, Field, Kind, Source

# A row is rejected for the first of these that applies to any of its columns.
REJECT_REASONS = ("bad_number", "bad_date", "missing_value", "oversize")


class _ColumnRule(NamedTuple):
    """A column's cleaned value, and the conditions that it must meet, each by its reason for rejection."""

    value: Column
    conditions: dict[str, Column]


def _build_text_rule(field: Field) -> _ColumnRule:
    value = F.upper(F.trim(field.name)) if field.kind is Kind.ID else F.trim(field.name)
    if field.size is None:
        return _ColumnRule(value, {})
    return _ColumnRule(
        value,
        {
            "oversize": text.is_short_ascii(field.name, field.size)
            | (F.length(value) <= field.size)
        },
    )


def _build_numeric_rule(field: Field, number: Column) -> _ColumnRule:
    if field.kind is Kind.QUANTITY:
        quantity = number.try_cast("int")
        return _ColumnRule(
            quantity,
            {"bad_number": number == F.floor(number), "oversize": quantity.isNotNull()},
        )
    fits = F.abs(number) < 10**field.whole_digits - Decimal("0.005")
    return _ColumnRule(
        F.bround(number, 2).try_cast(field.staged_type),
        {"oversize": fits.eqNullSafe(True)},
    )


def _build_numeric_string_rule(field: Field) -> _ColumnRule:
    written = F.trim(field.name)
    value, conditions = _build_numeric_rule(field, text.parse_number(written))
    is_readable = (
        text.is_whole_number if field.kind is Kind.QUANTITY else text.is_number
    )
    is_short = F.length(F.substring_index(field.name, ".", 1)) < field.whole_digits
    return _ColumnRule(
        value,
        {
            "bad_number": is_readable(written),
            "oversize": is_short | conditions["oversize"],
        },
    )


def _build_column_rule(field: Field, raw_type: str) -> _ColumnRule:
    if field.kind is Kind.DATE:
        day = parse_date(F.trim(field.name))
        return _ColumnRule(day, {"bad_date": day.isNotNull()})
    if field.kind in (Kind.ID, Kind.TEXT):
        value, conditions = _build_text_rule(field)
    elif raw_type == "string":
        value, conditions = _build_numeric_string_rule(field)
    else:
        value, conditions = _build_numeric_rule(field, F.col(field.name))
    filled = (
        text.is_filled(field.name) if raw_type == "string" else F.isnotnull(field.name)
    )
    conditions = {
        reason: condition | ~filled for reason, condition in conditions.items()
    }
    if field.default is None:
        return _ColumnRule(value, {**conditions, "missing_value": filled})
    return _ColumnRule(
        F.when(filled, value).otherwise(F.lit(field.default).cast(field.staged_type)),
        conditions,
    )


class CleansingRules:
    """The cleaning rules of one source, as expressions over raw columns of the given types."""

    def __init__(self, source: Source, types: Mapping[str, str]):
        cells = {
            field.name: _build_column_rule(field, types[field.name])
            for field in source.fields
        }
        if RECEIVED_AT in types:
            stamp = F.col(RECEIVED_AT).try_cast("timestamp_ntz")
            cells[RECEIVED_AT] = _ColumnRule(
                stamp, {"missing_value": stamp.isNotNull()}
            )
        self.cleaned = tuple(cell.value.alias(name) for name, cell in cells.items())
        self._conditions = [
            (reason, name, cell.conditions[reason])
            for reason in REJECT_REASONS
            for name, cell in cells.items()
            if reason in cell.conditions
        ]

    @cached_property
    def is_valid(self) -> Column:
        return reduce(and_, [condition for _, _, condition in self._conditions])

    @cached_property
    def reason(self) -> Column:
        """Why a row is rejected; null for a valid row."""
        return F.coalesce(
            *[F.when(~condition, reason) for reason, _, condition in self._conditions]
        )

    @cached_property
    def column_at_fault(self) -> Column:
        return F.coalesce(
            *[F.when(~condition, name) for _, name, condition in self._conditions]
        )


@cache
def _get_cached_rules(
    _application: SparkContext, source: Source, raw_types: tuple[tuple[str, str], ...]
) -> CleansingRules:
    return CleansingRules(source, dict(raw_types))


def get_cleansing_rules(raw: DataFrame, source: Source) -> CleansingRules:
    """The rules for these raw rows. Building them takes hundreds of calls into the JVM, so they are shared."""
    return _get_cached_rules(raw.sparkSession.sparkContext, source, tuple(raw.dtypes))


def get_valid_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Every row that isn't rejected, cleaned and typed; repeats and older versions included."""
    rules = get_cleansing_rules(raw, source)
    return raw.filter(rules.is_valid).select(*rules.cleaned)


def _reject_columns(rules: CleansingRules, source: Source) -> list[Column | str]:
    return [
        *source.columns,
        F.lit(source.name).alias("source_name"),
        text.normalize_id(source.key).alias("record_id"),
        rules.reason.alias("reason"),
        rules.column_at_fault.alias("column_name"),
        RECEIVED_AT,
    ]


def get_rejected_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Every rejected row with its original values, its cleaned id, the reason and the column at fault."""
    rules = get_cleansing_rules(raw, source)
    return raw.filter(~rules.is_valid).select(_reject_columns(rules, source))


def classify_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Every row once, as a struct in either ``valid`` or ``rejected``; see ``valid_rows`` and ``rejected_rows``."""
    rules = get_cleansing_rules(raw, source)
    return raw.withColumn("is_valid", rules.is_valid).select(
        F.when(F.col("is_valid"), F.struct(*rules.cleaned)).alias("valid"),
        F.when(~F.col("is_valid"), F.struct(*_reject_columns(rules, source))).alias(
            "rejected"
        ),
    )


def latest_versions(
    rows: DataFrame, source: Source, carry: Collection[str] = ()
) -> DataFrame:
    """One row per id: the last received, and among those the one with the greatest values.

    This is an aggregate and not a window, so each task reduces its own copies of an id before the
    shuffle, and results can be combined again with later ones, adding up their ``times_received``.
    ``carry`` names further columns to take from the winning row.
    """
    values = [*source.columns[1:], RECEIVED_AT, *carry]
    version = F.struct(RECEIVED_AT, *source.columns[1:], *carry)
    times = F.sum(TIMES_RECEIVED) if TIMES_RECEIVED in rows.columns else F.count("*")
    return (
        rows.groupBy(source.key)
        .agg(F.max(version).alias("latest"), times.alias(TIMES_RECEIVED))
        .select(source.key, *[f"latest.{name}" for name in values], TIMES_RECEIVED)
    )


def latest_in_order(rows: DataFrame, source: Source) -> DataFrame:
    """``latest_versions`` of valid rows, in ranges of the id, as they are best stored."""
    counted = rows.withColumn(TIMES_RECEIVED, F.lit(1))
    return combine_by_key_range(
        counted, source.key, partial(latest_versions, source=source)
    )


def stage_latest_records(
    raw: DataFrame, source: Source, in_order: bool = False
) -> DataFrame:
    """The current version of each record. A rejected row never displaces a valid one.

    ``in_order`` is for rows that are about to be stored; see ``latest_in_order``.
    """
    return (latest_in_order if in_order else latest_versions)(
        get_valid_rows(raw, source), source
    )
