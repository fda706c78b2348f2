"""String cleaning and numeric parsing.

These expressions run on every value of every source, so several use a fast path for the common case.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def is_filled(text: str) -> Column:
    """Check that the value is not null, empty or all spaces."""
    return F.isnotnull(text) & ((F.col(text) >= "!") | (F.trim(text) != ""))


def is_short_ascii(text: str, max_length: int) -> Column:
    """Check that the value fits ``max_length`` and is ASCII, so uppercasing cannot lengthen it."""
    return (F.octet_length(text) <= max_length) & (
        F.length(text) == F.octet_length(text)
    )


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    return _null_if_empty(F.trim(text))


def normalize_id(text: Column | str) -> Column:
    """Trim and uppercase an id for comparison."""
    return F.upper(trim_to_null(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks to a single space, then trim."""
    return trim_to_null(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def is_number(text: Column) -> Column:
    """Match digits with an optional sign and decimal point; no exponent, thousands separator or currency symbol."""
    return text.rlike(r"^[+-]?(\d++\.?\d*+|\.\d++)\z")


def is_whole_number(text: Column) -> Column:
    """Like ``is_number``, but allow only zeros after the decimal point."""
    return text.rlike(r"^[+-]?(\d++\.?0*+|\.0++)\z")


def parse_number(text: Column) -> Column:
    """Parse a numeric string to a decimal that rounds to the same cents; null if it has over 14 integer digits.

    Non-zero digits beyond the third decimal place collapse to a single 1 (a sticky digit), so a value just
    above a rounding tie stays above it regardless of its precision.
    """
    shortened = F.regexp_replace(text, r"(?<=\.\d{3})0*+[1-9]\d*+", "1")
    may_exceed_scale = F.length(F.substring_index(text, ".", -1)) > 4
    return F.when(may_exceed_scale, shortened).otherwise(text).try_cast("decimal(18,4)")
