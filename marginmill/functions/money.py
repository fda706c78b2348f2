"""Exact decimal arithmetic. Results are rounded once, half away from zero, to two decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(value: Column | str) -> Column:
    """Cast a decimal or integer to the ``MONEY`` type used for reporting."""
    return _to_column(value).cast(MONEY)


def total(value: Column | str) -> Column:
    """Aggregate function: return the exact sum, cast to ``MONEY``."""
    return to_money(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def _safe_divide(dividend: Column | str, divisor: Column | str, factor: int) -> Column:
    # Decimal division rounds to its own result scale, so rounding again can be off by a cent.
    # Subtracting the remainder makes the division exact and truncates the quotient to three
    # decimal places, which is enough to round correctly to two.
    scaled = _to_column(dividend) * Decimal(1000 * factor)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return (thousandths * Decimal("0.001")).try_cast(MONEY)


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor``, or null if ``divisor`` is 0."""
    return _safe_divide(dividend, divisor, 1)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole``, or null if ``whole`` is 0."""
    return _safe_divide(part, whole, 100)


def percent_change(value: Column | str, prior: Column | str) -> Column:
    """Return the percent change relative to the signed prior value, so recovery from a loss is negative growth."""
    return percent(_to_column(value) - _to_column(prior), prior)


def mean(value: Column | str) -> Column:
    """Aggregate function: return the unweighted mean."""
    return ratio(F.sum(value), F.count(value))
