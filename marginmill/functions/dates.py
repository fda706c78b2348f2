"""Date arithmetic that is independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

# Date formats used by upstream order systems. The patterns are mutually exclusive.
DATE_FORMATS = {
    "yyyy-MM-dd": r"^(?<y>\d{4})-(?<m>\d\d)-(?<d>\d\d)\z",
    "yyyy/MM/dd": r"^(?<y>\d{4})/(?<m>\d\d)/(?<d>\d\d)\z",
    "dd.MM.yyyy": r"^(?<d>\d\d)\.(?<m>\d\d)\.(?<y>\d{4})\z",
    "yyyyMMdd": r"^(?<y>\d{4})(?<m>\d\d)(?<d>\d\d)\z",
    "yyyy-MM-dd HH:mm:ss": r"^(?<y>\d{4})-(?<m>\d\d)-(?<d>\d\d) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z",
}


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; null if it is invalid or outside the years 1900 to 2099.

    Every business date is parsed here, which caps grouping cardinality at 73,049 by day and
    2,400 by month.
    """
    return F.when(text.rlike(r"^(19|20)\d\d-\d\d-\d\d\z"), text.try_cast("date"))


def clamp_date(date: Column) -> Column:
    """Clamp a date to [1900-01-01, 2100-01-01], the range of ``parse_date`` plus one day."""
    return F.greatest(
        F.lit("1900-01-01").cast("date"),
        F.least(date, F.lit("2100-01-01").cast("date")),
    )


def detect_date_format(text: Column) -> Column:
    """Return the name of the matching format in ``DATE_FORMATS``, or null if none matches."""
    return F.coalesce(
        *[F.when(text.rlike(pattern), name) for name, pattern in DATE_FORMATS.items()]
    )


def to_iso_date_string(text: Column) -> Column:
    """Normalize a string in any of the ``DATE_FORMATS`` to yyyy-MM-dd; null if none matches."""
    conversions = [
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "${y}-${m}-${d}"))
        for pattern in DATE_FORMATS.values()
    ]
    return F.coalesce(*conversions)


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, the representation used for arrival times."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch())


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer to a date; null if it is invalid."""
    return parse_date(to_iso_date_string(key.cast("string")))


def month_key(date: Column | str) -> Column:
    """Return the date's month as a yyyyMM integer."""
    return F.year(date) * 100 + F.month(date)


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_label(date: Column) -> Column:
    """Format the date as yyyy-MM."""
    return date.cast("string").substr(1, 7)


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_name(date: Column | str) -> Column:
    return F.element_at(F.lit(MONTH_NAMES), F.month(date))


def day_name(date: Column | str) -> Column:
    return F.element_at(F.lit(DAY_NAMES), F.dayofweek(date))


def complete_months(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the whole months from a date to a later one; 31 January to 28 February is 0."""
    partial_month = (F.dayofmonth(end_date) < F.dayofmonth(start_date)).cast("int")
    return month_index(end_date) - month_index(start_date) - partial_month


def order_month() -> Column:
    """Truncate ``order_date`` to the month, as the grouping column ``month_start_date``."""
    return month_start("order_date").alias("month_start_date")


def month_columns() -> dict[str, Column]:
    """Return the calendar columns derived from ``month_start_date`` for monthly tables."""
    return {
        "year": F.year("month_start_date"),
        "month": F.month("month_start_date"),
        "month_name": month_name("month_start_date"),
        "year_month_key": month_key("month_start_date"),
    }
