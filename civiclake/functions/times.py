"""Timestamp, duration and period helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.text import null_unless_matching
from civiclake.vocabulary import MONTH_NAMES, UNKNOWN_MONTH

ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    rf"{ISO_DATE_PATTERN}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,6}})?)?)?"
)
DAY_FIRST_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"

MICROSECONDS_PER_HOUR = 3.6e9


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime string as ``timestamp_ntz``, returning null if invalid.

    The format is validated first because Spark's cast also accepts a bare year, a time zone and year 0.
    """
    return null_unless_matching(text, f"(?!0000){ISO_TIMESTAMP_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def day_first_to_iso(text: Column) -> Column:
    """Convert DD/MM/YYYY to YYYY-MM-DD, leaving other strings unchanged."""
    return F.regexp_replace(text, rf"\A{DAY_FIRST_PATTERN}\z", "$3-$2-$1")


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional hours."""
    seconds = (end - start).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long") / MICROSECONDS_PER_HOUR


def hours(num_hours: float) -> Column:
    """Build a day-time interval of the given number of hours."""
    return F.make_dt_interval(secs=F.lit(num_hours * 3600).cast("decimal(18,6)"))


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(date_col.cast("string"), 1, 7)


def year_label(date_col: Column) -> Column:
    """Format a date as YYYY."""
    return F.substring(date_col.cast("string"), 1, 4)


def month_name(month: Column) -> Column:
    """Return the display name for a month number."""
    return F.coalesce(F.get(F.lit(list(MONTH_NAMES)), month - 1), F.lit(UNKNOWN_MONTH))
