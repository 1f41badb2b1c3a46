"""Time arithmetic on zone-less timestamps (``TIMESTAMP_NTZ``).

Everything here is built from Spark's own functions and stays inside
whole-stage code generation.  The results do not depend on the session time
zone, because nothing converts to or from a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"

# Layouts used by the reporting and ingestion jobs (Java datetime patterns).
LONG_LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"
SHORT_LABEL_PATTERN = "yy-MMM-dd HH"
SHORT_SECONDS_PATTERN = "yy-MMM-dd HH:mm:ss"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``'yyyy-MM-dd HH:mm:ss[.ffffff]'`` text."""
    return F.lit(value).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH_NTZ), col_(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds (fractional) since 1970-01-01 00:00."""
    return epoch_micros(ts) / F.lit(1_000_000.0)


def epoch_days(ts: Column | str) -> Column:
    """Days (fractional, to the microsecond) since 1970-01-01 00:00."""
    return epoch_micros(ts) / F.lit(86_400_000_000.0)


def hour_start(ts: Column | str) -> Column:
    """Truncate to the start of the hour, keeping ``TIMESTAMP_NTZ``."""
    c = col_(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", h, col_(ts))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", s, col_(ts))


def add_days(ts: Column | str, days: Column | int) -> Column:
    d = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_add("DAY", d, col_(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end`` (both hour starts)."""
    return F.timestamp_diff("HOUR", col_(start), col_(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds (fractional) from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(1_000_000.0)


def hour_sequence(start: Column | str, end: Column | str) -> Column:
    """Array of every hour start from ``start`` to ``end`` inclusive."""
    return F.sequence(col_(start), col_(end), F.expr("INTERVAL 1 HOUR"))


def week_start(d: Column | str) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    day = F.to_date(col_(d))
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date (``trunc`` works on dates only)."""
    return F.trunc(F.to_date(col_(d)), "month")
