"""Arithmetic on ``timestamp_ntz`` columns, independent of the session and JVM time zones.

``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` all use the session time zone and shift
timestamps that fall in a daylight-saving gap. Subtracting two ``timestamp_ntz`` values does not.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# A Monday midnight before all valid timestamps, so slots are clock-aligned and weeks start Monday.
_SLOT_EPOCH = date(1, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def elapsed_whole_units(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), interval_lit(unit)
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional units."""
    return elapsed_whole_units(start, end, MICROSECOND) / (unit / MICROSECOND)


def slot_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, clock-aligned slot containing ``timestamp``."""
    return elapsed_whole_units(timestamp_ntz_lit(_SLOT_EPOCH), timestamp, width)


def slot_start(slot: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of a slot indexed by :func:`slot_index`."""
    return timestamp_ntz_lit(_SLOT_EPOCH) + interval_lit(width) * _to_column(slot)


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from the ``start`` month through the ``end`` month."""
    start_month = month_of(start)
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda i: F.add_months(start_month, i)
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(date(1970, 1, 1)) + interval_lit(
        MICROSECOND
    ) * F.unix_micros(instant)


def week_index(anchor: date, timestamp: Column | str) -> Column:
    """Return the index of the week containing ``timestamp``; week 0 starts at ``anchor``."""
    return F.floor(F.date_diff(day_of(timestamp), F.lit(anchor)) / WEEK.days).cast(
        "int"
    )


def week_start(anchor: date, week: Column | str) -> Column:
    """Return the start date of a week indexed by :func:`week_index`."""
    return F.date_add(F.lit(anchor), _to_column(week) * WEEK.days)
