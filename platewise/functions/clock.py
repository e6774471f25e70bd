"""Time-zone-independent arithmetic on ``TIMESTAMP_NTZ`` and ``DATE`` columns.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps that fall in a
daylight saving time gap. These functions use calendar fields instead, so results are the same in every time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    explode,
    hour,
    lit,
    make_dt_interval,
    make_interval,
    minute,
    pmod,
    second,
    sequence,
    to_date,
    trunc,
    unix_date,
    when,
)

DAYS_PER_WEEK = 7
MINUTES_PER_DAY = 24 * 60


def epoch_minute(timestamp: Column | str) -> Column:
    """Return the minutes from 1970-01-01 00:00 to ``timestamp``, ignoring seconds."""
    return (
        unix_date(to_date(timestamp)).cast("long") * MINUTES_PER_DAY
        + hour(timestamp) * 60
        + minute(timestamp)
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in minutes, truncating both timestamps first: 10:00:50 to 10:01:10 is 1."""
    return epoch_minute(end) - epoch_minute(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in seconds, truncating both timestamps to whole seconds first."""
    return minutes_between(start, end) * 60 + second(end) - second(start)


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add ``minutes`` to a wall-clock timestamp."""
    return timestamp + make_dt_interval(mins=lit(minutes))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(to_date(date_col), "month")


def period_start(
    date_col: Column | str, anchor: date, period_days: int = DAYS_PER_WEEK
) -> Column:
    """Return the start date of the period containing a date or timestamp. Periods extend both ways from ``anchor``."""
    date_col = to_date(date_col)
    return date_sub(date_col, pmod(datediff(date_col, lit(anchor)), lit(period_days)))


def date_spine(start: Column, end: Column, step_days: int = 1) -> Column:
    """Generate one row every ``step_days`` days from ``start`` to ``end`` inclusive, or none for an empty range."""
    return explode(
        when(start <= end, sequence(start, end, make_interval(days=lit(step_days))))
    )
