"""Calendar keys of a wall-clock time and month arithmetic on integer periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Calendar keys of the hourly rollup, in output order.
CALENDAR_KEYS = ("year", "month", "day", "hour", "dow")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour and weekday (1 = Sunday ... 7 = Saturday) of ``ts``."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "dow": F.dayofweek(ts),
    }


def hour_start(ts: Column) -> Column:
    """The wall-clock start of the hour holding ``ts``, as ``timestamp_ntz``.

    Built from calendar parts because ``date_trunc`` returns a zoned
    timestamp and would shift the value in a daylight-saving session zone.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_start(year: Column, month: Column) -> Column:
    """First instant of the month ``year``-``month`` as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that periods compare and subtract as integers."""
    return year * 12 + (month - 1)


def in_file_month(ts: Column, src_year: Column, src_month: Column) -> Column:
    """True when ``ts`` is non-NULL and falls in the file month; False otherwise."""
    return (
        ts.isNotNull()
        & (F.year(ts) == src_year)
        & (F.month(ts) == src_month)
    )


def lagged_month(date: Column, lag: int = 2) -> Column:
    """First day of the month ``lag`` months before the month of ``date``.

    A scheduler run dated in month M processes the data of month M - lag,
    because files are published some weeks after their month ends.
    """
    return F.add_months(F.trunc(F.to_date(date), "month"), -lag)


def epoch() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def wallclock_literal(value) -> Column:
    """A Python ``datetime`` as a ``timestamp_ntz`` literal with the same reading.

    A plain datetime literal would be read as a zoned timestamp in the
    session zone; going through its text keeps the wall-clock reading.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def micros_between(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (may be negative).

    The difference of two ``timestamp_ntz`` values is a day-time interval that
    does not depend on the session zone (``timestamp_diff`` does, across a
    daylight-saving gap), and it converts exactly to seconds.
    """
    seconds = (end - start).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def wallclock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock reading ``ts``."""
    return micros_between(epoch(), ts)


def wallclock_from_micros(micros: Column) -> Column:
    """Inverse of :func:`wallclock_micros`."""
    seconds = micros.cast("decimal(24,0)") / F.lit(1_000_000)
    return epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
