"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rentmart.functions.numbers import floor_div


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the day for a date or datetime."""
    return datetime(day.year, day.month, day.day)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz'{timestamp.isoformat(sep=' ')}'")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return expr(f"bigint(cast({end} - {start} AS decimal(18, 6)) * 1000000)")


def epoch_micros(time_col: str) -> Column:
    """Return the microseconds since 1970-01-01 00:00."""
    return micros_between("timestamp_ntz'1970-01-01'", time_col)


def minutes_between(start: str, end: str) -> Column:
    """Return the whole minutes from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), to_micros(timedelta(minutes=1)))


def time_bucket(time_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_size`` that contains ``time_col``."""
    return floor_div(epoch_micros(time_col), to_micros(bucket_size))


def hour_start(time_col: str) -> Column:
    """Truncate ``time_col`` to the hour."""
    return expr(
        f"cast(date({time_col}) AS timestamp_ntz) + make_dt_interval(0, hour({time_col}))"
    )


def month_start(time_col: str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return expr(f"trunc(date({time_col}), 'month')")
