"""Time expressions that do not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = _floor_divide(
        F.unix_micros(timestamp), SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given day."""
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, rounded down to whole seconds."""
    return _floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
