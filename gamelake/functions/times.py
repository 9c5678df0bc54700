"""Time-zone-independent date and time arithmetic on ``timestamp_ntz`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_date,
    make_dt_interval,
    timestamp_add,
    trunc,
    when,
)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside years 1-9999 (e.g. epoch millis)."""
    return add_seconds(
        epoch(), when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_add("SECOND", seconds.cast("long"), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fractional part."""
    return (end - start).cast("long")


def days_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(days=lit(days))


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its calendar month."""
    return trunc(timestamp.cast("date"), "month")


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the month; null unless the year is 1-9999 and the month is 1-12."""
    return make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )
