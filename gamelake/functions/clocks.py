"""Parse PGN clock comments and time controls. All times are in tenths of a second."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    rpad,
    substring,
    substring_index,
    zeroifnull,
)

# Match clock readings such as [%clk 0:02:58.4] and time controls such as 180 or 180+2 (seconds).
CLOCK_PATTERN = r"\[%clk\s+([0-9]{1,3}:[0-9]{2}:[0-9]{2}(?:\.[0-9])?)\]"
TIME_CONTROL_PATTERN = r"\A([0-9]{1,6})(?:\+([0-9]{1,6}))?\z"


def readings(pgn: Column) -> Column:
    """Extract a game's clock readings as strings, alternating between White and Black."""
    return regexp_extract_all(pgn, lit(CLOCK_PATTERN), 1)


def reading_tenths(reading: Column) -> Column:
    """Convert an element of ``readings`` to the remaining time in tenths of a second."""
    hours = substring_index(reading, ":", 1).cast("long")
    minutes_seconds = rpad(substring_index(reading, ":", -2), len("MM:SS.T"), "0")
    minutes, seconds, tenths = (
        substring(minutes_seconds, start, 2).cast("long") for start in (1, 4, 7)
    )
    return ((hours * 60 + minutes) * 60 + seconds) * 10 + tenths


def base_tenths(time_control: Column) -> Column:
    """Return each side's starting time, or null for daily and unknown time controls."""
    return regexp_extract(time_control, TIME_CONTROL_PATTERN, 1).try_cast("long") * 10


def increment_tenths(time_control: Column) -> Column:
    """Return the per-move increment, or 0 if the time control does not specify one."""
    return (
        zeroifnull(
            regexp_extract(time_control, TIME_CONTROL_PATTERN, 2).try_cast("long")
        )
        * 10
    )
