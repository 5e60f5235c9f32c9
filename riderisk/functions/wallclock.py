"""Date parts and durations for wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_start(timestamp: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def weekday_name(weekday: str) -> Column:
    """Return the English day name for a Spark ``weekday`` number (0 is Monday)."""
    return F.expr(f"get(array{WEEKDAYS}, {weekday})")


def is_weekend(weekday: str) -> Column:
    """Return whether a weekday number is Saturday or Sunday, or false if it is null."""
    return F.expr(f"coalesce({weekday} >= 5, false)")


def hour_of_second(second_of_day: str) -> Column:
    """Convert seconds since midnight to the hour of day."""
    return F.expr(f"CAST({second_of_day} DIV 3600 AS INT)")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return ``end - start`` as signed, fractional seconds.

    Uses direct subtraction because ``timestampdiff`` applies the session time zone and is off by
    an hour across a daylight-saving transition.
    """
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def whole_seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` after truncating both timestamps to whole seconds."""
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return F.expr(
        f"CAST({end} - {origin} AS BIGINT) - CAST({start} - {origin} AS BIGINT)"
    )


def utc_now() -> Column:
    """Return the current UTC time, for use as a load timestamp."""
    return F.expr("convert_timezone('UTC', localtimestamp())")
