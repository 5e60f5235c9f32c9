"""Strict parsers for raw string columns. Each returns null for invalid input.

Spark's casts are lenient: they accept a bare year as a timestamp and ``1f`` as a number. A regex
therefore validates the format first, and the cast then rejects invalid values such as 30 February.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the value formats in trip and collision files.
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d{1,2}:\d{1,2}(?::\d{1,2})?"
ISO_TIME = (
    rf"{_YEAR}-\d{{1,2}}-\d{{1,2}}(?:[ T]\d{{1,2}}:\d{{1,2}}(?::\d{{1,2}}(?:\.\d+)?)?)?"
)
US_TIME = rf"(\d{{1,2}})/(\d{{1,2}})/({_YEAR})(?= {_TIME_OF_DAY}\z)"
ISO_DATE = rf"{_YEAR}-\d{{2}}-\d{{2}}"
US_DATE = rf"(\d{{2}})/(\d{{2}})/({_YEAR})\z"
DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER = r"[+-]?\d+"


def parse_time(text: str) -> Column:
    """Parse a TIMESTAMP_NTZ from YYYY-M-D (time optional) or M/D/YYYY (time required)."""
    return F.expr(
        f"try_cast({_normalize_to_iso_sql(text, ISO_TIME, US_TIME)} AS TIMESTAMP_NTZ)"
    )


def parse_date(text: str) -> Column:
    """Parse a date from MM/DD/YYYY or YYYY-MM-DD."""
    return F.expr(f"try_cast({_normalize_to_iso_sql(text, ISO_DATE, US_DATE)} AS DATE)")


def parse_second_of_day(text: str) -> Column:
    """Parse hour:minute[:second] into seconds since midnight."""
    timestamp_sql = f"try_cast('1970-01-01 ' || {_if_matches_sql(text, _TIME_OF_DAY)} AS TIMESTAMP_NTZ)"
    return F.expr(f"CAST({timestamp_sql} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INT)")


def parse_decimal(text: str) -> Column:
    """Parse a finite double."""
    number_sql = f"try_cast({_if_matches_sql(text, DECIMAL)} AS DOUBLE)"
    # Zero times infinity is NaN, so an overflow ends up as null.
    return F.expr(f"nanvl({number_sql} + 0 * {number_sql}, NULL)")


def parse_integer(text: str, sql_type: str = "INT") -> Column:
    """Parse an integer within the range of ``sql_type``."""
    return F.expr(f"try_cast({_if_matches_sql(text, INTEGER)} AS {sql_type})")


def clean_station_id(text: str) -> Column:
    """Strip the trailing '.0' from a station id that was exported as a float."""
    return F.expr(
        f"IF(endswith({text}, '.0'), left({text}, length({text}) - 2), {text})"
    )


def _if_matches_sql(text: str, pattern: str, otherwise: str = "NULL") -> str:
    return rf"IF({text} RLIKE r'^{pattern}\z', {text}, {otherwise})"


def _normalize_to_iso_sql(text: str, iso_pattern: str, us_pattern: str) -> str:
    us_to_iso_sql = f"IF({text} RLIKE r'^{us_pattern}', regexp_replace({text}, r'^{us_pattern}', '$3-$1-$2'), NULL)"
    return _if_matches_sql(text, iso_pattern, otherwise=us_to_iso_sql)
