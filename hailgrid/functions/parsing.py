"""Strict parsers for the text fields of CSV exports. Invalid input returns null and never raises.

Spark's built-in casts are too permissive for these exports ("NaN", "1d", dates without a time),
so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_TWELVE_HOUR_TIME_PATTERN = r"(?s)\A(0?[1-9]|1[0-2]):\d\d (.+)\z"


def parse_number(text: Column, sql_type: str = "double") -> Column:
    """Parse a decimal string with an optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(sql_type))


def parse_epoch_ms(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp as UTC and return epoch milliseconds."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(text.rlike(_DATETIME_PATTERN), F.unix_millis(timestamp))


def parse_clock_hour(text: Column) -> Column:
    """Parse the hour (0-23) from `h:mm AM`. Any suffix except AM (case-insensitive) means PM."""
    hour = F.regexp_extract(text, _TWELVE_HOUR_TIME_PATTERN, 1).try_cast("int")
    is_am = F.upper(F.regexp_extract(text, _TWELVE_HOUR_TIME_PATTERN, 2)) == "AM"
    return hour % 12 + F.when(is_am, 0).otherwise(12)


def parse_hour_start(date: Column, time: Column) -> Column:
    """Parse a `yyyy-MM-dd` date and 12-hour time to epoch milliseconds, truncated to the hour."""
    return (
        parse_epoch_ms(F.concat(date, F.lit(" 00:00:00")))
        + parse_clock_hour(time) * HOUR
    )
