"""Time buckets and calendar fields on epoch milliseconds.

Everything is integer arithmetic in UTC, so the session's time zone never affects a result.
Buckets are epoch-aligned, with an inclusive start and an exclusive end.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROS_PER_MS = 1000

# The epoch began on a Thursday, three days after a Monday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def midnight_ms(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def bucket_start(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the bucket start, or null on overflow (such as for a Long.MIN_VALUE sentinel)."""
    return F.try_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(width_ms)))


def bucket_end(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the exclusive bucket end. A time on a boundary belongs to the bucket it starts."""
    return bucket_start(epoch_ms, width_ms) + width_ms


def bucket_number(epoch_ms: Column | str, width_ms: int) -> Column:
    return F.floor(_to_column(epoch_ms) / width_ms)


def utc_date(epoch_ms: Column | str) -> Column:
    return F.date_from_unix_date(bucket_number(epoch_ms, DAY).cast("int"))


def hour_of_day(epoch_ms: Column | str) -> Column:
    return F.pmod(bucket_number(epoch_ms, HOUR), F.lit(24)).cast("int")


def weekday(epoch_ms: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (
        F.pmod(bucket_number(epoch_ms, DAY) + _EPOCH_DAYS_AFTER_MONDAY, F.lit(7)) + 1
    ).cast("int")


def is_weekend(epoch_ms: Column | str) -> Column:
    return weekday(epoch_ms) >= 6
