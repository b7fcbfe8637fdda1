"""Feature expressions shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailgrid.functions.clock import hour_of_day, is_weekend

HOUR_CLASSES = 48


def hour_class(time: Column | str) -> Column:
    """Encode the hour of day as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour_of_day(time) + is_weekend(time).cast("int") * 24


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode `index` as an array of length `size`."""
    zero = F.lit(0.0)
    prefix = F.array_repeat(zero, index)
    suffix = F.array_repeat(zero, size - 1 - index)
    return F.concat(prefix, F.array(F.lit(1.0)), suffix)
