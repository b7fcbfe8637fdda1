"""Column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    The stride doubles at each step, so the cost is O(n log n) rather than the O(n^2) of appending.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            totals, lambda total, i: total + F.zeroifnull(F.get(totals, i - stride))
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)
