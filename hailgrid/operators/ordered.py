"""Skew-resistant window calculations (lag, running total, rank).

A window partitioned by key puts all rows of a key into one task. Here the rows are instead
range-partitioned into evenly sized slices, so a hot key can span several. Each slice is computed
independently and then combined with one summary row aggregated across the key's slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.columns import null_safe_join_condition
from hailgrid.workspace import cached, materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """An aggregate over a window frame of a key's ordered rows.

    `fold` aggregates rows within a slice and slice summaries across slices. `combine` merges
    the two results; the second is null for a key contained in a single slice.
    """

    column: str
    frame: tuple[int, int]
    fold: Callable[[str], Column]
    summary: Column
    combine: Callable[[str, str], Column]


def sum_before(column: str) -> Measure:
    """Return a measure for the sum over the key's preceding rows, or 0 on its first row."""

    def add(within_slice: str, across_slices: str) -> Column:
        return F.zeroifnull(within_slice) + F.zeroifnull(across_slices)

    return Measure(column, _PRECEDING_FRAME, F.sum, F.sum(column), add)


def sum_per_key(column: str) -> Measure:
    """Return a measure for the sum over all the key's rows."""
    return Measure(
        column,
        _UNBOUNDED_FRAME,
        F.sum,
        F.sum(column),
        lambda subtotal, total: F.coalesce(total, subtotal),
    )


def max_before(column: str) -> Measure:
    """Return a measure for the maximum over the key's preceding rows."""
    return Measure(column, _PRECEDING_FRAME, F.max, F.max(column), F.greatest)


def min_before(column: str) -> Measure:
    """Return a measure for the minimum over the key's preceding rows."""
    return Measure(column, _PRECEDING_FRAME, F.min, F.min(column), F.least)


def last_before(column: str) -> Measure:
    """Return a measure for the last non-null value in the key's preceding rows."""
    summary = F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_place")))
    return Measure(
        column,
        _PRECEDING_FRAME,
        lambda c: F.last(c, ignorenulls=True),
        summary,
        F.coalesce,
    )


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in the given order.

    Rows that tie on `keys` and `order` stay in one slice, so `order` should end in a unique id.
    """
    sliced = _materialize_slices(df, [*keys, *order])
    slice_window = Window.partitionBy("_slice", *keys).orderBy("_place")
    # Partition by id to get one task per slice; hash partitioning would put several in one task.
    repartitioned = sliced.repartitionById(max(len(sliced.inputFiles()), 1), "_slice")
    within_slice = repartitioned.withColumns(
        {
            f"_inside_{name}": m.fold(m.column).over(slice_window.rowsBetween(*m.frame))
            for name, m in measures.items()
        }
    )
    # Only a slice's first and last key can span slices, so this broadcasts at most two rows each.
    across_slices = F.broadcast(_aggregate_across_slices(sliced, keys, measures))
    joined = within_slice.alias("inside").join(
        across_slices.alias("outside"),
        null_safe_join_condition("inside", "outside", ["_slice", *keys]),
        "left",
    )
    return joined.select(
        *(f"inside.`{name}`" for name in df.columns),
        *(
            m.combine(f"_inside_{n}", f"_outside_{n}").alias(n)
            for n, m in measures.items()
        ),
    )


def _materialize_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `_slice` and `_place` and materialize, since range boundaries are non-deterministic."""
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Range partitioning reads the input twice: once to sample boundaries and once to shuffle.
    with cached(df):
        ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
        return materialize(ordered.withColumns(position_columns), "slices")


def _aggregate_across_slices(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each measure over slice summaries, with one row per slice of a multi-slice key."""
    summaries = sliced.groupBy("_slice", *keys).agg(
        *(m.summary.alias(f"_summary_{name}") for name, m in measures.items())
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    aggregated = summaries.select(
        "_slice",
        *keys,
        F.count("*").over(key_window.rowsBetween(*_UNBOUNDED_FRAME)).alias("_slices"),
        *(
            m.fold(f"_summary_{name}")
            .over(key_window.rowsBetween(*m.frame))
            .alias(f"_outside_{name}")
            for name, m in measures.items()
        ),
    )
    return aggregated.filter(F.col("_slices") > 1)
