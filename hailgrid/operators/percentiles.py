"""Exact percentiles for groups too large for one task.

Spark's `percentile` collects a group's distinct values in one task. This module instead computes
cumulative counts over the sorted distinct values and selects those at the target positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.operators.ordered import ordered_scan, sum_before, sum_per_key


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    interpolate: bool = True,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return, per key, `size`, one column per named fraction, and totals of the `sums` columns.

    Percentile p of n sorted values is at zero-based position p(n - 1). Between two values it is
    interpolated linearly or, if `interpolate` is false, takes the lower one. Rows with a null
    value are excluded.
    """
    value_counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_copies"), *(F.sum(name).alias(name) for name in sums))
    )
    ranked = ordered_scan(
        value_counts,
        keys,
        [value_column],
        _below=sum_before("_copies"),
        size=sum_per_key("_copies"),
    )

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("_below") <= position, F.col(value_column)))

    def compute_percentile(fraction: float) -> Column:
        position = (F.col("size") - 1) * fraction
        lower = get_value_at(F.floor(position))
        if not interpolate:
            return lower
        return lower + (get_value_at(F.ceil(position)) - lower) * (
            position - F.floor(position)
        )

    return ranked.groupBy(*keys, "size").agg(
        *(
            compute_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
    )
