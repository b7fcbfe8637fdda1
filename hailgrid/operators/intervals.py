"""Interval operators that partition by time block so that no task processes a key's full history."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.functions.clock import bucket_number


def assign_time_blocks(
    df: DataFrame, time_col: str, block_width: int, lookback: int, lookahead: int = 0
) -> DataFrame:
    """Add `block` and `is_own` so that a time-range window can be partitioned by block.

    Each row is also replicated, with `is_own` false, into neighbouring blocks whose window frames
    may include it. Drop the replicas after applying the window.
    """
    first_block = bucket_number(F.col(time_col).cast("double") - lookahead, block_width)
    last_block = bucket_number(F.col(time_col).cast("double") + lookback, block_width)
    return df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).withColumn("is_own", F.col("block") == bucket_number(time_col, block_width))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    block_width: int,
    totals: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Sessionize each key's spans (`span_start`, `span_end`), merging across gaps up to `max_gap`.

    A key's spans must not overlap. `totals` maps the other columns to their aggregate functions.
    Sessions are first built within time blocks. Only the few near a block boundary are then merged
    across blocks in a second pass.
    """
    bucketed_spans = spans.withColumn("_lane", bucket_number("span_start", block_width))
    sessions = _merge_within_partitions(bucketed_spans, keys, max_gap, totals)
    block = F.col("_lane")
    is_interior = (bucket_number(F.col("span_end") + max_gap, block_width) == block) & (
        F.col("_run") > 1
    )
    rekeyed_sessions = sessions.withColumn("_lane", F.when(is_interior, block))
    return _merge_within_partitions(rekeyed_sessions, keys, max_gap, totals).drop(
        "_lane", "_run"
    )


def _merge_within_partitions(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    totals: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge spans into sessions per key and `_lane`, numbered from 1 in `_run`."""
    window = Window.partitionBy(*keys, "_lane").orderBy("span_start")
    within_gap = F.col("span_start") - F.lag("span_end").over(window) <= max_gap
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_opens", F.when(within_gap, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(cumulative_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
        )
    )
