"""Key lookups from a small batch into a large stored table, minimising the data scanned.

Key comparisons are null-safe. `time` is the key column the table's files are sorted by, or None.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import DAY, HOUR, MINUTE, bucket_start
from hailgrid.functions.columns import null_safe_join_condition

# Maximum batch size, in rows, for which the key hashes (8 bytes each) are broadcast.
MOST_BROADCAST_KEYS = 2_000_000
_MAX_TIME_RANGES = 64


def lookup_stored_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], time: str | None
) -> DataFrame:
    """Return the stored rows whose keys occur in the batch."""
    candidates = _prefilter_stored_rows(batch, stored, keys, time).alias("stored")
    return candidates.join(
        batch.alias("batch"),
        null_safe_join_condition("stored", "batch", keys),
        "left_semi",
    )


def exclude_stored_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], time: str | None
) -> DataFrame:
    """Return the batch rows whose keys are not in the stored table."""
    candidates = _prefilter_stored_rows(batch, stored, keys, time).alias("stored")
    return batch.alias("batch").join(
        candidates, null_safe_join_condition("batch", "stored", keys), "left_anti"
    )


def _prefilter_stored_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], time: str | None
) -> DataFrame:
    """Prune the scan by time range and, for small batches, filter by key hash before shuffling."""
    if time:
        stored = stored.filter(_build_time_range_filter(batch, time))
    if batch.count() > MOST_BROADCAST_KEYS:
        return stored
    key_hash = F.xxhash64(
        *(F.col(key).cast(stored.schema[key].dataType) for key in keys)
    )
    batch_hashes = F.broadcast(batch.select(key_hash.alias("_key_hash")))
    return stored.join(batch_hashes, key_hash == F.col("_key_hash"), "left_semi")


def _build_time_range_filter(batch: DataFrame, time: str) -> Column:
    """Build a filter covering the batch's times at the finest granularity within the range limit."""
    for bucket_width in (MINUTE, HOUR, DAY):
        bucket_bounds = batch.groupBy(bucket_start(time, bucket_width)).agg(
            F.min(time), F.max(time)
        )
        ranges = bucket_bounds.take(_MAX_TIME_RANGES + 1)
        if len(ranges) <= _MAX_TIME_RANGES:
            predicates = [
                f"{time} BETWEEN {start} AND {end}"
                for _, start, end in ranges
                if start is not None
            ]
            return F.expr(" OR ".join([f"{time} IS NULL", *predicates]))
    return F.lit(True)
