"""Mergeable distinct-count sketches of bounded size.

A theta sketch keeps the smallest 2**13 hashes it has seen (at most 64 KB). It is exact up to
that cardinality and has a standard error of 1.1% above it. Unlike a HyperLogLog estimate, it does
not depend on the order in which values or partial sketches arrive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_ENTRIES = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a theta sketch."""
    # Hash first because the sketch would skip empty strings, which are valid ids.
    hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_agg(hashed_value, _LOG2_ENTRIES)


def merged_sketch(column: str) -> Column:
    return F.theta_union_agg(column, _LOG2_ENTRIES)


def estimate_distinct_count(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch)
