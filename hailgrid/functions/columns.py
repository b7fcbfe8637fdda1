"""General-purpose column helpers for building query plans."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct exactly once per row.

    Catalyst pushes filters through a plain projection by copying its expressions, which would
    reparse a payload for every field that a filter references. A generator blocks this pushdown.
    """
    return F.inline(F.array(struct))


def null_safe_join_condition(left: str, right: str, keys: Iterable[str]) -> Column:
    """Build a null-safe equi-join condition between two aliased tables."""
    return F.expr(" AND ".join(f"{left}.`{key}` <=> {right}.`{key}`" for key in keys))


def hash_to_unit_interval(key: str) -> Column:
    """Map a key to [0, 1) using the first four bytes of its SHA-256, reproducible in any system."""
    return F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") / 2**32
