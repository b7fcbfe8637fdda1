"""As-of join: match each left row to the nearest preceding or following right row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.operators.ordered import last_before, ordered_scan


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    tolerance: int,
    forward: bool = False,
) -> DataFrame:
    """Add a `fact` struct to each left row: the latest matching right row at or before it, or null.

    Both inputs need the `join_keys`, an integer `time` and an `id` to break ties. Right rows more
    than `tolerance` away are ignored, and ties on time resolve to the greatest id. With `forward`,
    the match is the earliest right row at or after the left row, and ties resolve to the smallest
    id. Null keys and times never match.

    The inputs are unioned and scanned in order, so the cost does not depend on how many right rows
    fall within the tolerance of a left row.
    """
    right_struct = F.struct(*(name for name in right.columns if name not in join_keys))
    valid_right = right.dropna(subset=[*join_keys, "time"]).select(
        *join_keys,
        "time",
        "id",
        right_struct.alias("_fact"),
        F.lit(False).alias("_is_probe")
    )
    combined = left.withColumn("_is_probe", F.lit(True)).unionByName(
        valid_right, allowMissingColumns=True
    )
    direction = F.desc if forward else F.asc
    order_by = [direction("time"), "_is_probe", direction("id")]
    scanned = ordered_scan(combined, join_keys, order_by, _closest=last_before("_fact"))
    within_tolerance = F.try_subtract("time", "_closest.time").between(
        -tolerance, tolerance
    )
    return scanned.filter("_is_probe").select(
        *left.columns, F.when(within_tolerance, F.col("_closest")).alias("fact")
    )
