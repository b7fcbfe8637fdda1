"""Pairwise comparison within groups of any size, using tiles of bounded size.

A large group is split into parts, and each tile holds one or two parts. Pairs of `settled` members
need no comparison, so the cost is linear in group size when most members are settled.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.ragged import run_start_mask
from hailgrid.workspace import ScratchTables, broadcast_if_small

_TILE_KEY_COLUMNS = ("group", "low", "high")
_MEMBERS_PER_PART = 2048
_VOLUME_PER_PART = 1_000_000


def compare_in_tiles(
    members: DataFrame,
    volume: Column,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    scratch: ScratchTables,
) -> DataFrame:
    """Split groups into tiles and apply `compare` to batches of complete tiles.

    `members` is a materialized table with `group`, `set_id` and `settled`. Each row passed to
    `compare` also has its `part`, plus `low` and `high`, the parts that form its tile. Unless both
    are settled, two members of a group are paired exactly once: on opposite sides of a tile, or in
    the tile of their shared part. `volume` is the number of values that a member contributes.
    """

    def count_parts(condition: Column) -> Column:
        count = F.count_if(condition)
        total_volume = F.sum(F.when(condition, volume).otherwise(0))
        return F.ceil(
            F.greatest(
                F.sqrt(count) / 4,
                count / _MEMBERS_PER_PART,
                total_volume / _VOLUME_PER_PART,
            )
        )

    part_counts = members.groupBy("group").agg(
        count_parts(~F.col("settled")).alias("open_parts"),
        count_parts(F.col("settled")).alias("settled_parts"),
        count_parts(F.lit(True)).alias("parts"),
    )
    large_groups = scratch.store(
        part_counts.filter("parts > 1").drop("parts"), "large-groups"
    )
    assigned = members.join(
        broadcast_if_small(large_groups), "group", "left"
    ).selectExpr(
        *members.columns,
        """CASE WHEN open_parts IS NULL THEN 0
                WHEN settled THEN open_parts + pmod(xxhash64(set_id), settled_parts)
                ELSE pmod(xxhash64(set_id), open_parts) END AS part""",
        "coalesce(open_parts + if(settled, 0, settled_parts), 1) AS partners",
    )
    other_parts = F.expr("explode(sequence(0, partners - 1))")
    replicated = assigned.filter("partners > 0").withColumn("other", other_parts)
    tiles = replicated.selectExpr(
        *members.columns,
        "part",
        "least(part, other) AS low",
        "greatest(part, other) AS high",
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "part"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: map(compare, _align_batches_to_tiles(batches)), schema
    )


def tile_start_mask(tiles: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row of each tile."""
    return run_start_mask(*(tiles[name].to_numpy() for name in _TILE_KEY_COLUMNS))


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch ends on a tile boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(np.flatnonzero(tile_start_mask(rows))[-1])
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending
