"""Link trip ends to subsequent trip starts one-to-one, aiming for as many links as possible.

This is maximum bipartite matching on a graph too dense to enumerate, approximated in two stages.

1. Stops are partitioned into space-time blocks, and skewed blocks are salted into random subsets
   (the `lane` column). A task finds the maximum matching of each subset. Later passes shift the
   block boundaries and re-salt, keeping matched stops together, so the link count never decreases.
2. Unmatched stops are grouped into compact chunks, and candidate chunk pairs are matched until no
   feasible link remains between an unmatched end and an unmatched start.

Every pass shuffles and materializes all stops, so the data is kept small: a matched end is nested
in its start's row, and values derived from the coordinates are recomputed on demand.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.functions.clock import HOUR, MINUTE, bucket_number
from hailgrid.functions.geo import EARTH_RADIUS_M, geohash
from hailgrid.workspace import (
    ScratchTables,
    broadcast_if_small,
    materialize,
    compute_scalar_aggregate,
)

_STOP_COLUMN_TYPES = {
    "id": "bigint",
    "time": "bigint",
    "latitude": "double",
    "longitude": "double",
}
_AXES = ("x", "y", "z")
_BLOCK_SIZES = {"time": 6 * HOUR, **dict.fromkeys(_AXES, 100_000)}
# Each pass shifts the boundaries by this fraction of a block to avoid reusing earlier boundaries.
_BOUNDARY_OFFSET_STEP = 0.382
_MIN_PASSES = 3
# Keep iterating while a pass adds more than this fraction of the links.
_MIN_RELATIVE_GAIN = 0.002


@dataclass(frozen=True)
class LinkConstraints:
    """Maximum wait and travel speed allowed between a trip end and the next trip start."""

    longest_wait_ms: int
    metres_per_second: int

    def metres_in(self, wait_ms):
        return wait_ms * self.metres_per_second / 1000


def link_stops(
    stops: DataFrame, constraints: LinkConstraints, stops_per_task: int = 20_000
) -> DataFrame:
    """Return the `id` and `time` of each matched start, with its matched end's id as `previous`.

    `stops` has `is_start`, an integer `id` that is unique per stop type, `time` in milliseconds,
    `latitude` and `longitude`, and is read twice. `stops_per_task` is an approximate upper bound.
    """
    stop_columns = (
        F.col(name).cast(dtype) for name, dtype in _STOP_COLUMN_TYPES.items()
    )
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _STOP_COLUMN_TYPES.items())
    null_end = F.lit(None).cast(f"struct<{fields}>")
    stops = stops.select(*stop_columns, "is_start", null_end.alias("previous"))
    link_count = 0
    with ScratchTables(stops.sparkSession, compact=True) as scratch:
        for pass_number in count(1):
            stops = scratch.store(
                _match_within_partitions(
                    stops, constraints, stops_per_task, pass_number, scratch
                ),
                "stops",
            )
            prev_count, link_count = link_count, compute_scalar_aggregate(
                stops, F.count("previous.id")
            )
            if (
                pass_number >= _MIN_PASSES
                and link_count - prev_count <= _MIN_RELATIVE_GAIN * link_count
            ):
                break
        links = stops.selectExpr("id", "time", "previous.id AS previous").dropna(
            subset="previous"
        )
        unmatched = stops.filter("previous.id IS NULL").drop("previous")
        while not (
            new_links := _match_chunks(
                unmatched, constraints, stops_per_task // 8, scratch
            )
        ).isEmpty():
            links = links.unionByName(new_links)
            matched = new_links.selectExpr(
                "stack(2, true, id, false, previous) AS (is_start, id)"
            )
            unmatched = scratch.store(
                unmatched.join(matched, ["is_start", "id"], "left_anti"), "free"
            )
        return materialize(links, "links")


def add_chain_heads(links: DataFrame, run_size: int = 1_000_000) -> DataFrame:
    """Return the `id`, `previous` and chain `head` of each link from `link_stops`.

    Chains are time-ordered, so a run of about `run_size` consecutive links holds contiguous chain
    segments. Tasks compress each segment to one link, and only those go to `find_chain_heads`.
    """

    def compress_run(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("id")
        ids = table["id"].to_numpy()
        previous = table["previous"].to_numpy()
        parent_idx = ids.searchsorted(previous).clip(max=len(ids) - 1)
        has_local_parent = ids[parent_idx] == previous
        root_idx = np.where(has_local_parent, parent_idx, np.arange(len(ids)))
        while not np.array_equal(ancestor_idx := root_idx[root_idx], root_idx):
            root_idx = ancestor_idx
        is_last = np.bincount(parent_idx[has_local_parent], minlength=len(ids)) == 0
        columns = {
            "id": ids,
            "previous": previous,
            "entry": previous[root_idx],
            "is_last": is_last,
        }
        return pa.table(columns).to_batches(len(batches[0]))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= run_size:
                yield from compress_run(buffer)
                buffer = []
        if buffer:
            yield from compress_run(buffer)

    sorted_links = (
        links.repartitionByRange("time", "id").sortWithinPartitions("time").drop("time")
    )
    schema = "id bigint, previous bigint, entry bigint, is_last boolean"
    segments = materialize(
        sorted_links.mapInArrow(compress_partition, schema), "stretches"
    )
    heads = find_chain_heads(
        segments.filter("is_last").selectExpr("id", "entry AS previous")
    )
    with_heads = segments.join(heads.withColumnRenamed("id", "entry"), "entry", "left")
    return with_heads.selectExpr("id", "previous", "nvl(head, entry) AS head")


def find_chain_heads(links: DataFrame) -> DataFrame:
    """Find the chain `head` of each `id` that has a `previous`, using pointer jumping."""
    with ScratchTables(links.sparkSession) as scratch:
        heads = links.selectExpr("id", "previous AS head", "false AS done")
        while not heads.filter("NOT done").isEmpty():
            ancestors = heads.selectExpr(
                "id AS head", "head AS further", "done AS further_done"
            )
            updated = heads.filter("NOT done").join(ancestors, "head", "left")
            updated = updated.selectExpr(
                "id", "nvl(further, head)", "nvl(further_done, true)"
            )
            heads = scratch.store(heads.filter("done").union(updated), "heads")
        return materialize(heads.drop("done"), "chain-heads")


def _cartesian_coordinates() -> dict[str, Column]:
    """Return a stop's Earth-centred Cartesian coordinates in metres, keyed by axis."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return {
        axis: component * EARTH_RADIUS_M for axis, component in zip(_AXES, unit_vector)
    }


def _match_within_partitions(
    stops: DataFrame,
    constraints: LinkConstraints,
    stops_per_task: int,
    pass_number: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Recompute each start's `previous` end. Only unmatched ends remain as separate rows."""
    find_max_matching = _make_bipartite_matcher(constraints)

    def match_group(group: pa.Table) -> pa.Table:
        nested_ends = pa.Table.from_struct_array(
            group["previous"].combine_chunks().drop_null()
        )
        top_level = group.select([*nested_ends.column_names, "is_start"])
        group = pa.concat_tables(
            [top_level, nested_ends], promote_options="default"
        ).sort_by("id")
        is_start = group["is_start"].fill_null(False)
        group = group.drop_columns("is_start")
        starts, ends = (
            np.flatnonzero(np.equal(is_start, flag)) for flag in (True, False)
        )
        end_idx, start_idx = find_max_matching(group.take(ends), group.take(starts))
        previous_idx = np.full(len(group), -1)
        previous_idx[starts[start_idx]] = ends[end_idx]
        previous = group.to_struct_array().take(
            pa.array(previous_idx, mask=previous_idx < 0)
        )
        matched = group.append_column("is_start", is_start).append_column(
            "previous", previous
        )
        return matched.take(np.delete(np.arange(len(group)), ends[end_idx]))

    offset = pass_number * _BOUNDARY_OFFSET_STEP
    coords = {"time": F.col("time"), **_cartesian_coordinates()}
    block_indices = (
        F.floor(coords[axis] / width + offset) for axis, width in _BLOCK_SIZES.items()
    )
    blocks = stops.withColumn("block", F.xxhash64(*block_indices))
    stop_count = F.count("*") + F.count("previous.id")
    salt_counts = blocks.groupBy("block").agg(
        F.ceil(stop_count / stops_per_task).alias("lanes")
    )
    skewed_blocks = broadcast_if_small(
        scratch.store(salt_counts.filter("lanes > 1"), "crowded")
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("id", F.lit(pass_number)), "lanes"))
    salted = blocks.join(skewed_blocks, "block", "left").select(
        *blocks.columns, salt.alias("lane")
    )
    return salted.groupBy("block", "lane").applyInArrow(match_group, stops.schema)


def _match_chunks(
    unmatched: DataFrame,
    constraints: LinkConstraints,
    chunk_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return additional links (`id`, `time`, `previous`); empty only if none are feasible."""
    find_max_matching = _make_bipartite_matcher(constraints)
    link_type = pa.struct(dict.fromkeys(("id", "time", "previous"), pa.int64()))

    @F.arrow_udf("array<struct<id: bigint, time: bigint, previous: bigint>>")
    def find_candidate_links(end_chunks: pa.Array, start_chunks: pa.Array) -> pa.Array:
        candidates = []
        for chunk_pair in zip(end_chunks, start_chunks):
            ends, starts = (
                pa.Table.from_struct_array(chunk.values) for chunk in chunk_pair
            )
            end_idx, start_idx = find_max_matching(ends, starts)
            columns = (
                starts["id"].take(start_idx),
                starts["time"].take(start_idx),
                ends["id"].take(end_idx),
            )
            candidates.append(list(zip(*(column.to_pylist() for column in columns))))
        return pa.array(candidates, pa.list_(link_type))

    chunks = scratch.store(_build_chunks(unmatched, constraints, chunk_size), "chunks")
    pairs = _find_candidate_chunk_pairs(chunks.drop("stops"), constraints)
    for side in ("end", "start"):
        pairs = pairs.join(
            chunks.selectExpr(f"chunk AS {side}", f"stops AS {side}s"), side
        )
    candidates = pairs.repartition("end", "start").select(
        F.inline(find_candidate_links("ends", "starts"))
    )
    tie_breaker = F.xxhash64("id", "previous")
    for key in ("previous", "id"):
        selected_link = F.min_by(F.struct(*link_type.names), tie_breaker).alias("link")
        candidates = candidates.groupBy(key).agg(selected_link).select("link.*")
    return materialize(candidates, "further-links")


def _build_chunks(
    unmatched: DataFrame, constraints: LinkConstraints, chunk_size: int
) -> DataFrame:
    """Group up to `chunk_size` nearby stops by type, minute and grid cell, with bounding boxes."""
    max_distance = constraints.metres_in(constraints.longest_wait_ms)
    sort_keys = ["is_start", bucket_number("time", MINUTE), "tile", "id"]
    geohashed = unmatched.withColumn(
        "tile", geohash("latitude", "longitude", precision=8)
    )
    sorted_stops = (
        geohashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(_cartesian_coordinates())
    )
    run_id = F.expr(f"monotonically_increasing_id() DIV {chunk_size}")
    grid_cell = (F.floor(F.col(axis) / (2 * max_distance)) for axis in _AXES)
    bounds = (
        agg_fn(axis).alias(f"{prefix}_{axis}")
        for axis in _BLOCK_SIZES
        for prefix, agg_fn in (("low", F.min), ("high", F.max))
    )
    grouped = sorted_stops.withColumn("run", run_id).groupBy(
        *sort_keys[:2], "run", *grid_cell
    )
    return grouped.agg(
        F.min(F.struct("is_start", "id")).alias("chunk"),
        F.sort_array(F.collect_list(F.struct(*_STOP_COLUMN_TYPES))).alias("stops"),
        F.struct(*bounds).alias("box"),
    ).select("is_start", "chunk", "stops", "box")


def _find_candidate_chunk_pairs(
    boxes: DataFrame, constraints: LinkConstraints
) -> DataFrame:
    """Return the (`end`, `start`) chunk pairs whose bounding boxes allow a feasible link."""
    max_distance = constraints.metres_in(constraints.longest_wait_ms) + 1
    max_wait = float(constraints.longest_wait_ms)
    ends = boxes.filter("NOT is_start").selectExpr("chunk AS end", "box AS from_box")
    starts = boxes.filter("is_start").selectExpr("chunk AS start", "box AS to_box")
    # Start chunks are keyed by their minimum corner, so extend the search back by one chunk width.
    spatial_ranges = dict.fromkeys(
        _AXES, (4 * max_distance, 3 * max_distance, max_distance)
    )
    search_ranges = {"time": (max_wait, MINUTE, max_wait), **spatial_ranges}
    for axis, (width, lookback, lookahead) in search_ranges.items():
        first_bin = F.floor((F.col(f"from_box.low_{axis}") - float(lookback)) / width)
        last_bin = F.floor((F.col(f"from_box.high_{axis}") + lookahead) / width)
        ends = ends.withColumn(axis, F.explode(F.sequence(first_bin, last_bin)))
        starts = starts.withColumn(axis, F.floor(F.col(f"to_box.low_{axis}") / width))

    def axis_gap(axis: str, lower_box: str, upper_box: str) -> Column:
        return F.try_subtract(f"{upper_box}.low_{axis}", f"{lower_box}.high_{axis}")

    gaps = (
        F.greatest(
            axis_gap(axis, "from_box", "to_box"),
            axis_gap(axis, "to_box", "from_box"),
            F.lit(0),
        )
        for axis in _AXES
    )
    max_travel_ms = F.least(-axis_gap("time", "to_box", "from_box"), F.lit(max_wait))
    is_reachable = (
        F.sqrt(sum(gap * gap for gap in gaps))
        <= constraints.metres_in(max_travel_ms) + 1
    )
    within_wait = (max_travel_ms >= 0) & (
        axis_gap("time", "from_box", "to_box") <= max_wait
    )
    return (
        ends.join(starts, list(search_ranges))
        .filter(within_wait & is_reachable)
        .select("end", "start")
    )


def _make_bipartite_matcher(
    constraints: LinkConstraints,
) -> Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the end and start row indices of a maximum matching.

    The functions are nested so that they are serialized with the task and executors do not need
    this package installed. Sets of starts are represented as integer bitsets.
    """
    max_wait = constraints.longest_wait_ms
    speed = constraints.metres_per_second
    diameter = 2 * EARTH_RADIUS_M

    def sort_by_time(stops: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(stops["time"].to_numpy(), kind="stable")
        lat, lon = (
            np.radians(stops[c].to_numpy()[order]) for c in ("latitude", "longitude")
        )
        unit_vectors = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
        return (
            order,
            stops["time"].to_numpy()[order],
            np.stack(unit_vectors) * (diameter / 2),
        )

    def build_adjacency(end_times, end_coords, start_times, start_coords) -> list[int]:
        adjacency = []
        for batch in (
            slice(offset, offset + 64) for offset in range(0, len(end_times), 64)
        ):
            low = int(start_times.searchsorted(end_times[batch][0]))
            high = (start_times - end_times[batch][-1]).searchsorted(max_wait, "right")
            deltas = (
                start[low:high] - end[batch, None]
                for start, end in zip(start_coords, end_coords)
            )
            chords = np.sqrt(sum(delta * delta for delta in deltas))
            metres = np.floor(
                diameter * np.arcsin(np.minimum(chords / diameter, 1)) + 0.5
            )
            waits = start_times[low:high] - end_times[batch, None]
            is_feasible = (waits <= max_wait) & (metres * 1000 <= speed * waits)
            bits = np.packbits(is_feasible, axis=1, bitorder="little")
            adjacency += [
                int.from_bytes(row.tobytes(), "little") << low for row in bits
            ]
        return adjacency

    def match_starts(adjacency: list[int], num_starts: int) -> list[int]:
        """Return each start's matched end, or -1, running DFS until no augmenting path remains."""
        matches = [-1] * num_starts
        free_starts = (1 << num_starts) - 1
        free_ends = list(range(len(adjacency)))
        while True:
            unvisited = (1 << num_starts) - 1
            failed_roots = []
            for root in free_ends:
                path_ends, path_starts = [root], []
                while path_ends and len(path_starts) < len(path_ends):
                    candidates = (
                        adjacency[path_ends[-1]] & free_starts
                        or adjacency[path_ends[-1]] & unvisited
                    )
                    if not candidates:
                        del path_ends[-1], path_starts[-1:]
                        continue
                    path_starts.append((candidates & -candidates).bit_length() - 1)
                    unvisited &= ~(1 << path_starts[-1])
                    if matches[path_starts[-1]] >= 0:
                        path_ends.append(matches[path_starts[-1]])
                for end, start in zip(path_ends, path_starts):
                    matches[start] = end
                    free_starts &= ~(1 << start)
                if not path_ends:
                    failed_roots.append(root)
            if len(failed_roots) == len(free_ends):
                return matches
            free_ends = failed_roots

    def find_max_matching(
        ends: pa.Table, starts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        (end_idx, *end_arrays), (start_idx, *start_arrays) = sort_by_time(
            ends
        ), sort_by_time(starts)
        matches = np.array(
            match_starts(build_adjacency(*end_arrays, *start_arrays), len(starts)),
            np.int64,
        )
        return end_idx[matches[matches >= 0]], start_idx[matches >= 0]

    return find_max_matching
