"""Answer-level skipping: derive each set's distances from those of a highly similar pivot.

A candidate group's pivot is compared in full with every member to get that member's delta, the
symmetric difference of the two. The delta sizes are the pivot's distances. For any other member `a`,

    distance(a, b) = distance(pivot, b) + |delta(a)| - 2 * |delta(a) & delta(b)|

so its distances follow from the pivot's by looking up only the few tokens in its own delta. When two
deltas are small enough the lookup is skipped too, as the sets match regardless of their contents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.components import UnionFind
from hailgrid.llm.jaccard.profiles import Shingler
from hailgrid.llm.jaccard.similarity import Similarity
from hailgrid.llm.jaccard.tiles import compare_in_tiles, tile_start_mask
from hailgrid.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    from_list_array,
)
from hailgrid.llm.rows import join_on_doc_keys
from hailgrid.llm.words import iter_text_chunks
from hailgrid.workspace import ScratchTables


def find_linked_sets(
    docs: DataFrame,
    sets: DataFrame,
    candidate_groups: DataFrame,
    shingler: Shingler,
    count_links: bool,
    scratch: ScratchTables,
) -> DataFrame:
    """Return `set_id`, a connected set (`reaches`) and a partial document match count (`links`).

    Group members marked `settled` are not compared with each other, so a cluster of near-duplicates
    has linear cost. The counts are only meaningful when `count_links` is true.
    """
    similarity = shingler.similarity
    members = _compute_deltas(
        candidate_groups,
        _shingle_candidate_sets(docs, candidate_groups, shingler, scratch),
        scratch,
    )
    members = members.join(sets.select("set_id", "size", "copies"), "set_id")
    resolve = _resolve_core_members if count_links else _resolve_pivot_matches
    members, resolved_links = resolve(members, similarity, scratch)
    derive = partial(_derive_answers, similarity)
    schema = "set_id long, reaches long, links long"
    derived_links = compare_in_tiles(members, F.size("delta"), derive, schema, scratch)
    linked_sets = scratch.store(derived_links.union(resolved_links), "answers")
    scratch.discard("tokens", "pivots", "deltas", "centres", "cores")
    return linked_sets


def _resolve_pivot_matches(
    members: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Mark members that match their pivot as `settled`, since the pivot connects them all."""
    matches_pivot = similarity.links(
        F.col("size"), F.col("pivot_size"), F.size("delta").cast("long")
    )
    members = scratch.store(members.withColumn("settled", matches_pivot), "deltas")
    return members, members.filter("settled").select("set_id", "pivot", F.lit(0))


def _resolve_core_members(
    members: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Mark members as `settled` if their mutual matches can be counted without comparing them.

    The pivot is replaced by the group's centroid, the set of tokens found in most members. Members
    within half the allowed distance of it form the core, in which every pair matches. If most
    members share an earlier group, those are marked instead, as their matches are already counted.
    """
    members = scratch.store(members, "deltas")
    delta_tokens = members.select("group", "n", F.explode("delta").alias("token"))
    majority_tokens = (
        delta_tokens.groupBy("group", "n", "token").count().filter("2 * count > n")
    )
    centroids = majority_tokens.groupBy("group").agg(
        F.collect_list("token").alias("shift")
    )
    centred = members.join(
        scratch.store(centroids, "centres"), "group", "left"
    ).withColumn("delta", F.coalesce(_symmetric_difference("delta", "shift"), "delta"))
    is_near_centroid = similarity.links(
        F.col("size"), F.col("size"), 2 * F.size("delta").cast("long")
    )
    in_core = is_near_centroid & F.expr("met_in = group AND size(earlier) = 0")
    is_resolved = in_core | F.expr("array_contains(earlier, met_in)")
    members = scratch.store(
        centred.withColumn("settled", is_resolved).drop("shift"), "deltas"
    )

    core_members = members.filter("settled AND met_in = group")
    core_stats = core_members.groupBy("group").agg(
        F.min("set_id").alias("hub"), F.sum("copies").alias("all")
    )
    with_stats = core_members.join(scratch.store(core_stats, "cores"), "group")
    return members, with_stats.selectExpr("set_id", "hub", "all - copies")


def _shingle_candidate_sets(
    docs: DataFrame,
    candidate_groups: DataFrame,
    shingler: Shingler,
    scratch: ScratchTables,
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is cheaper than storing every set."""

    def shingle_batches(batches):
        for chunk in iter_text_chunks(batches):
            tokens, sizes = shingler.sets(chunk["text"])
            token_lists = to_list_array(tokens.view(np.int64), sizes)
            yield pa.record_batch({"set_id": chunk["set_id"], "tokens": token_lists})

    keys = candidate_groups.select("first.doc_id", "first.text_hash", "set_id")
    texts = join_on_doc_keys(docs.select("doc_id", "text"), keys).select(
        "set_id", "doc.text"
    )
    tokens = texts.dropDuplicates(["set_id"]).mapInArrow(
        shingle_batches, "set_id long, tokens array<long>"
    )
    return scratch.store(tokens, "tokens")


def _compute_deltas(
    candidate_groups: DataFrame, tokens: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return one row per candidate `group` and member, with its `delta` and `earlier` groups.

    `n` is the group size, and `met_in` is the most common first group among its members.
    """
    members = candidate_groups.selectExpr(
        "set_id", "circles", "posexplode(circles) AS (place, group)"
    )
    members = members.selectExpr(
        "set_id", "group", "slice(circles, 1, place) AS earlier"
    )
    pivots = (
        members.groupBy("group", F.expr("coalesce(get(earlier, 0), group) AS met_in"))
        .agg(F.min("set_id").alias("pivot"), F.count("*").alias("n"))
        .groupBy("group")
        .agg(
            F.min("pivot").alias("pivot"),
            F.sum("n").alias("n"),
            F.max_by("met_in", "n").alias("met_in"),
        )
    )
    pivots = pivots.filter("n > 1").join(tokens.toDF("pivot", "base"), "pivot")
    with_pivots = members.join(tokens, "set_id").join(
        scratch.store(pivots, "pivots"), "group"
    )
    return with_pivots.withColumns(
        {"pivot_size": F.size("base"), "delta": _symmetric_difference("tokens", "base")}
    ).drop("tokens", "base")


def _symmetric_difference(tokens: str, other_tokens: str) -> Column:
    return F.concat(
        F.array_except(tokens, other_tokens), F.array_except(other_tokens, tokens)
    )


class _IndexedLists:
    """An Arrow column of lists of distinct values, with an inverted index over a range of rows."""

    def __init__(self, lists: pa.Array):
        self._values, self.lengths = from_list_array(lists)
        self._bounds = lengths_to_offsets(self.lengths)

    def index(self, start: int, end: int) -> None:
        values = self._values[self._bounds[start] : self._bounds[end]]
        order = np.argsort(values)
        self._rows, self._sorted = end - start, values[order]
        self._holders = np.repeat(np.arange(self._rows), self.lengths[start:end])[order]

    def shared_with(self, row: int) -> np.ndarray:
        """Return the size of the intersection of `row` with each indexed row."""
        values = self._values[self._bounds[row] : self._bounds[row + 1]]
        if not len(values):
            return np.zeros(self._rows, np.int64)
        starts = self._sorted.searchsorted(values)
        entries = expand_ranges(
            starts, self._sorted.searchsorted(values, "right") - starts
        )[1]
        return np.bincount(self._holders[entries], minlength=self._rows)


def _derive_answers(similarity: Similarity, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Find the matches in each tile, counting a pair only in the first group that it shares."""
    ids, sizes, copies, part, high = (
        tiles[name].to_numpy() for name in ("set_id", "size", "copies", "part", "high")
    )
    deltas = _IndexedLists(tiles["delta"])
    earlier_groups = _IndexedLists(tiles["earlier"])
    is_resolved = tiles["settled"].to_numpy(zero_copy_only=False)
    link_counts = np.zeros(len(ids), np.int64)
    root_ids = ids.copy()
    tile_starts = np.flatnonzero(tile_start_mask(tiles))
    for start, end in zip(tile_starts, [*tile_starts[1:], len(ids)]):
        split = start + part[start:end].searchsorted(high[start])
        left = slice(start, end if split == start else split)
        right = slice(split, end)
        deltas.index(split, end)
        earlier_groups.index(split, end)
        pivot_distances = deltas.lengths[right]
        adjacency = np.zeros((left.stop - start, end - split), bool)
        for row in range(start, left.stop):
            needs_comparison = (earlier_groups.shared_with(row) == 0) & ~(
                is_resolved[row] & is_resolved[right]
            )
            if needs_comparison.any():
                distances = (
                    pivot_distances + deltas.lengths[row] - 2 * deltas.shared_with(row)
                )
                is_match = similarity.links(sizes[row], sizes[right], distances)
                adjacency[row - start] = needs_comparison & is_match
        if split == start:
            adjacency = np.triu(adjacency, 1)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        root_ids[start:end] = _build_tile_union_find(adjacency, split - start).least(
            ids[start:end]
        )
    return pa.record_batch(
        {"set_id": ids, "reaches": root_ids, "links": link_counts}
    ).filter(link_counts > 0)


def _build_tile_union_find(adjacency: np.ndarray, column_offset: int) -> UnionFind:
    """Build a union-find from a tile's adjacency matrix, batching rows to bound memory use."""
    union_find = UnionFind(column_offset + adjacency.shape[1])
    batch_size = 128
    for row_offset in range(0, len(adjacency), batch_size):
        rows, columns = np.nonzero(adjacency[row_offset : row_offset + batch_size])
        union_find.join(row_offset + rows, column_offset + columns)
    return union_find
