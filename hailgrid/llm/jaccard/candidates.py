"""Index-level skipping: generate match candidates from an inverted index of set prefixes.

The output is candidate groups (`circles`) rather than pairs. Any two matching sets share a group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.components import UnionFind
from hailgrid.llm.jaccard.profiles import BITMAP_FIELDS
from hailgrid.llm.jaccard.similarity import Similarity
from hailgrid.llm.jaccard.tiles import compare_in_tiles, tile_start_mask
from hailgrid.llm.ragged import expand_ranges, slice_by_weight, run_start_mask
from hailgrid.workspace import ScratchTables

_LARGE_POSTING_LIST_SIZE = 32
# The bitmaps of unrelated large sets differ in about 256 bits.
_NEAR_DUPLICATE_BITS = 192
_PAIR_BATCH_SIZE = 200_000


def assign_candidate_groups(
    sets: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Return `set_id`, `first` and sorted group ids (`circles`) for each set that may match."""
    entries = scratch.store(_build_index_entries(sets, similarity, scratch), "entries")
    probe = partial(_probe_posting_lists, similarity)
    hits = compare_in_tiles(
        entries, F.lit(1), probe, "set_id long, circle long", scratch
    )
    candidate_groups = (
        hits.union(entries.filter("settled").select("set_id", "circle"))
        .groupBy("set_id")
        .agg(
            F.count("*").alias("met"),
            F.sort_array(F.collect_set("circle")).alias("circles"),
        )
    )
    candidates = candidate_groups.join(sets, "set_id").filter("met >= meetings")
    result = scratch.store(candidates.select("set_id", "first", "circles"), "circles")
    scratch.discard("lists", "entries")
    return result


def _build_index_entries(
    sets: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Return the entries of all posting lists with at least two sets, keyed by token (`group`).

    A large posting list is usually one cluster of near-duplicates. Entries similar to its first set
    go straight to that set's candidate group as `settled`, to avoid comparing them pairwise here.
    """
    postings = sets.select("set_id", F.posexplode("prefix").alias("position", "group"))
    list_stats = postings.groupBy("group").agg(
        F.count("*").alias("n"), F.min("set_id").alias("hub")
    )
    representatives = sets.selectExpr(
        "set_id AS hub", "size AS hub_size", "bitmap AS hub_bitmap"
    )
    large_lists = list_stats.filter(F.col("n") > _LARGE_POSTING_LIST_SIZE).join(
        representatives, "hub"
    )
    small_lists = list_stats.filter(
        F.col("n").between(2, _LARGE_POSTING_LIST_SIZE)
    ).select("group")
    posting_lists = scratch.store(
        large_lists.drop("n").unionByName(small_lists, allowMissingColumns=True),
        "lists",
    )

    hamming_distance = F.expr(
        " + ".join(f"bit_count(bitmap.{f} ^ hub_bitmap.{f})" for f in BITMAP_FIELDS)
    )
    is_similar = similarity.links(
        F.col("size"), F.col("hub_size"), hamming_distance / 2
    ) & (hamming_distance <= _NEAR_DUPLICATE_BITS)
    entries = postings.join(posting_lists, "group").join(
        sets.select("set_id", "size", "bitmap"), "set_id"
    )
    candidate_group = F.expr("if(settled, hub, set_id) AS circle")
    return entries.withColumn("settled", is_similar.eqNullSafe(True)).select(
        "group", "set_id", "size", "position", "bitmap", "settled", candidate_group
    )


def _probe_posting_lists(
    similarity: Similarity, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return `set_id` and group id (`circle`) for each entry with a candidate match in its tile."""
    sizes = tiles["size"].to_numpy()
    bitmaps = np.column_stack([field.to_numpy() for field in tiles["bitmap"].flatten()])
    bitmaps = bitmaps.view(np.uint64)
    union_find = UnionFind(len(sizes))
    for probes, candidates in iter_candidate_pairs(similarity, tiles):
        hamming_distances = np.bitwise_count(bitmaps[probes] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        may_match = similarity.links(
            sizes[probes], sizes[candidates], hamming_distances
        )
        union_find.join(probes[may_match], candidates[may_match])
    group_ids = union_find.least(tiles["circle"].to_numpy())
    return pa.record_batch({"set_id": tiles["set_id"], "circle": group_ids}).filter(
        union_find.joined()
    )


def iter_candidate_pairs(similarity: Similarity, tiles: pa.RecordBatch):
    """Yield batches of row index pairs that pass the length and positional filters.

    Each posting list is split into blocks by set size, sorted by the token's position in the set.
    The last position that allows enough overlap is constant within a block, so a probe scans up to
    that position and skips the rest, or skips the whole block if its own position is too late.
    """
    sizes, positions, part, low, high = (
        tiles[name].to_numpy() for name in ("size", "position", "part", "low", "high")
    )
    side_ids = 2 * np.cumsum(tile_start_mask(tiles)) + (part != low)
    order = np.lexsort((positions, sizes, side_ids))
    is_block_start = run_start_mask(side_ids[order], sizes[order])
    block_starts = np.flatnonzero(is_block_start)
    block_set_sizes = sizes[order[block_starts]]
    block_keys = side_ids[order[block_starts]] << 32 | block_set_sizes
    entry_keys = (np.cumsum(is_block_start) - 1) << 32 | positions[order]

    target_side_keys = (side_ids ^ (low != high)) << 32
    first_blocks = np.searchsorted(
        block_keys, target_side_keys | similarity.least_size(sizes)
    )
    block_counts = (
        np.searchsorted(block_keys, target_side_keys | sizes, "right") - first_blocks
    )
    for row_batch in slice_by_weight(block_counts, _PAIR_BATCH_SIZE):
        probes, blocks = expand_ranges(first_blocks[row_batch], block_counts[row_batch])
        probes += row_batch.start
        larger_sizes = sizes[probes]
        smaller_sizes = block_set_sizes[blocks]
        remaining_overlap = similarity.least_overlap(
            larger_sizes, smaller_sizes
        ) - similarity.meetings(smaller_sizes)
        scan_ends = np.searchsorted(
            entry_keys, blocks << 32 | (smaller_sizes - remaining_overlap)
        )
        passes_position_filter = positions[probes] < larger_sizes - remaining_overlap
        scan_lengths = np.where(
            passes_position_filter, scan_ends - block_starts[blocks], 0
        )
        for scan_batch in slice_by_weight(scan_lengths, _PAIR_BATCH_SIZE):
            scan_indices, entries = expand_ranges(
                block_starts[blocks[scan_batch]], scan_lengths[scan_batch]
            )
            yield probes[scan_batch][scan_indices], order[entries]
