"""Globally ordered shingle sets and the per-document profiles used by the similarity join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.jaccard.similarity import Similarity
from hailgrid.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
)
from hailgrid.llm.rows import get_doc_id_type, select_keyed_texts
from hailgrid.llm.words import TokenizedTexts, mix64, iter_text_chunks, window_hashes

BITMAP_FIELDS = [f"bits_{i}" for i in range(8)]

_BITMAP_BITS = 64 * len(BITMAP_FIELDS)
_NUM_BUCKETS = 1 << 20
_BUCKET_SHIFT = np.uint64(44)
_NUM_SLICES = 512


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count of each text."""
    words = TokenizedTexts(texts, lower=True)
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = expand_ranges(words.bounds[:-1], counts)[1]
    return window_hashes(words.hashes(), words.counts, shingle_words)[starts], counts


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of 64-bit tokens that sort rare shingles first.

    Shingles are counted over the whole corpus in a fixed number of hash buckets. A token is the
    shingle hash with its bucket id replaced by the bucket's frequency rank. Any ordering gives the
    same matches; this one keeps boilerplate out of the index without shuffling any shingles.
    """

    similarity: Similarity
    ranks: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame, similarity: Similarity) -> "Shingler":
        ranks = np.empty(_NUM_BUCKETS, np.uint32)
        counts = _bucket_counts(docs, similarity.shingle_words)
        ranks[np.argsort(counts, kind="stable")] = np.arange(_NUM_BUCKETS)
        return cls(similarity, docs.sparkSession.sparkContext.broadcast(ranks))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct tokens in ascending order, and the size of each set."""
        hashes, counts = _hash_shingles(texts, self.similarity.shingle_words)
        buckets = hashes >> _BUCKET_SHIFT
        tokens = hashes ^ (
            (buckets ^ self.ranks.value[buckets.view(np.int64)]) << _BUCKET_SHIFT
        )
        for text_tokens in np.split(tokens, lengths_to_offsets(counts)[1:-1]):
            text_tokens.sort()
        text_indices = np.repeat(np.arange(len(counts)), counts)
        distinct_mask = run_start_mask(text_indices, tokens)
        return tokens[distinct_mask], np.bincount(
            text_indices[distinct_mask], minlength=len(counts)
        )


def _bucket_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Count shingles per hash bucket in each partition, then sum the partial counts by slice."""
    schema = "slice long, counts binary"

    def count_partition(batches):
        counts = np.zeros(_NUM_BUCKETS, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(
                counts,
                (_hash_shingles(chunk["text"], shingle_words)[0] >> _BUCKET_SHIFT).view(
                    int
                ),
                1,
            )
        if counts.any():
            slices = [
                part.tobytes()
                for part in counts.astype(np.float32).reshape(_NUM_SLICES, -1)
            ]
            yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "counts": slices})

    def merge_counts(batches):
        totals = {}
        for batch in batches:
            for slice_id, part in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    part.as_buffer(), np.float32
                )
        for slice_id, total in totals.items():
            yield pa.record_batch({"slice": [slice_id], "counts": [total.tobytes()]})

    partial_counts = (
        docs.select("text").mapInArrow(count_partition, schema).repartition("slice")
    )
    totals = np.zeros((_NUM_SLICES, _NUM_BUCKETS // _NUM_SLICES), np.float32)
    for slice_id, total in partial_counts.mapInArrow(merge_counts, schema).collect():
        totals[slice_id] = np.frombuffer(total, np.float32)
    return totals.ravel()


def build_document_profiles(docs: DataFrame, shingler: Shingler) -> DataFrame:
    """Build one profile per document. Materialize it before use, as `row` is nondeterministic.

    `digest` is a 128-bit hash of the set and `prefix` holds its rarest tokens. A set can only match
    if it shares at least `meetings` posting lists with other sets. Each token flips one bit of
    `bitmap`, so the Hamming distance of two bitmaps is a lower bound on the size of their sets'
    symmetric difference.
    """
    similarity = shingler.similarity

    def build_profiles(batches):
        for chunk in iter_text_chunks(batches):
            tokens, sizes = shingler.sets(chunk["text"])
            prefix_lengths = similarity.prefix_length(sizes)
            prefixes = tokens[
                expand_ranges(lengths_to_offsets(sizes)[:-1], prefix_lengths)[1]
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "size": sizes,
                    "meetings": similarity.meetings(similarity.least_size(sizes)),
                    "digest": _compute_digests(tokens, sizes),
                    "bitmap": _build_bitmaps(tokens, sizes),
                    "prefix": to_list_array(prefixes.view(np.int64), prefix_lengths),
                }
            )

    bitmap_schema = ", ".join(f"{name} long" for name in BITMAP_FIELDS)
    schema = (
        f"doc_id {get_doc_id_type(docs)}, text_hash long, size long, meetings long, digest binary,"
        f" bitmap struct<{bitmap_schema}>, prefix array<long>"
    )
    profiles = select_keyed_texts(docs).mapInArrow(build_profiles, schema)
    return profiles.withColumn("row", F.monotonically_increasing_id())


def _compute_digests(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    sums = np.zeros((len(sizes), 2), np.uint64)
    non_empty = sizes > 0
    for half, values in enumerate((tokens, mix64(tokens))):
        sums[non_empty, half] = np.add.reduceat(
            values, lengths_to_offsets(sizes)[:-1][non_empty]
        )
    return pa.array([pair.tobytes() for pair in sums], pa.binary())


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bitmap_offsets = np.repeat(np.arange(len(sizes)) * _BITMAP_BITS, sizes)
    bit_indices = bitmap_offsets + (tokens.view(np.int64) & (_BITMAP_BITS - 1))
    flip_counts = np.bincount(bit_indices, minlength=len(sizes) * _BITMAP_BITS)
    fields = np.packbits(flip_counts & 1).view(np.int64).reshape(len(sizes), -1)
    return pa.StructArray.from_arrays(list(fields.T.copy()), BITMAP_FIELDS)


def deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set sharing enough prefix tokens to have duplicates or matches.

    `set_id` identifies the set, `copies` counts its documents, and `first` is the key of the
    document with the smallest id.
    """
    by_token = profiles.select("row", F.explode("prefix").alias("token")).groupBy(
        "token"
    )
    unshared = by_token.agg(F.count("*").alias("holders"), F.min("row").alias("row"))
    unshared = (
        unshared.filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    candidates = profiles.join(unshared.hint("shuffle_hash"), "row", "left").filter(
        F.size("prefix") - F.zeroifnull("unshared") >= F.col("meetings")
    )
    return candidates.groupBy("digest").agg(
        F.min("row").alias("set_id"),
        F.count("*").alias("copies"),
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"),
        *(
            F.first(name).alias(name)
            for name in ("size", "meetings", "bitmap", "prefix")
        ),
    )
