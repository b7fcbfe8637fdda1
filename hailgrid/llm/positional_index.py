"""A positional inverted index of a corpus, stored as a table, with phrase search.

The index is partitioned by document. Each row is a segment holding the postings for a few megabytes
of text. Postings are never shuffled, and even the most frequent term's posting list is distributed
as evenly as the corpus. The index is built once and reused across searches.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    slice_by_weight,
    run_start_mask,
)
from hailgrid.llm.rows import get_doc_id_type, select_keyed_texts
from hailgrid.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, iter_text_chunks
from hailgrid.workspace import compute_scalar_aggregate, create_scratch_folder

# Unused positions between documents in a segment, so that phrases cannot match across documents.
_DOC_POSITION_GAP = 128
_SEGMENT_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 500_000

# Each row is several megabytes, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PositionalIndex:
    """Stored index segments, each with its `docs`, `terms` and `positions` grouped by term."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index `docs` (`doc_id`, `text`) into a table at `path`, which must not already exist."""
        schema = (
            f"docs array<struct<doc_id {get_doc_id_type(docs)}, text_hash long, row long, n_words long>>,"
            " terms binary, list_lengths binary, positions binary"
        )
        numbered_docs = select_keyed_texts(docs).withColumn(
            "row", F.monotonically_increasing_id()
        )
        segments = numbered_docs.mapInArrow(
            lambda batches: map(
                _build_index_segment, iter_text_chunks(batches, _SEGMENT_BYTES)
            ),
            schema,
        )
        segments.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash`, a unique `row` id and `n_words` for every indexed row."""
        return self.segments.select(F.inline("docs"))

    def search(
        self, items: DataFrame, window: int, slop: int = 0, block_bytes: int = 4 << 20
    ) -> DataFrame:
        """Find occurrences of the word windows of `items` (`item_id`, `text`) in the corpus.

        A window is `window` consecutive words of an item, or the whole item if it is shorter. It
        matches if each word is at its expected position in the phrase, or up to `slop` words later.
        The result has `row`, `doc_id`, `text_hash`, `item_id` as a string, and `start` and `end` as
        zero-based, end-exclusive word offsets. Overlapping matches of an item are merged,
        separately for `exact` and inexact matches.

        Items are broadcast in blocks of about `block_bytes`, with one index scan per block.
        """
        if window < 1 or slop < 0 or window + slop > _DOC_POSITION_GAP:
            raise ValueError(
                f"window must be positive, and together with slop at most {_DOC_POSITION_GAP}"
            )
        spark = self.segments.sparkSession
        schema = (
            f"doc_id {get_doc_id_type(self.documents())}, text_hash long, row long,"
            " item_id string, exact boolean, start long, end long"
        )
        items = items.select(F.col("item_id").cast("string"), "text")
        num_blocks = math.ceil(
            (compute_scalar_aggregate(items, F.sum(F.octet_length("text") + 32)) or 0)
            / block_bytes
        )
        output_dir = create_scratch_folder(spark, "phrase-matches")
        for block_id in range(num_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
            ).distinct()
            broadcast_items = spark.sparkContext.broadcast(block.toArrow())

            def search_segments(batches, broadcast_items=broadcast_items):
                phrases = _Phrases(broadcast_items.value, window)
                for batch in batches:
                    for row_index in range(len(batch)):
                        yield from _Segment(batch, row_index).matches(phrases, slop)

            self.segments.mapInArrow(search_segments, schema).write.parquet(
                output_dir, mode="append"
            )
            broadcast_items.destroy()
        return spark.read.schema(schema).parquet(output_dir)


def _build_index_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment. Word positions are segment-wide, with a gap before each document."""
    words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = term_ids << 32 | (
        np.arange(len(term_ids)) + _DOC_POSITION_GAP * (words.owners() + 1)
    )
    postings.sort()
    docs = chunk.drop_columns("text").append_column("n_words", pa.array(words.counts))
    dictionary = to_list_array(
        encoded.dictionary.cast(pa.binary()), [len(encoded.dictionary)]
    )
    return pa.record_batch(
        {
            "docs": to_list_array(docs.to_struct_array(), [len(docs)]),
            "terms": pc.binary_join(dictionary, b" "),
            "list_lengths": [np.bincount(term_ids).astype("<u4").tobytes()],
            "positions": [postings.astype("<u4").tobytes()],
        }
    )


class _Phrases:
    """Word windows for a block of items. Window `i` spans `widths[i]` `words` from `firsts[i]`."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        encoded = words.strings().dictionary_encode()
        self.window = window
        self.item_ids = items["item_id"].combine_chunks()
        self.terms = encoded.dictionary.cast(pa.binary())
        self.words = encoded.indices.to_numpy()
        window_counts = np.maximum(
            words.counts - window + 1, np.minimum(words.counts, 1)
        )
        self.items, self.firsts = expand_ranges(words.bounds[:-1], window_counts)
        self.widths = np.minimum(words.counts, window)[self.items]


class _Segment:
    """A stored segment. Postings are sorted integers packed as `term_id << 32 | position`."""

    def __init__(self, batch: pa.RecordBatch, place: int):
        self._docs = pa.RecordBatch.from_struct_array(batch["docs"][place].values)
        self._doc_starts = (
            lengths_to_offsets(self._docs["n_words"].to_numpy() + _DOC_POSITION_GAP)
            + _DOC_POSITION_GAP
        )
        self._lengths = np.frombuffer(
            batch["list_lengths"][place].as_buffer(), "<u4"
        ).astype(int)
        self._list_starts = lengths_to_offsets(self._lengths)
        terms = pc.split_pattern(batch["terms"].slice(place, 1), b" ").flatten()
        self._terms = terms[: len(self._lengths)].cast(pa.binary())
        self._positions = np.frombuffer(batch["positions"][place].as_buffer(), "<u4")
        term_bits = np.repeat(np.arange(len(self._lengths)) << 32, self._lengths)
        self._postings = np.append(term_bits | self._positions, np.iinfo(np.int64).max)

    def matches(self, phrases: _Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        word_ids = (
            pc.index_in(phrases.terms, self._terms)
            .fill_null(-1)
            .to_numpy()[phrases.words]
        )
        missing_cumsum = lengths_to_offsets(word_ids < 0)
        has_all_terms = (
            missing_cumsum[phrases.firsts + phrases.widths]
            == missing_cumsum[phrases.firsts]
        )
        windows = np.flatnonzero(has_all_terms)
        # Pad short windows with their last word so that all have the same number of columns.
        offsets = np.minimum(
            np.arange(phrases.window), phrases.widths[windows, None] - 1
        )
        term_ids = word_ids[phrases.firsts[windows, None] + offsets].astype(np.int64)
        frequency_order = np.argsort(self._lengths[term_ids], axis=1)
        term_ids, offsets = (
            np.take_along_axis(matrix, frequency_order, 1)
            for matrix in (term_ids, offsets)
        )

        spans = [np.empty((3, 0), np.int64)]
        for rows in slice_by_weight(
            self._lengths[term_ids[:, 0]] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            matched_rows, exact, starts, ends = self._intersect(
                term_ids[rows], offsets[rows], slop
            )
            spans.append(
                _merged(
                    2 * phrases.items[windows[rows][matched_rows]] + exact, starts, ends
                )
            )
        labels, starts, ends = _merged(*np.hstack(spans))
        if len(labels):
            doc_indices = self._doc_starts.searchsorted(starts, "right") - 1
            keys = {
                name: self._docs[name].take(doc_indices)
                for name in ("doc_id", "text_hash", "row")
            }
            yield pa.record_batch(
                {
                    **keys,
                    "item_id": phrases.item_ids.take(labels // 2),
                    "exact": labels % 2 == 1,
                    "start": starts - self._doc_starts[doc_indices],
                    "end": ends - self._doc_starts[doc_indices],
                }
            )

    def _intersect(self, term_ids: np.ndarray, offsets: np.ndarray, slop: int):
        """Intersect each window's posting lists, shifted back by their offsets, rarest term first.

        Return the window's row index, an exact-match flag, and the start and end of each match.
        """
        windows, entries = expand_ranges(
            self._list_starts[term_ids[:, 0]], self._lengths[term_ids[:, 0]]
        )
        max_anchors = self._positions[entries] - offsets[windows, 0]
        candidates, anchors = expand_ranges(
            max_anchors - slop, np.full(len(max_anchors), slop + 1)
        )
        windows = windows[candidates]
        exact = np.ones(len(anchors), bool)
        starts = anchors + _DOC_POSITION_GAP
        ends = anchors
        for column in (*range(1, term_ids.shape[1]), 0):
            expected = anchors + offsets[windows, column]
            search_keys = term_ids[windows, column] << 32 | expected
            distance = (
                self._postings[self._postings.searchsorted(search_keys)] - search_keys
            )
            in_slop = distance <= slop
            windows = windows[in_slop]
            anchors = anchors[in_slop]
            actual = expected[in_slop] + distance[in_slop]
            exact = exact[in_slop] & (distance[in_slop] == 0)
            starts = np.minimum(starts[in_slop], actual)
            ends = np.maximum(ends[in_slop], actual + 1)
        return windows, exact, starts, ends


def _merged(labels: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans with the same label, returning labels, starts and ends."""
    order = np.lexsort((starts, labels))
    labels, starts = labels[order], starts[order]
    running_max_end = np.maximum.accumulate(labels << 32 | ends[order]) & 0xFFFFFFFF
    is_start = run_start_mask(labels)
    is_start[1:] |= starts[1:] > running_max_end[:-1]
    return np.stack(
        (labels[is_start], starts[is_start], running_max_end[np.roll(is_start, -1)])
    )
