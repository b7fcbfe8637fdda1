"""Vectorized word tokenization and hashing of Arrow text batches, with no Python call per word."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailgrid.llm.ragged import lengths_to_offsets, expand_ranges, slice_by_weight

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices sized to limit a task's memory usage. Individual texts are never split."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class TokenizedTexts:
    """A batch of texts split into words on the bytes in `separators`. Null texts have no words.

    `original` holds the UTF-8 encoded texts with a newline around each, and `data` is the same
    buffer with A-Z lowercased if `lower` is set. `starts` and `ends` are the byte offsets of the
    words, and `text_starts` those of the texts. Text `i` spans words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.original = b"\n".join([b"", *encoded, b"\n" * 8])
        self.data = self.original.lower() if lower else self.original
        self.text_starts = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        is_word_byte = bytes(code not in separators for code in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span of `data` as a little-endian integer."""
        sliding_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span of `data`."""
        lengths = ends - starts
        sums = (
            mix64(self.leading_bytes(starts, lengths))
            + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            extra_blocks = (lengths[long_spans] - 1) // 8
            span_ids, block_indices = expand_ranges(1, extra_blocks)
            offsets = starts[long_spans][span_ids] + 8 * block_indices
            block_hashes = mix64(
                self.leading_bytes(offsets, ends[long_spans][span_ids] - offsets)
            )
            salted = mix64(
                block_hashes + block_indices.astype(np.uint64) * _GOLDEN_RATIO_64
            )
            sums[long_spans] += np.add.reduceat(
                salted, lengths_to_offsets(extra_blocks)[:-1]
            )
        return mix64(sums)


def window_hashes(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, truncated at the end of its text.

    `word_counts` holds the number of words in each text.
    """
    ends = lengths_to_offsets(word_counts)[1:]
    combined = hashes.copy()
    for shift in range(1, width):
        shifted = np.zeros_like(hashes)
        shifted[:-shift] = hashes[shift:]
        pad_lengths = np.minimum(word_counts, shift)
        shifted[expand_ranges(ends - pad_lengths, pad_lengths)[1]] = 0
        combined *= _GOLDEN_RATIO_64
        combined += shifted
    return mix64(combined)


def find_complete_windows(
    word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each `width`-word window within one text."""
    return expand_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - width + 1, 0)
    )
