"""Per-text statistics for quality filters, computed on one chunk of texts at a time."""

import unicodedata

import numpy as np

from hailgrid.llm.ragged import run_start_mask
from hailgrid.llm.words import (
    TokenizedTexts,
    mix64,
    find_complete_windows,
    window_hashes,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"

_CONTINUATION = len(CHARACTER_CLASSES)
_REPEAT_WINDOW = 5
_CATEGORY_TO_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}


def _character_class_index(character: str) -> int:
    if character.isspace():
        return CHARACTER_CLASSES.index("space")
    category = "S" if character in SYMBOLS else unicodedata.category(character)
    class_name = _CATEGORY_TO_CLASS.get(category) or _CATEGORY_TO_CLASS.get(
        category[0], "other"
    )
    return CHARACTER_CLASSES.index(class_name)


_BYTE_TO_CLASS = bytes(
    _character_class_index(chr(b)) if b < 128 else _CONTINUATION for b in range(256)
)
_IS_SYMBOL = bytes(chr(code) in SYMBOLS for code in range(256))


def _count_offsets_per_text(words: TokenizedTexts, offsets: np.ndarray) -> np.ndarray:
    """Count the byte offsets within each text. `offsets` must be sorted in ascending order."""
    return np.diff(offsets.searchsorted(words.text_starts))


def count_character_classes(words: TokenizedTexts) -> np.ndarray:
    """Count each text's code points by class, in the order of `CHARACTER_CLASSES`."""
    data = np.frombuffer(words.data, np.uint8)
    classes = np.frombuffer(words.original.translate(_BYTE_TO_CLASS), np.uint8).copy()
    lead_offsets = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encodings, inverse = np.unique(
        words.leading_bytes(lead_offsets, lengths), return_inverse=True
    )
    characters = (
        code.to_bytes(4, "little").decode(errors="replace")
        for code in encodings.tolist()
    )
    classes[lead_offsets] = np.array(
        [_character_class_index(text[0]) for text in characters], np.uint8
    )[inverse]
    starts = words.text_starts.tolist()
    counts = [
        np.bincount(classes[start : end - 1], minlength=_CONTINUATION + 1)
        for start, end in zip(starts, starts[1:])
    ]
    return np.array(counts)[:, :_CONTINUATION]


def count_word_characters(words: TokenizedTexts) -> np.ndarray:
    """Count the code points in each text's words, excluding separators."""
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.bounds]
    )
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    return word_bytes - _count_offsets_per_text(words, continuation_offsets)


def count_symbols(words: TokenizedTexts) -> np.ndarray:
    """Count occurrences of `SYMBOLS` characters in each text."""
    return _count_offsets_per_text(
        words, np.flatnonzero(np.frombuffer(words.data.translate(_IS_SYMBOL), bool))
    )


def count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    """Count the lines in each text that duplicate an earlier line, ignoring lines with no words."""
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    has_words = np.diff(words.starts.searchsorted(newlines)) > 0
    starts = newlines[:-1][has_words] + 1
    ends = newlines[1:][has_words]
    text_ids = words.text_starts.searchsorted(starts, "right") - 1
    keys = salt_hashes_by_text(words.hash_spans(starts, ends), text_ids)
    order = np.argsort(keys)
    return np.bincount(
        text_ids[order[~run_start_mask(keys[order])]], minlength=len(words.counts)
    )


def count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by a 5-gram that occurs more than once in that text."""
    text_ids, window_starts = find_complete_windows(words.counts, _REPEAT_WINDOW)
    keys = salt_hashes_by_text(
        window_hashes(words.hashes(), words.counts, _REPEAT_WINDOW)[window_starts],
        text_ids,
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_start_mask(keys[order]))
    repeated_starts = window_starts[order[np.concatenate((duplicates - 1, duplicates))]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return _count_offsets_per_text(words, words.starts[covered])


def compute_minhashes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Compute one MinHash per text over 5-word shingles. Near-duplicates almost always share it."""
    minhashes = np.zeros(len(words.counts), np.int64)
    has_words = words.counts > 0
    shingle_hashes = window_hashes(hashes, words.counts, _REPEAT_WINDOW).view(np.int64)
    minhashes[has_words] = np.minimum.reduceat(
        shingle_hashes, words.bounds[:-1][has_words]
    )
    return minhashes


def salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index, so that equal values match only within the same text."""
    return hashes ^ mix64(text_ids.astype(np.uint64))
