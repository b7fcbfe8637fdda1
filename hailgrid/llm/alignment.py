"""Winnowing and banded local alignment of sequences of word hashes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """A local alignment's score, matched word count and span in the text."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the unique indices of each window's minimum hash (Schleimer, Wilkerson, Aiken)."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def align_in_band(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best Smith-Waterman alignment with low <= text index - template index <= high.

    Each row of the score matrix holds the band's diagonals for one template word, so time and
    memory are independent of the text length.
    """
    width = high - low + 1
    text_indices = np.arange(len(template))[:, None] + np.arange(low, high + 1)
    in_bounds = (text_indices >= 0) & (text_indices < len(text))
    is_match = in_bounds & (text.take(text_indices, mode="clip") == template[:, None])
    match_scores = np.where(is_match, MATCH, MISMATCH)
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_penalties = GAP * np.arange(width)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        candidates = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        row[:-1] = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties

    row, diagonal = divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[row, diagonal])
    end = row + low + diagonal
    matched = 0
    while score := scores[row, diagonal]:
        if score == scores[row - 1, diagonal] + match_scores[row - 1, diagonal]:
            matched += int(is_match[row - 1, diagonal])
            row -= 1
        elif score == scores[row - 1, diagonal + 1] + GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(best_score, matched, row + low + diagonal, end)
