"""Detect license texts and notices in documents, even when reworded, rewrapped or truncated.

Winnowing reduces each template to a few fingerprints, which form a small inverted index shipped in
the task closure. Every word trigram of a document is looked up in it. Hits on nearby diagonals form
a candidate, and only candidates are aligned, in a band around those diagonals. No shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hailgrid.llm.alignment import Alignment, align_in_band, winnow
from hailgrid.llm.license_templates import LicenseTemplate, standard_templates
from hailgrid.llm.ragged import expand_ranges, run_start_mask
from hailgrid.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    iter_text_slices,
    window_hashes,
)

MAX_TEMPLATE_CHARACTERS = 16_000_000

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_MIN_HIT_RATIO = 0.2
_BAND_MARGIN = 8
_PREFILTER_MASK = (1 << 18) - 1
# Shorter notices must match in full, since one changed word can mean a different license.
_EXACT_MATCH_BELOW_WORDS = 12

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class TemplateIndex:
    """Sorted inverted index from fingerprint to template and word position in that template."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"templates must total 1 to {MAX_TEMPLATE_CHARACTERS} characters"
            )
        words = TokenizedTexts(
            pa.array([template.text for template in templates]), NOT_ALPHANUMERIC, True
        )
        if words.counts.min() < _NGRAM_SIZE:
            raise ValueError(f"a template needs at least {_NGRAM_SIZE} words")
        hashes = words.hashes()
        ngrams = window_hashes(hashes, words.counts, _NGRAM_SIZE)
        spans = zip(words.bounds, words.bounds[1:] - _NGRAM_SIZE + 1)
        selected = np.concatenate(
            [start + winnow(ngrams[start:end], _WINNOW_WINDOW) for start, end in spans]
        )
        selected = selected[np.argsort(ngrams[selected])]

        self._licenses = [template.license for template in templates]
        self._words = np.split(hashes, words.bounds[1:-1])
        self._lengths = words.counts
        self._least_coverage = np.where(
            words.counts < _EXACT_MATCH_BELOW_WORDS, 1, min_coverage
        )
        self._fingerprints = ngrams[selected]
        self._templates = words.owners()[selected]
        self._places = selected - words.bounds[self._templates]
        self._least_hits = np.ceil(
            _MIN_HIT_RATIO * min_coverage * np.bincount(self._templates)
        )
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[self._fingerprints.view(np.int64) & _PREFILTER_MASK] = True

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license matches of each text, ordered by position."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        matches_by_text: list[list[tuple[Alignment, int]]] = [
            [] for _ in range(len(texts))
        ]
        for text_id, template_id, low, high in self._candidates(words, hashes):
            text_hashes = hashes[words.bounds[text_id] : words.bounds[text_id + 1]]
            alignment = align_in_band(self._words[template_id], text_hashes, low, high)
            if (
                alignment.matched
                >= self._least_coverage[template_id] * self._lengths[template_id]
            ):
                matches_by_text[text_id].append((alignment, template_id))
        return [
            self._reported(words, i, matches) if matches else []
            for i, matches in enumerate(matches_by_text)
        ]

    def _candidates(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the text id, template id and diagonal band of each cluster with enough hits."""
        ngrams = window_hashes(hashes, words.counts, _NGRAM_SIZE)
        prefiltered = np.flatnonzero(
            self._sieve[ngrams.view(np.int64) & _PREFILTER_MASK]
        )
        starts = self._fingerprints.searchsorted(ngrams[prefiltered])
        ends = self._fingerprints.searchsorted(ngrams[prefiltered], "right")
        hits, entries = expand_ranges(starts, ends - starts)
        text_ids = words.bounds.searchsorted(prefiltered[hits], "right") - 1
        diagonals = prefiltered[hits] - words.bounds[text_ids] - self._places[entries]
        template_ids = self._templates[entries]
        order = np.lexsort((diagonals, template_ids, text_ids))
        text_ids = text_ids[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]

        # Two occurrences are a full template length apart; edits shift the diagonal by much less.
        lengths = self._lengths[template_ids]
        is_start = run_start_mask(text_ids, template_ids)
        is_start[1:] |= np.diff(diagonals) > lengths[1:] // 4
        is_start |= run_start_mask(
            (diagonals - diagonals[is_start][np.cumsum(is_start) - 1]) // lengths
        )
        starts = np.flatnonzero(is_start)
        last_hits = np.flatnonzero(np.roll(is_start, -1))
        margins = np.minimum(_BAND_MARGIN, lengths[starts] // 4)
        bands = diagonals[starts] - margins, diagonals[last_hits] + margins
        has_min_hits = last_hits - starts + 1 >= self._least_hits[template_ids[starts]]
        yield from np.column_stack((text_ids[starts], template_ids[starts], *bands))[
            has_min_hits
        ].tolist()

    def _reported(
        self, words: TokenizedTexts, text_id: int, matches: list[tuple[Alignment, int]]
    ) -> list[dict]:
        """Return the highest-scoring non-overlapping matches, with spans in code points."""
        covered = np.zeros(words.counts[text_id], bool)
        selected = []
        ranked = sorted(matches, key=lambda m: (-m[0].score, self._lengths[m[1]], m[1]))
        for alignment, template_id in ranked:
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                selected.append((alignment, template_id))
        text_start = words.text_starts[text_id]
        first_word = words.bounds[text_id]
        text_bytes = np.frombuffer(words.data, np.uint8)[
            text_start : words.text_starts[text_id + 1]
        ]
        code_points = np.cumsum(text_bytes >> 6 != 0b10) - 1
        return [
            {
                "license": self._licenses[template_id],
                "coverage": alignment.matched / self._lengths[template_id],
                "start": code_points[
                    words.starts[first_word + alignment.start] - text_start
                ],
                "end": code_points[
                    words.ends[first_word + alignment.end - 1] - text_start
                ],
            }
            for alignment, template_id in sorted(selected, key=lambda m: m[0].start)
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return `doc_id` and `matches` (`license`, `coverage`, `start`, `end`) for every row.

    Coverage is the fraction of a template's words that appear in order in the text, ignoring ASCII
    case, layout and ASCII punctuation. It must reach `min_coverage`, or 1 for notices under twelve
    words. Spans are zero-based, end-exclusive code point offsets. Overlapping matches are resolved
    by highest score, then shortest template, then template order.

    Null and empty texts have no matches, and long texts are not truncated. Null ids and duplicate
    rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_licenses(texts: pa.Array) -> pa.Array:
        matches_by_text = [
            matches
            for rows in iter_text_slices(texts)
            for matches in index.scan(texts[rows])
        ]
        return pa.array(matches_by_text, _MATCHES_TYPE)

    return docs.select("doc_id", find_licenses("text").alias("matches"))
