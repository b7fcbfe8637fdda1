"""Quality filtering based on divergence from per-language reference distributions.

Each text is summarized by two histograms: character classes, and a language's most common words
plus an "other" bin. All-caps text, markup and numeric tables skew the first; keyword lists, menus
and spam skew the second. A text is rejected if its Jensen-Shannon distance is too high from both
its own language's profile and those of the largest languages. Profiles are fitted on the corpus
itself or on trusted documents. Languages with too little text for a profile use only the base rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.llm import text_measures as measures
from hailgrid.llm.ragged import (
    to_list_array,
    expand_ranges,
    from_list_array,
    run_start_mask,
)
from hailgrid.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    iter_text_chunks,
    iter_text_slices,
)
from hailgrid.workspace import ScratchTables, broadcast_if_small, materialize

NUM_COMMON_WORDS = 16

_NUM_CHARACTER_CLASSES = len(measures.CHARACTER_CLASSES)
_NUM_BINS = _NUM_CHARACTER_CLASSES + NUM_COMMON_WORDS + 1
_FULL_WEIGHT_CHARACTERS = 5000
_LANGUAGE_BATCH_SIZE = 64
_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double,
    word_distance double"""


@dataclass(frozen=True)
class Tolerance:
    """Maximum allowed distance between a histogram and its reference distribution.

    Histograms with fewer than `minimum_length` items are too noisy to evaluate. Otherwise, the
    squared threshold is `distance**2 + allowance / length`; the last term models sampling noise.
    """

    distance: float
    allowance: float
    minimum_length: int

    def excess(self, distances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return distance-to-threshold ratios, or 0 for lengths below `minimum_length`."""
        thresholds = np.sqrt(self.distance**2 + self.allowance / np.maximum(lengths, 1))
        return np.where(lengths >= self.minimum_length, distances / thresholds, 0)


@dataclass(frozen=True)
class QualityRules:
    minimum_words: int = 10
    repeated_percent: int = 20
    classes: Tolerance = Tolerance(distance=0.17, allowance=40, minimum_length=100)
    common_words: Tolerance = Tolerance(distance=0.25, allowance=6, minimum_length=30)


@dataclass(frozen=True)
class LanguageProfiles:
    """A materialized `table` of language profiles. Any text may match the largest `max_languages`.

    Each row has `lang`, `votes` (the deduplicated document count), `vocabulary` (hashes of its
    common words) and `medians` (the median relative frequency of each bin in both histograms).
    """

    table: DataFrame
    max_languages: int


def jensen_shannon_distance(observed: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance along the last axis: 0 if equal, 1 if disjoint."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def fit_language_profiles(
    docs: DataFrame, max_languages: int = 200, min_documents: int = 5
) -> LanguageProfiles:
    """Fit a profile on all documents of each `lang`, treating null as its own language.

    Profiles use median frequencies, so they are robust to a minority of low-quality texts. Each
    family of duplicates or near-duplicates counts once, so heavily duplicated texts cannot skew
    them either. Texts without words are ignored. Every language with at least `min_documents`
    deduplicated documents gets a profile. `max_languages` only limits how many profiles a text is
    compared with in addition to its own.
    """
    texts_df = docs.select(F.col("lang").cast("string"), "text")
    join_condition = _own_profile_join_condition(F.col("lang"))
    with ScratchTables(docs.sparkSession) as scratch:
        vocab_df = _as_own_profile(
            scratch.store(_find_common_words(texts_df), "common-words")
        )
        texts_with_vocab_df = texts_df.join(vocab_df, join_condition, "left").select(
            "lang", "text", "own.vocabulary"
        )
        medians_df = _compute_median_frequencies(texts_with_vocab_df).filter(
            (F.col("votes") >= min_documents)
            & (F.array_max(F.slice("medians", 1, _NUM_CHARACTER_CLASSES)) > 0)
            & (
                F.array_max(
                    F.slice("medians", _NUM_CHARACTER_CLASSES + 1, NUM_COMMON_WORDS + 1)
                )
                > 0
            )
        )
        profiles_df = medians_df.join(vocab_df, join_condition, "left").select(
            *medians_df.columns, "own.vocabulary"
        )
        return LanguageProfiles(
            materialize(profiles_df, "quality-references"), max_languages
        )


def _as_own_profile(profiles_df: DataFrame) -> DataFrame:
    """Pack a materialized per-language table into struct `own` for `_own_profile_join_condition`."""
    return broadcast_if_small(profiles_df.select(F.struct("*").alias("own")))


def _own_profile_join_condition(language: Column) -> Column:
    return language.cast("string").eqNullSafe(F.col("own.lang"))


def _find_common_words(texts_df: DataFrame) -> DataFrame:
    """Return a `vocabulary` per `lang`: the words that repeat within a text in the most families.

    Languages with no repeated words are omitted.
    """

    def extract_repeated_words(batches):
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            text_indices = words.owners()
            keys = measures.salt_hashes_by_text(hashes, text_indices)
            order = np.argsort(keys)
            is_first = run_start_mask(keys[order])
            repeated_indices = order[:-1][is_first[:-1] & ~is_first[1:]]
            lengths = np.bincount(text_indices[repeated_indices], minlength=len(chunk))
            yield pa.record_batch(
                {
                    "lang": chunk["lang"],
                    "family": measures.compute_minhashes(words, hashes),
                    "words": to_list_array(
                        hashes[np.sort(repeated_indices)].view(np.int64), lengths
                    ),
                }
            )

    repeated_df = texts_df.mapInArrow(
        extract_repeated_words, "lang string, family long, words array<long>"
    )
    deduplicated_df = _deduplicate_by_family(
        repeated_df.withColumn("words", F.sort_array("words"))
    )
    word_groups = deduplicated_df.select(
        "lang", F.explode("words").alias("word")
    ).groupBy("lang", "word")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        word_groups.count()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= NUM_COMMON_WORDS)
    )
    return top_words_df.groupBy("lang").agg(
        _collect_ordered("word", by="rank").alias("vocabulary")
    )


def _compute_median_frequencies(texts_df: DataFrame) -> DataFrame:
    """Compute `votes` and the bin frequency `medians` per `lang`, down-weighting short texts."""

    def compute_histograms(batches):
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
            class_counts = measures.count_character_classes(words)
            hashes = words.hashes()
            word_counts = _count_words_in_own_vocabulary(
                words, hashes, chunk["vocabulary"]
            )
            # Round to limit the number of distinct values the exact median has to track.
            frequencies = np.hstack(
                (_normalize_counts(class_counts), _normalize_counts(word_counts))
            ).round(4)
            columns = {
                "lang": chunk["lang"],
                "family": measures.compute_minhashes(words, hashes),
                "weight": np.minimum(class_counts.sum(axis=1), _FULL_WEIGHT_CHARACTERS),
                "shares": to_list_array(
                    frequencies.ravel(), np.full(len(chunk), _NUM_BINS)
                ),
            }
            yield pa.record_batch(columns).filter(word_counts.any(axis=1))

    schema = "lang string, family long, weight long, shares array<double>"
    histograms_df = _deduplicate_by_family(
        texts_df.mapInArrow(compute_histograms, schema)
    )
    bins_df = histograms_df.select(
        "lang", "weight", F.posexplode("shares").alias("bin", "share")
    )
    median = F.percentile("share", 0.5, F.col("weight")).alias("median")
    medians_df = bins_df.groupBy("lang", "bin").agg(median, F.count("*").alias("votes"))
    return medians_df.groupBy("lang", "votes").agg(
        _collect_ordered("median", by="bin").alias("medians")
    )


def _deduplicate_by_family(features_df: DataFrame) -> DataFrame:
    """Keep the maximum row per `lang` and `family`, which must be the first two columns."""
    max_features = F.max(F.struct(*features_df.columns[2:])).alias("vote")
    return (
        features_df.groupBy("lang", "family").agg(max_features).select("lang", "vote.*")
    )


def _collect_ordered(column: str, by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(by, column)))[column]


def _to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix. Null lists become all-zero rows."""
    values, lengths = from_list_array(lists.fill_null([]))
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[expand_ranges(0, lengths)] = values
    return matrix


def _count_words_by_vocabulary(
    words: TokenizedTexts, hashes: np.ndarray, vocabularies: pa.Array
) -> np.ndarray:
    """Count words by text, vocabulary and bin (one per common word, plus "other")."""
    vocab_hashes = _to_padded_matrix(vocabularies, NUM_COMMON_WORDS).view(np.uint64)
    unique_hashes = np.union1d(vocab_hashes, [np.uint64(0)])
    indices = unique_hashes.searchsorted(hashes, "right") - 1
    in_vocab = unique_hashes[indices] == hashes
    flat_indices = words.owners()[in_vocab] * len(unique_hashes) + indices[in_vocab]
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(unique_hashes)
    ).reshape(-1, len(unique_hashes))
    common_counts = counts[:, unique_hashes.searchsorted(vocab_hashes)]
    other_counts = words.counts[:, None, None] - common_counts.sum(
        axis=2, keepdims=True
    )
    return np.concatenate((common_counts, other_counts), axis=2)


def _count_words_in_own_vocabulary(
    words: TokenizedTexts, hashes: np.ndarray, vocabularies: pa.Array
) -> np.ndarray:
    """Count words by text and bin (common word or "other"), using one vocabulary per text."""
    text_indices = words.owners()
    common_counts = [
        np.bincount(
            text_indices[hashes == np.repeat(vocab_hashes, words.counts)],
            minlength=len(vocab_hashes),
        )
        for vocab_hashes in _to_padded_matrix(vocabularies, NUM_COMMON_WORDS)
        .view(np.uint64)
        .T
    ]
    return np.column_stack((*common_counts, words.counts - sum(common_counts)))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _candidates(
    words: TokenizedTexts, own_profiles: pa.Array, top_profiles: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield language names, word counts and medians, indexed by text and candidate language.

    Batches of `top_profiles` come first, followed by `own_profiles`.
    """

    def unpack_profiles(profiles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = profiles.field("lang").to_numpy(zero_copy_only=False)
        return languages, _to_padded_matrix(
            pc.struct_field(profiles, "medians"), _NUM_BINS
        )

    hashes = words.hashes()
    for start in range(0, len(top_profiles), _LANGUAGE_BATCH_SIZE):
        batch = top_profiles[start : start + _LANGUAGE_BATCH_SIZE]
        languages, medians = unpack_profiles(batch)
        yield languages[None], _count_words_by_vocabulary(
            words, hashes, batch.field("vocabulary")
        ), medians[None]
    languages, medians = unpack_profiles(own_profiles)
    counts = _count_words_in_own_vocabulary(
        words, hashes, pc.struct_field(own_profiles, "vocabulary")
    )
    yield languages[:, None], counts[:, None], medians[:, None]


def _find_nearest_language(
    texts: pa.Array, own_profiles: pa.Array, top_profiles: pa.Array, rules: QualityRules
) -> list[np.ndarray]:
    """Return each text's best-matching language, both distances and distance-to-threshold ratio.

    Distances are infinite if there is no profile to compare with.
    """
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
    class_counts = measures.count_character_classes(words)[:, None]

    def compute_distances(counts: np.ndarray, medians: np.ndarray) -> np.ndarray:
        distances = jensen_shannon_distance(
            _normalize_counts(counts), _normalize_counts(medians)
        )
        return np.where(medians.any(axis=2), distances, np.inf)

    best = [np.empty((len(texts), 0))] * 4
    for languages, word_counts, medians in _candidates(
        words, own_profiles, top_profiles
    ):
        class_dist = compute_distances(
            class_counts, medians[..., :_NUM_CHARACTER_CLASSES]
        )
        word_dist = compute_distances(
            word_counts, medians[..., _NUM_CHARACTER_CLASSES:]
        )
        excess = np.maximum(
            rules.classes.excess(class_dist, class_counts.sum(axis=2)),
            rules.common_words.excess(word_dist, word_counts.sum(axis=2)),
        )
        batch = np.broadcast_arrays(languages, class_dist, word_dist, excess)
        languages, class_dist, word_dist, excess = map(np.hstack, zip(best, batch))
        best_index = np.lexsort((class_dist + word_dist, excess > 1))[:, :1]
        best = [
            np.take_along_axis(arr, best_index, 1)
            for arr in (languages, class_dist, word_dist, excess)
        ]
    return [arr[:, 0] for arr in best]


def _compute_verdicts(
    texts: pa.Array,
    own_profiles: pa.Array,
    top_profiles: pa.Array,
    has_lang: bool,
    rules: QualityRules,
) -> pa.Array:
    words = TokenizedTexts(texts)
    repeated_counts = measures.count_repeated_words(words)
    too_repetitive = 100 * repeated_counts > rules.repeated_percent * words.counts
    base_failed = (words.counts < rules.minimum_words) | too_repetitive
    language, class_dist, word_dist, excess = _find_nearest_language(
        texts, own_profiles, top_profiles, rules
    )
    missing_profile = (
        own_profiles.is_null().to_numpy(zero_copy_only=False)
        if has_lang
        else np.isinf(class_dist)
    )
    null_mask = (words.counts == 0) | np.isinf(class_dist)
    columns = {
        "n_words": words.counts,
        "word_chars": measures.count_word_characters(words),
        "n_symbols": measures.count_symbols(words),
        "n_dup_lines": measures.count_duplicate_lines(words),
        "n_repeat_words": repeated_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (missing_profile | (excess <= 1)),
        "nearest_lang": pa.array(language, pa.string(), mask=null_mask),
        "class_distance": pa.array(class_dist, mask=null_mask),
        "word_distance": pa.array(word_dist, mask=null_mask),
    }
    return pa.record_batch(columns).to_struct_array()


def _with_verdicts(
    docs: DataFrame, profiles: LanguageProfiles, rules: QualityRules
) -> DataFrame:
    """Return each row as a `doc` struct, plus a `verdict` struct of the `score_quality` columns."""
    packed_df = docs.select(F.struct("*").alias("doc"))
    top_profiles_df = profiles.table.orderBy(F.desc("votes"), "lang").select(
        F.struct("*")
    )
    if has_lang := "lang" in map(str.lower, docs.columns):
        packed_df = packed_df.join(
            _as_own_profile(profiles.table),
            _own_profile_join_condition(F.col("doc.lang")),
            "left",
        )
        top_profiles_df = top_profiles_df.limit(profiles.max_languages)
    else:
        packed_df = packed_df.withColumn("own", F.lit(None).cast(profiles.table.schema))
    top_profiles = top_profiles_df.toArrow()[0].combine_chunks()

    @F.arrow_udf(_VERDICT_SCHEMA)
    def judge_quality(texts: pa.Array, own_profiles: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts)
        return pa.concat_arrays(
            [
                _compute_verdicts(
                    texts[s], own_profiles[s], top_profiles, has_lang, rules
                )
                for s in slices
            ]
        )

    return packed_df.select("doc", judge_quality("doc.text", "own").alias("verdict"))


def score_quality(
    docs: DataFrame,
    profiles: LanguageProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and verdict.

    `n_words` counts tokens split on ASCII whitespace and `word_chars` their code points.
    `n_symbols` counts `#*$%&|<>`, `n_dup_lines` the lines that duplicate an earlier one, and
    `n_repeat_words` the words in repeated 5-grams. `base_failed` flags too few words or too much
    repetition. Any other text is `kept` if it is within both tolerances of its own `lang` or, since
    labels may be wrong, of one of the largest languages. `nearest_lang`, `class_distance` and
    `word_distance` describe the best match. If a text's own language has no profile, only the base
    rules apply. Texts are not shuffled as long as the profiles are small enough to broadcast.

    If `profiles` is omitted, they are fitted on `docs`, which then requires a `lang` column. Without
    that column, every task loads all profiles and compares each text with all of them. If there are
    no profiles, distances are null and only the base rules apply. Null, empty and blank texts fail
    with zero counts and null distances. Long texts are scored in full. Duplicate rows get the same
    verdict, ties go to the larger language, null IDs pass through, extra columns are ignored, and
    empty input produces empty output.
    """
    scored_df = _with_verdicts(docs, profiles or fit_language_profiles(docs), rules)
    return scored_df.select("doc.doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    profiles: LanguageProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, preserving all columns."""
    scored_df = _with_verdicts(docs, profiles or fit_language_profiles(docs), rules)
    return scored_df.filter("verdict.kept").select("doc.*")
