import re
from collections import Counter

import numpy as np
import pytest

from hailgrid.llm import queries
from hailgrid.llm.quality import (
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
    score_quality,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    FUNCTION_WORDS,
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)

CLEAN_ROWS = [
    (n, generate_text(n, 40 + 9 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]

# Deliberately corrupted texts.
LOW_QUALITY_ROWS = [
    (100, generate_text(100, 300).upper()),
    (101, generate_text(101, 300).replace(" ", "### ")),
    (
        102,
        " ".join(
            w
            for w in generate_text(102, 600).split()
            if w.lower() not in FUNCTION_WORDS["en"]
        ),
    ),
    (103, " ".join(str(n * 7919) for n in range(200))),
    (104, "buy now " * 100),
]


def to_caseless_script(text: str) -> str:
    """Simulate another language by lowercasing the text and mapping a-z to Hebrew letters."""
    return text.lower().translate({ord("a") + n: 0x5D0 + n for n in range(26)})


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_brute_force(spark):
    five_gram = "a b c d e"
    rows = [
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        *make_edge_case_rows(),
        (200, "same\n \nsame\nsame\r\n \nsame <a> & | $1 #2 *%"),
        (201, f"{five_gram} {generate_text(5, 40)} {five_gram}"),
        (202, f"{five_gram} {generate_text(5, 39)} {five_gram}"),
        (203, "A b c d e a b c d e"),
    ]
    scored_rows = score_quality(documents(spark, rows)).collect()
    assert sort_rows(row[:7] for row in scored_rows) == sort_rows(
        (r[0], *expected_base_metrics(r[1])) for r in rows
    )
    assert not any(row.kept and row.base_failed for row in scored_rows)
    assert {row.class_distance for row in scored_rows if not row.n_words} == {None}


def test_drops_low_quality_and_keeps_clean_text_regardless_of_language_label(spark):
    mislabelled = [
        (300, generate_text(300, 500, "de"), "en"),
        (301, generate_text(301, 500), None),
    ]
    short_numeric = [(302, "1 22 333 4444 55555 6 77 888 9999 0")]
    docs = documents(
        spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *mislabelled, *short_numeric]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(60),
        300,
        301,
        302,
    ]


@pytest.mark.parametrize("edits", [0, 1])
def test_duplicates_do_not_skew_language_profile(spark, edits):
    uppercase_text = generate_text(100, 600).upper().replace(" THE ", " ")
    duplicates = [
        (1000 + n, apply_random_edits(uppercase_text, edits, seed=n))
        for n in range(200)
    ]
    filtered_df = drop_low_quality(documents(spark, [*CLEAN_ROWS, *duplicates]))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))


def test_least_frequent_language_is_scored_against_its_own_profile(spark):
    common_rows = [(1000 + n, generate_text(n), f"lang{n % 200}") for n in range(1600)]
    rare_rows = [
        (n, to_caseless_script(generate_text(n, 300)), "small") for n in range(6)
    ]
    docs = documents(spark, [*common_rows, *rare_rows, (*LOW_QUALITY_ROWS[3], "small")])
    profiles = fit_language_profiles(docs)
    for input_df in (docs, docs.drop("lang")):
        scored_df = score_quality(input_df, profiles).filter("doc_id < 1000 AND kept")
        assert collect_sorted_rows(scored_df.select("doc_id", "nearest_lang")) == [
            (n, "small") for n in range(6)
        ]


@pytest.mark.parametrize("lang", ["rare", None])
def test_only_base_rules_apply_to_language_with_insufficient_text(spark, lang):
    rare_rows = [
        (200, to_caseless_script(generate_text(200, 300)), lang),
        (201, to_caseless_script(generate_text(201, 9)), lang),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *rare_rows])
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(60), 200]


def test_duplicates_and_blank_texts_do_not_count_toward_profile_minimum(spark):
    padding = [
        (300, None),
        (301, ""),
        (302, generate_text(302, 900)),
        (303, generate_text(302, 900)),
    ]
    rare_rows = [
        (*row, "rare")
        for row in [(200, to_caseless_script(generate_text(200))), *padding]
    ]
    filtered_df = drop_low_quality(documents(spark, [*CLEAN_ROWS, *rare_rows]))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(60),
        200,
        302,
        303,
    ]


def test_profiles_generalize_to_another_corpus(spark, sample_data, large_data):
    profiles = fit_language_profiles(
        queries.read_table(spark, sample_data, "documents")
    )
    scored_df = score_quality(
        queries.read_table(spark, large_data, "documents"), profiles
    )
    labelled = scored_df.join(
        queries.read_table(spark, large_data, "labels"), "doc_id"
    ).collect()
    assert (
        np.mean([row.kept for row in labelled if row.quality and not row.base_failed])
        > 0.999
    )
    assert np.mean([row.kept for row in labelled if not row.quality]) < 0.2


def test_only_base_rules_apply_without_profiles(spark):
    scored_df = score_quality(documents(spark, [LOW_QUALITY_ROWS[0], (1, None)]))
    assert collect_sorted_rows(scored_df.select("doc_id", "kept", "word_distance")) == [
        (1, False, None),
        (100, True, None),
    ]
    assert score_quality(documents(spark, [])).collect() == []


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    assert jensen_shannon_distance(distributions, distributions[0]) == pytest.approx(
        [0, 1, 0.557923], abs=1e-6
    )
