import json
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailgrid.llm.token_counts import (
    TokenCounter,
    count_bpe_tokens,
    count_tokens,
    read_vocabulary,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    ".",
    "?!",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "\u0085",
    "\x1c",
    "J̌",
    "̸",
    "İ",
    "ΟΣ",
    "The",
    "aaaa",
    "12",
    "<",
    "|",
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_arbitrary_text(name):
    counter = TokenCounter(read_vocabulary(get_vocabulary_path(name)))
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))

    @settings(max_examples=1000, database=None, deadline=None)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
        ).map("".join)
    )
    def assert_counts_match(text):
        assert counter.count(text.encode()) == len(
            tokenizer.encode(text, add_special_tokens=False)
        )

    assert_counts_match()


def test_counts_document_tokens_without_truncation(spark):
    path = get_vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 2048),
        (2, "a " * 2049),
        (3, generate_text(3, 500, "de")),
    ]
    texts = [(row[0], row[1] or "") for row in rows]
    counts = [
        (n, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False)))
        for n, t in texts
    ]
    expected = sort_rows((*count, count[2] > 2048) for count in counts)
    assert collect_sorted_rows(count_tokens(documents(spark, rows), path)) == expected
    assert count_tokens(documents(spark, []), path).collect() == []


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_bpe_tokens(list("abcd"), {"b": {"c": 0}, "a": {"b": 1}, "c": {"d": 2}})
        == 3
    )
    assert count_bpe_tokens(list("aaab"), {"a": {"a": 0, "b": 1}}) == 2


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        get_vocabulary_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_vocabulary(tmp_path / "other.json")
