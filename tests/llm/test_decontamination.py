import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from hailgrid.llm.decontamination import contamination_report, drop_contaminated
from hailgrid.llm.positional_index import PositionalIndex
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)

RNG = random.Random(5)
BENCHMARK_ITEMS = [(n, generate_text(500 + n, 14 + n)) for n in range(12)]
BENCHMARK_ITEMS += [
    (20, "p q p"),
    (21, "One"),
    (22, None),
    (23, "?!"),
    (None, generate_text(520, 12)),
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[2],
    (2, generate_text(521, 12)),
    (24, " ".join(RNG.choices("pq", k=30))),
]
ROWS = [
    *(
        (
            n,
            f"{generate_text(n, 20)} {apply_random_edits(BENCHMARK_ITEMS[n % 12][1], n % 3, n)} {generate_text(n, 9)}",
        )
        for n in range(60)
    ),
    *((n, " ".join(RNG.choices("pq", k=n - 60))) for n in range(60, 110)),
    (
        110,
        f"{BENCHMARK_ITEMS[10][1].upper()}_{BENCHMARK_ITEMS[9][1].replace(' ', ', ')}\n{BENCHMARK_ITEMS[2][1]}",
    ),
    (111, f"{generate_text(520, 12)} {generate_text(521, 12)} {BENCHMARK_ITEMS[2][1]}"),
    (112, f"{generate_text(7, 40_000)} {BENCHMARK_ITEMS[0][1]}"),
    *make_edge_case_rows(),
]


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(doc_id, text, *_) -> tuple:
    words = tokens(text)
    hit_positions = set()
    exact_ids = set()
    near_ids = set()
    positions = {}
    for position, word in enumerate(words):
        positions.setdefault(word, []).append(position)
    for item_id, item in ((item_id, tokens(item)) for item_id, item in BENCHMARK_ITEMS):
        for window in (item[i : i + 10] for i in range(max(len(item) - 9, bool(item)))):
            for start in {
                p - offset for p in positions.get(window[0], []) for offset in range(3)
            }:
                if start >= 0 and words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    exact_ids.add(item_id)
                if all(
                    w in words[max(i, 0) : i + 3] for i, w in enumerate(window, start)
                ):
                    near_ids.add(item_id)
    ids = sorted(map(str, exact_ids - {None}))
    digest = sha256(",".join(ids).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(hit_positions),
        len(ids),
        digest,
        bool(hit_positions),
        len(near_ids - exact_ids - {None}),
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "segments")
    PositionalIndex.build(documents(spark, ROWS), path)
    return PositionalIndex.open(spark, path)


def test_report_matches_brute_force(spark, index):
    expected = sort_rows(expected_contamination(*row) for row in ROWS)
    assert (
        collect_sorted_rows(
            contamination_report(index, make_benchmark_df(spark, BENCHMARK_ITEMS))
        )
        == expected
    )
    assert any(row[-1] and not row[-2] for row in expected)


def test_search_finds_same_spans_regardless_of_block_size(spark, index):
    items = make_benchmark_df(spark, BENCHMARK_ITEMS)
    baseline = index.search(items, window=10)
    assert collect_sorted_rows(
        index.search(items, window=10, block_bytes=1000)
    ) == collect_sorted_rows(baseline)
    spans = baseline.filter("doc_id = 112").select("item_id", "exact", "start", "end")
    assert collect_sorted_rows(spans) == [("0", True, 40_000, 40_014)]


def test_phrases_do_not_match_across_document_boundaries(spark):
    docs = documents(spark, [(n, "beta alpha") for n in range(12)])
    assert (
        drop_contaminated(docs, make_benchmark_df(spark, [(1, "alpha beta")])).count()
        == 12
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, ROWS)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    expected = sort_rows(row[:2] for row in ROWS if not expected_contamination(*row)[5])
    assert collect_sorted_rows(clean_docs.select("doc_id", "text")) == expected


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_benchmark_without_tokens_flags_no_documents(spark, index, items):
    report = contamination_report(index, make_benchmark_df(spark, items)).collect()
    assert len(report) == len(ROWS) and not any(row.contaminated for row in report)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_report_handles_corpus_without_tokens(spark, tmp_path, rows):
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "segments"))
    report = contamination_report(index, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert collect_sorted_rows(report) == [expected_contamination(*row) for row in rows]
