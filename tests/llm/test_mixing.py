from collections import Counter

import pytest

from hailgrid.llm.mixing import assign_cyclic_weights, plan_mix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    split_words,
)

SOURCES = ["hot"] * 12 + ["b", "B", "é", "a", "a", "a", None, None]
ROWS = [(n, generate_text(n, n % 37), "en", SOURCES[n % 20]) for n in range(3000)]
ROWS += [*make_edge_case_rows(), (5000, None, "en", "empty")]
BUDGETS = (0.1, 0.6, 1.5, 3.0)


def expected_targets(budget: float) -> dict:
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sizes.total()
    while weights:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        for source, target in (capped or shares).items():
            targets[source], remaining = target, remaining - target
            del weights[source]
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), BUDGETS)


@pytest.mark.parametrize("budget", BUDGETS)
def test_each_source_is_within_half_a_document_of_its_target(mix, budget):
    report = mix.report(budget).collect()
    assert sort_rows(r[:2] for r in report) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in ROWS
    )
    for source, target in expected_targets(budget).items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )


def test_smaller_budget_selects_subset_of_larger_budget(mix):
    copies = [
        collect_sorted_rows(mix.report(budget).select("doc_id", "size", "copies"))
        for budget in BUDGETS
    ]
    for smaller, larger in zip(copies, copies[1:]):
        assert all(a <= b for a, b in zip(smaller, larger)) and smaller != larger


def test_apply_replicates_rows_as_reported_without_sorting(docs, mix):
    mixed = mix.apply(docs, 1.5)
    reported_copies = Counter()
    for row in mix.report(1.5).collect():
        reported_copies[row.doc_id] += row.copies
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +reported_copies
    assert (
        not uses_python_udf(mixed)
        and "Sort [" not in mixed._jdf.queryExecution().toString()
    )


def test_mix_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = plan_mix(
        docs.repartition(5), assign_cyclic_weights(docs, (3, 1, 2)), [0.6]
    )
    assert collect_sorted_rows(repartitioned_mix.report(0.6)) == collect_sorted_rows(
        mix.report(0.6)
    )
    with pytest.raises(ValueError, match="budgets"):
        repartitioned_mix.report(1.5)


def test_sources_without_positive_weight_are_excluded(spark, docs):
    weights = spark.createDataFrame(
        [("a", 1), ("b", -1), ("absent", 5)], ["source", "weight"]
    )
    sampled = plan_mix(docs, weights, [1.0]).report(1.0).filter("copies > 0")
    assert collect_sorted_rows(sampled.select("source", "copies").distinct()) == [
        ("a", 2)
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, (1,)), [1.5]).report(1.5).collect()
        == []
    )
