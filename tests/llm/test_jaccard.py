import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hailgrid.llm.components import connected_components
from hailgrid.llm.jaccard import (
    Similarity,
    answers,
    drop_near_duplicates,
    similarity_groups,
)
from hailgrid.llm.jaccard.candidates import iter_candidate_pairs
from hailgrid.llm.jaccard.tiles import compare_in_tiles
from hailgrid.workspace import ScratchTables
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_groups(
    rows: list[tuple], similarity: Similarity
) -> tuple[list[tuple], list[list[int]]]:
    """Compare all pairs and return the expected result rows and the row indices of each group."""
    width, sets = similarity.shingle_words, []
    for words in (split_words(ascii_lower(row[1])) for row in rows):
        starts = range(max(len(words) - width + 1, bool(words)))
        sets.append({tuple(words[i : i + width]) for i in starts})
    link_counts = [0] * len(rows)
    groups = [[i] for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            if groups[a] is not groups[b]:
                merged = groups[a] + groups[b]
                for member in merged:
                    groups[member] = merged
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    expected = sort_rows(
        zip((row[0] for row in rows), map(len, sets), component_ids, link_counts)
    )
    return expected, list({id(group): group for group in groups}.values())


def make_varied_rows() -> list[tuple]:
    """Build a large loose cluster, an edit chain, tiny texts, shared boilerplate and edge cases."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 200), seed % 7, seed) for seed in range(260)
    ]
    chain = [generate_text(2, 150)]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], 1, seed))
    texts += chain
    texts += [" ".join(rng.choices("abC", k=rng.randrange(1, 14))) for _ in range(150)]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 190)
    ]
    texts += [generate_text(4)] * 50 + [
        generate_text(4).upper(),
        generate_text(4).replace(" ", "\n"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(2, 60)], ids=str)
def test_groups_and_links_match_brute_force(spark, similarity):
    rows = make_varied_rows()
    expected, _ = brute_force_groups(rows, similarity)
    assert (
        collect_sorted_rows(similarity_groups(documents(spark, rows), similarity))
        == expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = make_varied_rows()
    docs = documents(spark, rows)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    deduped_rows = [row[:2] for row in deduped_docs.collect()]
    _, groups = brute_force_groups(rows, Similarity())
    assert len(deduped_rows) == len(groups)
    for group in groups:
        min_doc_id = min({rows[n][0] for n in group} - {None}, default=None)
        assert any(
            rows[n][:2] in deduped_rows for n in group if rows[n][0] == min_doc_id
        )


def test_large_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    words = generate_text(1, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(6000)
    ]
    rows_compared = spark.sparkContext.accumulator(0)
    original_derive = answers._derive_answers

    def derive_answers_spy(similarity, tiles):
        rows_compared.add(len(tiles))
        return original_derive(similarity, tiles)

    monkeypatch.setattr(answers, "_derive_answers", derive_answers_spy)
    groups = similarity_groups(documents(spark, enumerate(texts)), Similarity(3, 90))
    assert collect_sorted_rows(groups.groupBy("component_id", "n_links").count()) == [
        (0, 5999, 6000)
    ]
    assert rows_compared.value < 6000


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive():
    assert Similarity(3, 90).links(9, 10, 1)
    assert not Similarity(3, 90).links(8, 9, 1)


def test_positional_filter_prunes_candidates_in_every_block():
    sizes = np.repeat([50, 100, 104], 15)
    positions = np.tile(np.arange(15), 3)
    single_tile = dict.fromkeys(
        ("group", "part", "low", "high"), np.zeros(45, np.int64)
    )
    entries = pa.record_batch({"size": sizes, "position": positions, **single_tile})
    candidates = {
        (sizes[probe], positions[probe], sizes[entry], positions[entry])
        for probes, entry_indices in iter_candidate_pairs(Similarity(3, 90), entries)
        for probe, entry in zip(probes, entry_indices)
    }
    assert (104, 11, 100, 7) in candidates
    assert not {(104, 12, 100, 0), (104, 0, 100, 8), (100, 0, 50, 0)} & candidates


def test_tiling_splits_large_groups_with_minimal_replication_of_settled_members(spark):
    members = spark.range(40_000).selectExpr(
        "id % 2 AS group", "id AS set_id", "id % 2 = 0 AND id > 20 AS settled"
    )
    with ScratchTables(spark) as scratch:
        tile_assignments = compare_in_tiles(
            members,
            F.lit(1),
            lambda tiles: tiles.select(["group", "low", "high"]),
            "group long, low long, high long",
            scratch,
        )
        tiles = tile_assignments.groupBy("group", "low", "high").count().collect()
    assert max(tile["count"] for tile in tiles) < 1500
    assert sum(tile["count"] for tile in tiles if tile["group"] == 0) < 21_000


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    with ScratchTables(spark) as scratch:
        actual = collect_sorted_rows(
            connected_components(spark.createDataFrame(edges), scratch)
        )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 500)
    ]
    assert actual == expected
