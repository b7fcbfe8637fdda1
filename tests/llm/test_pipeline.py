"""Tests for the corpus pipeline. All documents, addresses and credentials are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from hailgrid.llm import queries
from hailgrid.workspace import materialize
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

LEAK = generate_text(700, 15)
ADDRESS = "jo.doe@example.com"
CLEAN_ROWS = [(n, generate_text(n, 200), "en", f"source{n % 3}") for n in range(40)]
DIRTY_ROWS = [
    (50, generate_text(50, 300).upper()),
    (51, CLEAN_ROWS[1][1]),
    (52, apply_random_edits(CLEAN_ROWS[2][1], 2, seed=1)),
    (53, f"{generate_text(53)} {LEAK}"),
    (54, f"{generate_text(54)} {ADDRESS} Released under the MIT License."),
    (55, f"token=0f1e2d3c4b5a69788796 {generate_text(55)}"),
]


def write_data_folder(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], ["item_id", "text"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_ROWS, *DIRTY_ROWS, *make_edge_case_rows()],
    )


def test_each_stage_drops_or_modifies_only_expected_rows(spark, planted):
    docs = queries.read_table(spark, planted, "documents")
    columns = docs.columns
    rows_by_stage = {}
    affected_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_counts = Counter(docs.collect())
        docs = materialize(stage(spark, docs, planted), name)
        rows_by_stage[name] = docs.collect()
        affected_ids[name] = {
            row.doc_id for row in input_counts - Counter(rows_by_stage[name])
        }
        assert docs.columns == columns
    assert affected_ids["quality_rules"] == {
        50,
        9001,
        9002,
        9003,
        None,
        9007,
        9008,
        -1,
        -2,
    }
    assert affected_ids["near_duplicates"] == {51, 52, 9004, 9006}
    assert affected_ids["decontamination"] == {53}
    assert affected_ids["personal_data"] == {54}
    assert not any(ADDRESS in row.text for row in rows_by_stage["personal_data"])
    assert max(Counter(rows_by_stage["source_mix"]).values()) == 2


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert mixed.collect() == [] and "text" in mixed.columns


def test_secret_and_license_scans_report_matches(spark, planted):
    [secret] = queries.secret_findings(spark, planted).filter("spans != ''").collect()
    assert secret[:6] == (
        55,
        1,
        0,
        1,
        sha256(secret.spans.encode()).hexdigest(),
        "assign:0:26,hex:6:26",
    )
    [license_match] = (
        queries.license_matches(spark, planted).filter("n_matches > 0").collect()
    )
    assert license_match[:4] == (54, 1, "MIT", 1.0)
