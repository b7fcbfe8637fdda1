"""Check that the corpus queries match their SQL definitions on the sample tables."""

import pytest

from hailgrid.llm import definitions, queries
from tests.comparing import assert_same_table, run_sql

QUERY_DEFINITIONS = {
    queries.jaccard_groups: definitions.SIMILARITY_GROUPS,
    queries.quality_verdicts: definitions.TEXT_MEASURES,
    queries.secret_findings: definitions.BASE_SECRETS,
    queries.benchmark_contamination: definitions.BENCHMARK_HITS,
    queries.source_mix: definitions.MIX_TARGETS,
    queries.warc_round_trip: definitions.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", QUERY_DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_data, query):
    expected = run_sql(QUERY_DEFINITIONS[query], sample_data)
    result = query(spark, sample_data).toArrow()
    assert_same_table(result.select(range(expected.num_columns)), expected)
