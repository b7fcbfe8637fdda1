"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.positional_index import PositionalIndex
from hailgrid.llm.rows import anti_join_on_doc_keys
from hailgrid.workspace import ScratchTables, materialize

_COVERED_WORDS_SQL = """aggregate(
    array_sort(collect_set(if(exact, struct(start, end), NULL))),
    named_struct('words', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0),
        'reach', greatest(span.end, seen.reach))
).words"""


def contamination_report(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report each indexed row's overlap with the benchmark (`item_id`, `text`).

    `n_hit` counts how many of the row's `n_words` fall in an exact match of a benchmark window, and
    any hit marks it `contaminated`. `n_items` counts the exactly matched items, and `items_sha256`
    hashes their ids, sorted as strings and joined by commas. `n_near_items` counts the additional
    items that match only with words displaced by up to `slop`, for example after an insertion.

    Null or blank text has no words and is clean; a null or blank item has no windows. Long texts
    and items are not truncated. Duplicate documents each get a row. Items sharing an id count once,
    and items with a null id contribute word hits but are not counted. Null document ids pass
    through and extra columns are ignored. An empty benchmark leaves every document clean, and an
    empty index gives empty output.
    """
    hits = index.search(benchmark, window, slop).groupBy("row")
    hits = hits.agg(
        F.expr(_COVERED_WORDS_SQL).alias("n_hit"),
        F.expr("array_sort(collect_set(if(exact, item_id, NULL))) AS items"),
        F.expr("size(collect_set(item_id)) AS n_matched"),
    )
    joined = index.documents().join(hits, "row", "left")
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "bigint(zeroifnull(array_size(items))) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "zeroifnull(n_hit) > 0 AS contaminated",
        "bigint(zeroifnull(n_matched - array_size(items))) AS n_near_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag, preserving all columns."""
    with ScratchTables(docs.sparkSession) as scratch:
        index = PositionalIndex.build(docs, f"{scratch.folder('index')}/segments")
        contaminated_keys = (
            index.search(benchmark, window).select("doc_id", "text_hash").distinct()
        )
        return anti_join_on_doc_keys(
            docs, materialize(contaminated_keys, "contaminated")
        )
