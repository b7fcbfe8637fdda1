"""Group and deduplicate documents based on the matches between their shingle sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailgrid.llm.components import connected_components
from hailgrid.llm.jaccard.answers import find_linked_sets
from hailgrid.llm.jaccard.candidates import assign_candidate_groups
from hailgrid.llm.jaccard.profiles import (
    Shingler,
    deduplicate_sets,
    build_document_profiles,
)
from hailgrid.llm.jaccard.similarity import Similarity
from hailgrid.llm.rows import join_on_doc_keys, anti_join_on_doc_keys
from hailgrid.workspace import ScratchTables, materialize


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Compute `n_shingles`, `component_id` and `n_links` for each row of `doc_id` and `text`.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document becomes a set
    of distinct shingles, compared by 64-bit hash; text too short for a full shingle counts as one.
    `n_links` is the number of other rows it matches, and `component_id` is the smallest id in its
    connected component, including its own.

    Null, empty or blank text has no shingles and no matches. Long texts are not truncated. Each row
    is a separate document, so duplicate rows match each other. Null ids are ignored when choosing
    `component_id`, which is null only if every id in the group is null. Extra columns are ignored,
    and empty input gives empty output.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        groups = _group_similar_rows(docs, similarity, True, scratch).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "zeroifnull(links) AS n_links",
        )
        return materialize(groups, "similarity-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group found by `similarity_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash and then by row
    hash, so one copy of duplicate rows remains. Rows without words are ungrouped and always kept.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        grouped = _group_similar_rows(docs, similarity, False, scratch).filter(
            "leader IS NOT NULL"
        )
        is_canonical = F.expr(
            "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
        ).alias("leads")
        key_counts = grouped.groupBy("doc_id", "text_hash", is_canonical).count()
        duplicate_keys = materialize(
            key_counts.filter("count > 1 OR NOT leads").drop("count"), "near-duplicates"
        )
    canonical_duplicates = join_on_doc_keys(
        docs, duplicate_keys.filter("leads")
    ).groupBy("doc_id", "text_hash")
    deduplicated = canonical_duplicates.agg(
        F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    )
    return anti_join_on_doc_keys(docs, duplicate_keys).union(
        deduplicated.select("doc.*")
    )


def _group_similar_rows(
    docs: DataFrame, similarity: Similarity, count_links: bool, scratch: ScratchTables
) -> DataFrame:
    """Return each row's key and `size`, with `links` and `leader` null for obvious singletons."""
    shingler = Shingler.fit(docs, similarity)
    profiles = scratch.store(build_document_profiles(docs, shingler), "profiles")
    sets = scratch.store(deduplicate_sets(profiles), "sets")
    candidate_groups = assign_candidate_groups(sets, similarity, scratch)
    linked_sets = find_linked_sets(
        docs, sets, candidate_groups, shingler, count_links, scratch
    )
    shingler.ranks.unpersist()

    roots = connected_components(linked_sets.select("set_id", "reaches"), scratch)
    set_attributes = (
        sets.selectExpr(
            "set_id", "set_id AS root", "copies - 1 AS links", "digest", "first"
        )
        .unionByName(linked_sets.select("set_id", "links"), allowMissingColumns=True)
        .unionByName(roots.toDF("set_id", "root"), allowMissingColumns=True)
    )
    min_exprs = (F.min(name).alias(name) for name in ("root", "digest", "first"))
    sets_with_roots = set_attributes.groupBy("set_id").agg(
        F.sum("links").alias("links"), *min_exprs
    )
    sets_with_roots = scratch.store(sets_with_roots, "rooted")
    canonical_keys = scratch.store(
        sets_with_roots.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    grouped_sets = sets_with_roots.join(canonical_keys, "root").select(
        "digest", "links", "leader"
    )
    rows = profiles.select("doc_id", "text_hash", "size", "digest")
    return rows.join(grouped_sets, "digest", "left")
