"""Helpers for joining per-document results back to their source rows.

IDs may be null or duplicated, so the join key combines the ID with a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.workspace import broadcast_if_small


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the join key (`doc_id`, `text_hash`) and `text`."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def get_doc_id_type(docs: DataFrame) -> str:
    """Return the SQL type of `doc_id`."""
    return docs.select("doc_id").schema[0].dataType.simpleString()


def join_on_doc_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Inner-join `docs`, packed into a `doc` struct, with a materialized key table."""
    return _pack_doc_struct(docs).join(
        broadcast_if_small(keys_df), _doc_key_join_condition()
    )


def anti_join_on_doc_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no match in a materialized key table, unchanged."""
    return (
        _pack_doc_struct(docs)
        .join(broadcast_if_small(keys_df), _doc_key_join_condition(), "anti")
        .select("doc.*")
    )


def _pack_doc_struct(docs: DataFrame) -> DataFrame:
    """Pack all input columns into a `doc` struct to avoid name collisions with internal columns."""
    return docs.select(F.struct("*").alias("doc"))


def _doc_key_join_condition() -> Column:
    return F.expr("doc.doc_id <=> doc_id AND xxhash64(doc.text) = text_hash")
