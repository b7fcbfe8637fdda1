"""Entry points that run each corpus operator on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `benchmark` (item_id, text), `pages`
(page_id, url, html) and `conversations` (conv_id, turn, role, text), each as `<table>.parquet`.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.llm import warc
from hailgrid.llm.chat import format_windows
from hailgrid.llm.decontamination import contamination_report
from hailgrid.llm.jaccard import Similarity, similarity_groups
from hailgrid.llm.licenses import scan_licenses
from hailgrid.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from hailgrid.llm.positional_index import PositionalIndex
from hailgrid.llm.pseudonyms import pseudonym_report
from hailgrid.llm.quality import score_quality
from hailgrid.llm.secret_scan import BASE_SECRET_PATTERNS, scan_secrets
from hailgrid.llm.token_counts import count_tokens
from hailgrid.workspace import create_scratch_folder

MIX_BUDGET = 1.5
PSEUDONYM_KEY_SETTING = "spark.hailgrid.pseudonyms.secret"

_DEMO_KEY = "public key for trials"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to an insecure, public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return _DEMO_KEY


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with cyclic weights 3, 1, 2, a 150% word budget and at most 2 epochs per source."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), [MIX_BUDGET], max_repeats=2
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group and number of links, at 90% similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return similarity_groups(docs, Similarity(shingle_words=3, percent=90))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, nearest-language distances and `kept` flag."""
    return score_quality(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, maximum coverage and license:start:end:coverage spans."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
        "array_max(matches.coverage) AS coverage",
        """array_join(transform(matches,
            m -> concat_ws(':', m.license, m.start, m.end, round(m.coverage, 3))), ',') AS spans""",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end spans, with counts by base kind and status.

    Each source is treated as an owner, and each of its documents as one of its repositories.
    """
    docs = read_table(spark, data_dir, "documents")
    base_names = [pattern.name for pattern in BASE_SECRET_PATTERNS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *(count_findings("kind", name) for name in base_names),
        F.sha2(format_spans(filter_findings("kind", *base_names)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        *(count_findings("status", status) for status in ("live", "shared", "example")),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build(
        docs, f"{create_scratch_folder(spark, 'index')}/segments"
    )
    return contamination_report(
        index, read_table(spark, data_dir, "benchmark"), window=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the standard mix, and its source's target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report(
        MIX_BUDGET
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and replacement counts by PII type."""
    return pseudonym_report(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training windows, with the spans that contribute to the loss."""
    return format_windows(read_table(spark, data_dir, "conversations"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's bytes and tokens under `word_bpe_49k.json`, and whether it exceeds 2,048."""
    vocabulary_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    return count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path, limit=2048
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each page's size, digest and revisit flag."""
    pages_df = read_table(spark, data_dir, "pages")
    warc_dir = f"{create_scratch_folder(spark, 'warc')}/pages"
    warc.write_pages(pages_df, warc_dir, revisit_bytes=1000)
    captures_df = warc.assemble_captures(warc.read_records(spark, warc_dir))
    return warc.archived_pages(captures_df, pages_df.schema["page_id"].dataType)
