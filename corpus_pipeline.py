"""Training corpus pipeline: filter, deduplicate, decontaminate, pseudonymise and mix documents.

Each stage takes a session, the previous stage's output and the data directory. All stages process
texts without truncation, pass extra columns through regardless of name, tolerate null ids, and
return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.llm.decontamination import drop_contaminated
from hailgrid.llm.jaccard import Similarity, drop_near_duplicates
from hailgrid.llm.pseudonyms import pseudonymize
from hailgrid.llm.quality import drop_low_quality
from hailgrid.llm.queries import (
    MIX_BUDGET,
    get_pseudonym_key,
    read_table,
    plan_standard_mix,
)
from hailgrid.workspace import ScratchTables, materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 3 MB, unless the session already sets a size.

    Each task holds several off-heap copies of its batch. The size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "3m")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive, or fit neither their own nor a major language.

    Null and empty texts are dropped. A null language is treated as its own language. Duplicate
    rows are kept or dropped together. Languages with too little training text are checked only
    for length and repetition.
    """
    _configure_arrow_batch_size(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity of five-word shingles).

    The smallest id is kept, with nulls ordered last, and duplicate rows are reduced to one.
    Null and empty texts are always kept.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a whole shorter item.

    Null and empty texts are kept, and null or empty benchmark items match nothing. Duplicate rows
    are kept or dropped together.
    """
    _configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with pseudonyms. Text lengths are preserved, so `n_chars` stays valid.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows remain identical.
    """
    return pseudonymize(docs, get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source's weight.

    A null source is ordered last. Null and empty texts have size 0. Duplicate rows are sampled
    together.
    """
    return plan_standard_mix(docs).apply(docs, MIX_BUDGET)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), "documents")
        return materialize(last_stage(spark, docs, sf_dir), last_name)
