"""Mix sources to target weights by hash-based sampling, with thresholds found from histograms.

Every document has a deterministic sample hash, `draw`. A source's target is met by a number of full
passes over it, plus the documents whose hash is below a threshold. A histogram of sizes per source
and hash bucket locates the bucket containing the threshold, and only that bucket is refined. No
documents are sorted, large sources are pre-aggregated before any shuffle, and all of it runs in the
JVM.

All budgets use the same hashes, so the mix for a smaller budget is a subset of any larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailgrid.llm.expressions import word_count
from hailgrid.operators.ordered import ordered_scan, sum_before
from hailgrid.workspace import (
    ScratchTables,
    broadcast_if_small,
    materialize,
    compute_scalar_aggregate,
)

_SAMPLE_HASH_BITS = 56
_BUCKET_BITS = 8
_PLAN_COLUMNS = ("key", "budget", "source_size", "target", "passes")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, null last."""
    sources = docs.select("source").distinct().withColumn("one", F.lit(1))
    ranked = ordered_scan(
        sources, [], [F.asc_nulls_last("source")], rank=sum_before("one")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[F.col("rank") % len(cycle)].alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """The result of `plan_mix`: per-document sizes and sample hashes, and per-source thresholds."""

    measured: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per row."""
        sampled_size = F.expr("size * copies AS taken")
        return self._with_copies(self.measured, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "key.source",
            "copies",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled rows of `docs` with all their columns, repeated once per copy."""
        keyed_docs = docs.select(
            F.struct("*").alias("doc"), *_source_key_and_sample_hash(self.seed)
        )
        repeated = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return (
            self._with_copies(keyed_docs, budget)
            .select("doc", repeated)
            .select("doc.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mix has the budgets {self.budgets}, not {budget}")
        thresholds = broadcast_if_small(
            self.thresholds.filter(F.col("budget") == budget)
        )
        copies = F.expr("passes + int(draw < threshold)")
        return df.join(thresholds, "key").withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: int = 2,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan one mix of `docs` (`doc_id`, `text`, `source`) for each budget.

    A budget is a multiple of the total `size`, which defaults to the word count. It is allocated to
    sources by `weights` (`source`, `weight`). Each target is capped at `max_repeats` times the
    source size and the excess is redistributed; if all sources are capped, the rest of the budget
    is unused. Each source deviates from its target by at most half the total size of the documents
    that share one sample hash.

    Null is treated as a regular source. A source without a positive weight is not sampled, and
    duplicate weight entries are summed. Null or blank texts have size 0 and are sampled normally,
    but nothing is sampled from a source of size 0. The sample hash covers `seed`, id and full text,
    so reruns are deterministic, null ids are safe, and rows equal in all three are kept or dropped
    together. Extra columns are ignored, and empty input produces an empty mix.
    """
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_sizes = materialize(
        docs.select("doc_id", size.alias("size"), *_source_key_and_sample_hash(seed)),
        "sizes",
    )
    keyed_weights = weights.select(
        F.struct("source").alias("key"), F.col("weight").cast("double")
    )
    sources = (
        doc_sizes.select("key", "size")
        .unionByName(keyed_weights.filter("weight > 0"), allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            F.zeroifnull(F.sum("weight")).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    budgets = tuple(sorted(set(map(float, budgets))))
    with ScratchTables(docs.sparkSession) as scratch:
        targets = _compute_targets(
            scratch.store(sources, "sources"), budgets, max_repeats
        )
        thresholds = materialize(
            _find_thresholds(doc_sizes, targets, scratch), "thresholds"
        )
    return MixPlan(doc_sizes, thresholds, budgets, seed)


def _source_key_and_sample_hash(seed: int) -> tuple[Column, Column]:
    """Return the join key and sample hash. Wrapping `source` in a struct makes joins null-safe."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
    return F.struct("source").alias("key"), sample_hash.alias("draw")


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Return one row per source and budget, with its `target` size."""
    cap = F.col("source_size") * max_repeats
    total_size = compute_scalar_aggregate(sources, F.sum("source_size")) or 0

    def solve_size_per_weight(budget: float) -> float:
        scale = 0.0
        while True:
            is_capped = cap <= scale * F.col("weight")
            capped_size, uncapped_weight = sources.agg(
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if (
                not uncapped_weight
                or (next_scale := (budget * total_size - capped_size) / uncapped_weight)
                <= scale
            ):
                return scale
            scale = next_scale

    scales = F.map_from_arrays(
        F.lit(list(budgets)), F.lit([solve_size_per_weight(b) for b in budgets])
    )
    per_budget = sources.select("*", F.explode(scales).alias("budget", "level"))
    return per_budget.withColumn(
        "target", F.least(cap, F.col("level") * F.col("weight"))
    )


def _find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add `passes` and `threshold` to the targets.

    A null threshold is unresolved: it lies among the sample hashes that start with `prefix`, and
    `wanted` is the remaining size to sample from that range.
    """
    passes = "zeroifnull(floor(try_divide(target, source_size)))"
    searches = targets.withColumn("passes", F.expr(passes)).selectExpr(
        *_PLAN_COLUMNS,
        "0L AS prefix",
        "target - passes * source_size AS wanted",
        "if(target <= passes * source_size, 0L, NULL) AS threshold",
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        searches = scratch.store(searches, "searches")
        unresolved = searches.filter("threshold IS NULL")
        if unresolved.isEmpty():
            break
        resolved = searches.filter("threshold IS NOT NULL")
        searches = resolved.union(_refine_thresholds(doc_sizes, unresolved, shift))
    return searches.select(*_PLAN_COLUMNS, "threshold")


def _refine_thresholds(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to its boundary bucket, resolving it if that has one distinct hash."""
    bucketed = doc_sizes.filter("size > 0").selectExpr(
        "key",
        "size",
        "draw",
        f"draw >> {shift + _BUCKET_BITS} AS prefix",
        f"draw >> {shift} AS bucket",
    )
    histograms = (
        bucketed.join(broadcast_if_small(searches), ["key", "prefix"])
        .groupBy(*_PLAN_COLUMNS, "wanted", "bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    running_total = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    cumulative = histograms.withColumn("before", running_total - F.col("size"))
    return cumulative.filter("before < wanted AND wanted <= before + size").selectExpr(
        *_PLAN_COLUMNS,
        "bucket AS prefix",
        "wanted - before AS wanted",
        "if(low = high, low + int(2 * (wanted - before) >= size), NULL) AS threshold",
    )
