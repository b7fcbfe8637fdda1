"""Iterative graph algorithms on edge tables (`source`, `target`, `weight`) with string node IDs.

Each iteration joins the node state to the edges and aggregates by target, which leaves the state
partitioned for the next one. Several iterations form one query plan and share a single shuffle of
the edges, and the state is checkpointed to shared storage between plans. Each edge occurs once
regardless of weight, so the node count bounds the join rows for even the highest-degree node.
"""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.session import (
    CODEGEN_REUSE_SETTINGS,
    create_isolated_session,
    shuffle_partitions,
)
from hailgrid.workspace import materialize, compute_scalar_aggregate

_CHECKPOINT_INTERVAL = 12
_EDGES_PER_TASK = 100_000

# Sentinel for a node chosen uniformly at random. Real node IDs are never empty.
_TELEPORT_NODE = ""


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score`.

    The random walk follows an edge with probability `damping`; otherwise, and always at a dangling
    node, it teleports to a random node. The L1 error of the scores is at most `tolerance`.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (node, outflow)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("outflow").alias("outflow")), "nodes"
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumnRenamed("outflow", "score")
    transitions = _materialize_for_iteration(
        _build_transitions(edges, nodes, node_count, damping)
    )

    def propagate(ranks: DataFrame, iterations: int) -> DataFrame:
        incoming_rank = F.sum(F.col("share") * F.col("chance")).alias("share")
        for _ in range(iterations):
            ranks = _aggregate_messages(ranks, transitions, incoming_rank)
        return ranks

    # Nodes or pairs of nodes that no edge leaves converge slowest, at exactly the damping rate.
    # Extrapolating from the uniform distribution and its second iterate cancels that error term.
    initial = edges.sparkSession.range(1).select(F.lit(_TELEPORT_NODE).alias("node"))
    scale = 1 / (1 - damping**2)
    ranks = propagate(initial.withColumn("share", F.lit(scale)), 2).union(
        initial.withColumn("share", F.lit(1 - scale))
    )
    contraction = damping**_CHECKPOINT_INTERVAL
    ranks = materialize(propagate(ranks, _CHECKPOINT_INTERVAL), "shares")
    while True:
        prev_ranks, ranks = ranks, materialize(
            propagate(ranks, _CHECKPOINT_INTERVAL), "shares"
        )
        if (
            _l1_distance(prev_ranks, ranks) * contraction / (1 - contraction)
            <= tolerance
        ):
            break
    teleport_mass = compute_scalar_aggregate(
        ranks.where(F.col("node") == _TELEPORT_NODE), F.sum("share")
    )
    score = F.zeroifnull("share") + teleport_mass / node_count
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (`chance`), routing all teleports to one virtual node.

    Its outgoing probabilities are the average over all real nodes. This is exact, and avoids both
    an edge for every node pair and collecting a total on every iteration.
    """
    sources = nodes.withColumnRenamed("node", "source")
    edge_transitions = edges.join(sources, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("chance"),
    )
    teleport_prob = F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0)
    transitions = edge_transitions.union(
        sources.select("source", F.lit(_TELEPORT_NODE), teleport_prob)
    )
    teleport_transitions = transitions.groupBy(F.lit(_TELEPORT_NODE), "target").agg(
        F.sum("chance") / node_count
    )
    return transitions.union(teleport_transitions)


def _l1_distance(prev_ranks: DataFrame, ranks: DataFrame) -> float:
    signed = ranks.union(prev_ranks.select("node", -F.col("share")))
    return compute_scalar_aggregate(
        signed.groupBy("node").agg(F.abs(F.sum("share")).alias("by")), F.sum("by")
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest path's `cost` and `hops` for each `node` reachable from any of `origins`.

    Ties on cost resolve to the fewest hops. Weights must be non-negative integers.
    """
    # Zero-cost self-loops preserve each node's best path for the next iteration.
    self_loops = (
        edges.select("target")
        .union(origins.select("node"))
        .distinct()
        .selectExpr("target AS source", "target", "0L AS weight", "0 AS hop")
    )
    transitions = edges.selectExpr("source", "target", "weight", "1 AS hop").union(
        self_loops
    )
    transitions = _materialize_for_iteration(transitions)
    # Only nodes whose path improved in the last iteration need to relax their outgoing edges.
    should_send = F.expr("hop = 0 OR best.improved")
    message_sql = "struct(best.cost + weight AS cost, best.hops + hop AS hops, hop = 1 AS improved)"
    best_path = F.expr(f"min({message_sql})").alias("best")
    paths = origins.selectExpr(
        "node", "named_struct('cost', 0L, 'hops', 0, 'improved', true) AS best"
    )
    while True:
        for _ in range(_CHECKPOINT_INTERVAL // 2):
            paths = _aggregate_messages(paths, transitions, best_path, should_send)
        paths = materialize(paths, "paths")
        if paths.where("best.improved").isEmpty():
            return _read_in_session(edges.sparkSession, paths).select(
                "node", "best.cost", "best.hops"
            )


def _aggregate_messages(
    state: DataFrame,
    transitions: DataFrame,
    agg_expr: Column,
    condition: Column | None = None,
) -> DataFrame:
    messages = transitions.join(
        state.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )
    if condition is not None:
        messages = messages.where(condition)
    return messages.groupBy(F.col("target").alias("node")).agg(agg_expr)


def _materialize_for_iteration(transitions: DataFrame) -> DataFrame:
    """Materialize the transitions and read them in an isolated session that runs the iterations.

    The session fixes the shuffle partition count and disables AQE. All iterations have the same
    shape, so replanning after each only adds overhead.
    """
    spark = transitions.sparkSession
    transitions = materialize(transitions, "moves")
    num_partitions = min(
        math.ceil(transitions.count() / _EDGES_PER_TASK), shuffle_partitions(spark)
    )
    settings = {
        **CODEGEN_REUSE_SETTINGS,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(max(num_partitions, 1)),
    }
    return _read_in_session(create_isolated_session(spark, settings), transitions)


def _read_in_session(session: SparkSession, materialized_df: DataFrame) -> DataFrame:
    return session.read.schema(materialized_df.schema).parquet(
        *materialized_df.inputFiles()
    )


def find_components_in_single_task(edges: DataFrame) -> DataFrame:
    """Return each `node` with its weakly connected `component`, labelled by its smallest member.

    Runs union-find in a single task, so the caller must ensure the edge count is bounded.
    """

    def label_components(batches):
        parents: dict[str, str] = {}

        def find_root(node: str) -> str:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for source, target in zip(batch["source"], batch["target"]):
                min_root, max_root = sorted((find_root(source), find_root(target)))
                parents[max_root] = min_root
        if parents:
            yield pd.DataFrame(
                {"node": list(parents), "component": list(map(find_root, parents))}
            )

    single_partition_edges = edges.select("source", "target").repartition(1)
    return single_partition_edges.mapInPandas(
        label_components, "node string, component string"
    )
