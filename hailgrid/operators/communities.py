"""Community detection on an undirected weighted graph by greedy modularity optimization.

Modularity is the fraction of edge weight within communities minus the fraction expected by chance.
Each step either moves many nodes at once or merges all community pairs that are mutual best
matches. Both use joins and aggregations over the whole graph; only total gains are collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailgrid.workspace import materialize, compute_scalar_aggregate

# Smaller modularity differences are floating-point noise caused by summation order.
_EPSILON = 1e-12


def find_communities(
    edges: DataFrame, initial_labels: Sequence[Column], tolerance: float = 0.005
) -> DataFrame:
    """Return each `node` with its `degree` and `community`, labelled by its smallest member.

    `edges` has `source`, `target` and an integer `weight`, and no self-loops. `initial_labels` are
    expressions over `node` that each define an initial assignment, the most promising first. The
    result's modularity is at least as high as any of theirs, and no merge of two communities or
    move of one node raises it by more than `tolerance`.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, peer)", "weight"
    )
    links = materialize(
        symmetric_edges.groupBy("node", "peer").agg(F.sum("weight").alias("weight")),
        "links",
    )
    nodes = materialize(
        links.groupBy("node").agg(F.sum("weight").alias("degree")), "nodes"
    )
    graph = _Graph(links, compute_scalar_aggregate(nodes, F.sum("degree")), tolerance)
    if not graph.total_degree:
        return nodes.withColumn("community", F.col("node"))
    best = None
    for initial_label in initial_labels:
        members = nodes.withColumn("community", initial_label)
        if best is None or graph.assess(members).modularity > best.modularity:
            best = graph.improve(members)
    labels = best.members.groupBy("community").agg(F.min("node").alias("name"))
    return best.members.join(labels, "community").selectExpr(
        "node", "degree", "name AS community"
    )


class _CommunityAssignment(NamedTuple):
    """`members` has each node's `degree`, `community`, best move target (`into`) and its `gain`."""

    members: DataFrame
    modularity: float
    gain_of_moves: float


@dataclass(frozen=True)
class _Graph:
    """`links` holds every edge in both directions, as `node`, `peer` and `weight`."""

    links: DataFrame
    total_degree: int
    tolerance: float

    def improve(self, members: DataFrame) -> _CommunityAssignment:
        merged = self._merged(members)
        assignment = self.assess(members if merged is None else merged)
        for iteration in count():
            if assignment.gain_of_moves > self.tolerance:
                assignment = self._after_moves(assignment, iteration)
            elif (merged := self._merged(assignment.members)) is not None:
                assignment = self.assess(merged)
            else:
                return assignment

    def assess(self, members: DataFrame) -> _CommunityAssignment:
        """Compute an assignment's modularity and each node's best move."""
        weight_frac, degree_frac = (
            F.col(name) / self.total_degree for name in ("weight", "degree")
        )
        other_frac = F.col("other_degree") / self.total_degree
        is_current = F.col("community") == F.col("other")
        # The modularity that the node adds, or would add, as a member of the other community.
        contribution = 2 * (
            weight_frac
            - degree_frac
            * F.when(is_current, other_frac - degree_frac).otherwise(other_frac)
        )
        scored = materialize(
            self._ties(members)
            .join(_sum_community_degrees(members), "other")
            .groupBy("node", "degree", "community")
            .agg(
                F.max_by("other", F.struct(contribution, is_current, "other")).alias(
                    "into"
                ),
                (F.max(contribution) - F.max(F.when(is_current, contribution))).alias(
                    "gain"
                ),
                F.max(F.when(is_current, weight_frac - degree_frac * other_frac)).alias(
                    "modularity"
                ),
            ),
            "members",
        )
        (totals,) = scored.agg(F.sum("modularity"), F.sum("gain")).collect()
        return _CommunityAssignment(scored, *totals)

    def _ties(self, members: DataFrame) -> DataFrame:
        """Sum each node's edge `weight` by adjacent community (`other`), always with its own."""
        return (
            self.links.join(
                members.selectExpr("node AS peer", "community AS other"), "peer"
            )
            .select("node", "other", "weight")
            .union(members.selectExpr("node", "community", "0L"))
            .groupBy("node", "other")
            .agg(F.sum("weight").alias("weight"))
            .join(members.select("node", "degree", "community"), "node")
        )

    def _after_moves(
        self, assignment: _CommunityAssignment, seed: int
    ) -> _CommunityAssignment:
        """Apply all moves. They can conflict, so fall back to a random half, then the best one."""

        def apply_moves(should_move: Column) -> _CommunityAssignment:
            community = F.when(should_move, F.col("into")).otherwise(F.col("community"))
            return self.assess(assignment.members.withColumn("community", community))

        for should_move in (F.lit(True), F.xxhash64("node", F.lit(seed)) > 0):
            candidate = apply_moves(should_move)
            if candidate.modularity > assignment.modularity + _EPSILON:
                return candidate
        best_node = compute_scalar_aggregate(
            assignment.members, F.max_by("node", F.struct("gain", "node"))
        )
        return apply_moves(F.col("node") == best_node)

    def _merged(self, members: DataFrame) -> DataFrame | None:
        """Merge communities while a round's gain exceeds the tolerance; None if nothing merges."""
        community_edges = self._ties(members)
        merged = None
        while True:
            edge_weights = community_edges.groupBy("community", "other").agg(
                F.sum("weight").alias("weight")
            )
            community_edges = materialize(edge_weights, "bonds")
            merges = materialize(self._mutually_best(community_edges), "merges")
            if (compute_scalar_aggregate(merges, F.sum("gain")) or 0) <= self.tolerance:
                return merged
            members = merged = materialize(
                _relabel_communities(members, "community", merges), "members"
            )
            community_edges = _relabel_communities(
                _relabel_communities(community_edges, "community", merges),
                "other",
                merges,
            )

    def _mutually_best(self, community_edges: DataFrame) -> DataFrame:
        """Return mutual best matches as merges of `gone` into `kept`. Their gains are additive."""
        degree_frac = (F.sum("weight") / self.total_degree).alias("reach")
        degree_fractions = community_edges.groupBy("community").agg(degree_frac)
        gain = 2 * (
            F.col("weight") / self.total_degree - F.col("reach") * F.col("other_reach")
        )
        target = F.least("community", "other")
        source = F.greatest("community", "other")
        # Break ties by hash. By label, a chain of equal gains would yield only one merge per round.
        ranking = (
            gain.alias("gain"),
            F.xxhash64(target, source),
            target.alias("kept"),
            source.alias("gone"),
        )
        return (
            community_edges.filter("community != other")
            .join(degree_fractions.toDF("other", "other_reach"), "other")
            .join(degree_fractions, "community")
            .groupBy("community")
            .agg(F.max(F.struct(*ranking)).alias("best"))
            .groupBy("best.gone", "best.kept", "best.gain")
            .count()
            .filter("count = 2 AND gain > 0")
        )


def _sum_community_degrees(members: DataFrame) -> DataFrame:
    communities = members.groupBy(F.col("community").alias("other"))
    return communities.agg(F.sum("degree").alias("other_degree"))


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    label_map = merges.select(F.col("gone").alias(column), "kept")
    relabelled = df.join(label_map, column, "left").withColumn(
        column, F.coalesce("kept", column)
    )
    return relabelled.drop("kept")
