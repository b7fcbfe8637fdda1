"""Connected components, distributed over an edge DataFrame or in memory within one task."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hailgrid.workspace import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns of node ids. Each edge is directed toward its smaller endpoint. In each
    iteration a node keeps only its smallest parent and hooks its other parents onto that one, then
    all pointers jump to their grandparents. This repeats until convergence. The edge count never
    grows, and a node with many children only skews joins that adaptive query execution can split.
    """
    pointers = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    ).filter("node != parent")
    while True:
        min_parents = pointers.groupBy("node").agg(F.min("parent").alias("root"))
        min_parents = scratch.store(min_parents, "roots")
        hooked = pointers.join(min_parents, "node").selectExpr(
            "if(parent = root, node, parent) AS node",
            "root AS parent",
            "parent != root AS moved",
        )
        with_grandparents = hooked.join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        pointers = with_grandparents.groupBy(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        ).agg(F.expr("any(moved OR grandparent IS NOT NULL) AS moved"))
        observation = Observation()
        observed = pointers.observe(observation, F.count_if("moved").alias("moves"))
        pointers = scratch.store(observed.drop("moved"), "pointers")
        if not observation.get["moves"]:
            return min_parents


class UnionFind:
    """Vectorized union-find over `range(size)` that merges pairs in batches."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def joined(self) -> np.ndarray:
        """Return a mask of the elements whose component has more than one element."""
        return np.bincount(self._roots)[self._roots] > 1

    def least(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each element's component."""
        min_labels = labels.copy()
        np.minimum.at(min_labels, self._roots, labels)
        return min_labels[self._roots]
