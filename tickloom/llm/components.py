"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import Materializer


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for an edge list that fits in one task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    winner = F.when(priority("a") < priority("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), winner.alias("winner")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", priority("winner")).alias("label")
    )


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each `node` and its component `label`, given edges between the long columns `a` and `b`.

    Each iteration contracts every node into a random leader among its neighbours, which shrinks the graph by a
    constant factor even along chains (Bögeholz et al., "In-database connected component analysis", 2020). Adjacency
    lists are never collected: leaders are aggregated before the shuffle, and all joins are between materialized
    tables, so adaptive query execution can split skewed keys. Nodes with no edge to another node are omitted.
    """
    edges = materialize(_normalize_edges(edges), "links")
    levels = []
    while not edges.isEmpty():
        levels.append(materialize(_select_leaders(edges, len(levels)), "leaders"))
        relabeled = edges.join(levels[-1].toDF("a", "new_a"), "a").join(
            levels[-1].toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _normalize_edges(relabeled.selectExpr("new_a AS a", "new_b AS b")), "links"
        )

    labels = levels.pop() if levels else edges.toDF("node", "label")
    for level in reversed(levels):
        joined = level.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels
