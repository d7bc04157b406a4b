"""Distributed union-find using only DataFrame operations.

Each pass hooks every node to the lowest-ranked node in its neighbourhood, then contracts the edges to those roots.
Ranks are hashes that are reseeded every other pass: a star collapses within two passes, and a chain shrinks by a
constant factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from triptych.operators.joins import lookup_join
from triptych.sources.scratch import materialize


def union_find(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each endpoint of the ``(source, target)`` edges, with one root node per component."""
    edges, levels = materialize(input_edges), []
    while not edges.isEmpty():
        levels.append(materialize(_hook_nodes(edges, seed=len(levels) // 2)))
        contracted = find(
            find(edges, "source", levels[-1]), "target", levels[-1]
        ).filter("source != target")
        canonical_edges = contracted.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = materialize(canonical_edges.distinct())

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for level_roots in reversed(levels):
        roots = find(level_roots, "root", roots)
    return materialize(roots) if levels else roots


def find(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. A node with no edges is its own root."""
    joined = lookup_join(
        df, roots.selectExpr(f"node AS {column}", "root AS _root"), column
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _hook_nodes(edges: DataFrame, seed: int) -> DataFrame:
    lower_ranked_expr = f"IF(xxhash64({seed}, source) < xxhash64({seed}, target), source, target) AS lower"
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node", lower_ranked_expr
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(lower, xxhash64({seed}, lower)) AS root")
    )
