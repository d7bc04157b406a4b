"""Traversals of a bipartite member-group graph that avoid generating all member pairs within a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from triptych.operators.joins import cache_for_joins, lookup_join, union_all
from triptych.session import run_concurrently, task_count
from triptych.sources.scratch import materialize

EDGES_PER_SLOT = 100_000

_SLOTS_PER_NODE = 4_096
_MIN_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 4_000_000
_CHECKPOINT_INTERVAL = 2


class BipartiteGraph:
    """A graph of distinct ``(member, group)`` edges with integer node ids, partitioned once for each direction.

    Each traversal step then shuffles one row per node rather than one per edge. A node's edges are salted into slots
    of about ``edges_per_slot``, so a high-degree node is spread over many tasks. Use the graph as a context manager:
    the cached edges are unpersisted on exit, and results remain valid.
    """

    def __init__(
        self, memberships: DataFrame, edges_per_slot: int = EDGES_PER_SLOT
    ) -> None:
        spark = memberships.sparkSession
        sides = ("member", "group")
        edges = distinct_edges = materialize(memberships.select(*sides).distinct())
        nodes = run_concurrently(
            spark,
            lambda side: _assign_node_slots(distinct_edges, side, edges_per_slot),
            sides,
        )
        for side, side_nodes in zip(sides, nodes):
            edges = lookup_join(
                edges,
                side_nodes.toDF(side, f"{side}_degree", f"{side}_node"),
                side,
                "inner",
            ).drop(side)
        edges = materialize(edges)
        num_partitions = task_count(
            spark, edges.count(), _MIN_EDGES_PER_TASK, _MAX_EDGES_PER_TASK
        )
        self._members = nodes[0]
        self._to_groups = _build_adjacency(edges, "member", "group", num_partitions)
        self._to_members = _build_adjacency(edges, "group", "member", num_partitions)

    def __enter__(self) -> BipartiteGraph:
        return self

    def __exit__(self, *_) -> None:
        self._to_groups.unpersist()
        self._to_members.unpersist()

    def hops_from(self, start: str | int) -> DataFrame:
        """Return ``(member, hops)``: the BFS distance, in shared groups, from ``start`` to each reachable member."""
        levels = [
            materialize(self._members.filter(col("member") == start).select("node"))
        ]
        while not levels[-1].isEmpty():
            groups = _traverse_edges(levels[-1], self._to_groups).distinct()
            neighbours = _traverse_edges(groups, self._to_members).distinct()
            # In an undirected graph, an already visited neighbour must be in one of the last two levels.
            levels.append(
                materialize(
                    neighbours.join(union_all(levels[-2:]), "node", "left_anti")
                )
            )
        hops = union_all(
            level.withColumn("hops", lit(depth)) for depth, level in enumerate(levels)
        )
        return self._members.join(hops, "node").select("member", "hops")

    def influence(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute PageRank as ``(member, degree, score)``, propagating scores from members to their groups and back."""
        uniform_score = 1 / max(self._members.count(), 1)
        scores = self._members.select("node", lit(uniform_score).alias("score"))
        for iteration in range(1, iterations + 1):
            propagated = _propagate_scores(
                _propagate_scores(scores, self._to_groups), self._to_members
            )
            scores = propagated.withColumn(
                "score", col("score") * damping + (1 - damping) * uniform_score
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
        return self._members.join(scores, "node").select("member", "degree", "score")


def _assign_node_slots(edges: DataFrame, side: str, edges_per_slot: int) -> DataFrame:
    """Compute each node's degree and reserve a range of slots for it. The node id is the last slot it uses."""
    last_slot_expr = f"least(degree DIV {edges_per_slot}, {_SLOTS_PER_NODE - 1})"
    degrees = edges.groupBy(side).agg(count("*").alias("degree"))
    node_expr = (
        f"monotonically_increasing_id() * {_SLOTS_PER_NODE} + {last_slot_expr} AS node"
    )
    return materialize(degrees.selectExpr("*", node_expr))


def _build_adjacency(
    edges: DataFrame, source: str, target: str, num_partitions: int
) -> DataFrame:
    slot_expr = f"{source}_node - pmod(xxhash64({target}_node), {source}_node % {_SLOTS_PER_NODE} + 1) AS slot"
    directed_edges = edges.selectExpr(
        slot_expr, f"{source}_degree AS degree", f"{target}_node AS target"
    )
    return cache_for_joins(directed_edges, "slot", num_partitions)


def _traverse_edges(
    nodes: DataFrame, adjacency: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Return one row per outgoing edge of ``nodes``, with the edge's target as ``node``."""
    slots = nodes.selectExpr(
        "*", f"explode(sequence(node - node % {_SLOTS_PER_NODE}, node)) AS slot"
    )
    return adjacency.join(slots.hint("shuffle_hash"), "slot").selectExpr(
        "target AS node", *extra_exprs
    )


def _propagate_scores(scores: DataFrame, adjacency: DataFrame) -> DataFrame:
    return (
        _traverse_edges(scores, adjacency, "score / degree AS share")
        .groupBy("node")
        .agg(F.sum("share").alias("score"))
    )
