"""Collaboration graph of directors and performers linked by shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from triptych.films.dumps import CAREER_CATEGORIES
from triptych.films.people import filter_credits
from triptych.operators.bipartite import BipartiteGraph
from triptych.operators.components import connected_components
from triptych.operators.joins import lookup_join


def compute_collaboration_hops(credits: DataFrame, source_id: str) -> DataFrame:
    """Compute the shortest path length, in shared titles, from ``source_id`` to each reachable person."""
    with _build_graph(credits) as graph:
        return graph.hops_from(source_id).withColumnRenamed("member", "nconst")


def compute_collaboration_centrality(
    credits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's title count and centrality score. Scores sum to 1."""
    with _build_graph(credits) as graph:
        return graph.influence(iterations, damping).selectExpr(
            "member AS nconst", "degree AS num_titles", "score"
        )


def find_collaboration_components(credits: DataFrame) -> DataFrame:
    """Return each person's connected component, labeled by its smallest person ID, and its number of people."""
    # Prefix node IDs to prevent collisions between person and title IDs.
    edges = filter_credits(credits, CAREER_CATEGORIES).selectExpr(
        "'p' || nconst AS source", "'t' || tconst AS target"
    )
    nodes = connected_components(edges.distinct())
    people = nodes.filter("startswith(node, 'p')").selectExpr(
        "substr(node, 2) AS nconst", "component"
    )
    components = people.groupBy("component").agg(
        F.min("nconst").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(people, components, "component").drop("component")


def _build_graph(credits: DataFrame) -> BipartiteGraph:
    return BipartiteGraph(
        filter_credits(credits, CAREER_CATEGORIES).selectExpr(
            "nconst AS member", "tconst AS `group`"
        )
    )
