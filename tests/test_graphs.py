"""Tests for connected components, hop counts and centrality against brute-force references."""

import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import assert_same_rows, run_sql
from triptych.operators.bipartite import BipartiteGraph
from triptych.operators.components import connected_components
from triptych.plans import films
from triptych.session import create_small_dataframe

HUB_EDGES = [("hub", f"g{i}") for i in range(30)] + [(f"m{i}", "g0") for i in range(30)]
CHAIN_EDGES = [("m0", "c0"), ("x1", "c0"), ("x1", "c1"), ("x2", "c1"), ("x2", "c1")]
MEMBERSHIPS = [*HUB_EDGES, *CHAIN_EDGES, ("alone", "solo"), ("g0", "hub")]


@pytest.fixture
def links(data_dir):
    statement = """
        SELECT nconst, tconst FROM credits
        WHERE nconst IS NOT NULL AND category IN ('director', 'actor', 'actress', 'self')"""
    return run_sql(data_dir, statement, films).fetchall()


def test_connected_components_of_long_chain_hub_and_isolated_pairs(
    spark, like_a_cluster
):
    nodes = random.Random(0).sample(range(10_000), 1_500)
    edges = [
        *zip(nodes[:900], nodes[1:901]),
        *((nodes[901], node) for node in nodes[902:1400]),
    ]
    edges += [*zip(nodes[1400::2], nodes[1401::2]), (-1, -1), *edges[:50]]
    nodes_by_component = defaultdict(set)
    edges_df = create_small_dataframe(spark, edges, "source bigint, target bigint")
    for node, component in connected_components(
        edges_df, edges_in_memory=100
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.find_components(edges)


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        create_small_dataframe(spark, [], "source string, target string")
    ).isEmpty()


def test_hops_and_centrality_with_salted_hubs(spark, like_a_cluster):
    memberships_df = create_small_dataframe(
        spark, MEMBERSHIPS, "member string, `group` string"
    )
    with BipartiteGraph(memberships_df, edges_per_slot=4) as graph:
        hops_df = graph.hops_from("x2")
        non_member_hops_df = graph.hops_from("c0")
        centrality_df = graph.influence(5)
    expected = (
        {"x2": 0, "x1": 1, "hub": 3} | {f"m{i}": 3 for i in range(30)} | {"m0": 2}
    )
    assert_same_rows(hops_df, expected.items())
    assert non_member_hops_df.isEmpty()
    assert_same_rows(centrality_df, brute_force.influence(MEMBERSHIPS, 5), 1e-12)


def test_collaboration_hops(spark, data_dir, links):
    path_lengths = brute_force.shortest_path_lengths(films.DEFAULT_DIRECTOR, links)
    expected = [
        (node, length // 2) for node, length in path_lengths.items() if length % 2 == 0
    ]
    assert_same_rows(films.collaboration_hops(spark, data_dir), expected)


def test_collaboration_components(spark, data_dir, links):
    components = [
        component & {person for person, _ in links}
        for component in brute_force.find_components(links)
    ]
    expected = [
        (person, min(component), len(component))
        for component in components
        for person in component
    ]
    assert_same_rows(films.collaboration_groups(spark, data_dir), expected)


def test_collaboration_centrality(spark, data_dir, links):
    assert_same_rows(
        films.collaboration_influence(spark, data_dir),
        brute_force.influence(links, 20),
        1e-12,
    )
