"""Tests for exact and approximate nearest neighbour search across tiles, and the retrieval reports that use it."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)
from triptych.functions.distances import SearchConfig
from triptych.operators import neighbors
from triptych.plans import vectors as queries
from triptych.plans.tables import read_table
from triptych.session import create_small_dataframe
from triptych.vectors import retrieval

SCHEMA = "vec_id bigint, label bigint, embedding array<float>"
POINTS = [(vec_id, label, vector) for vec_id, _, label, vector in awkward.vectors()]
COLLINEAR_POINTS = [
    (0, 0, [0, 0]),
    (1, 0, [1, 0]),
    (2, 1, [3, 0]),
    (3, 1, [7, 0]),
    (4, 2, [12, 0]),
]


def test_top_n_accuracy_on_known_predictions(spark):
    rows = [(1, [1, 0, 3]), (0, [3, 4, 0]), (2, [0, 2, 3]), (2, [3, 4, 2])]
    predictions_df = create_small_dataframe(
        spark, rows, "label int, predicted_labels array<int>"
    )
    accuracy_df = retrieval.top_n_accuracy(predictions_df, [1, 2, 3])
    assert collect_sorted_rows(accuracy_df) == [
        (1, 4, 1, 0.25),
        (2, 4, 2, 0.5),
        (3, 4, 4, 1.0),
    ]


def test_predictions_match_hand_computed_values(spark):
    vectors_df = create_small_dataframe(spark, COLLINEAR_POINTS, SCHEMA)
    labels = [
        row[2] for row in collect_sorted_rows(retrieval.predicted_labels(vectors_df))
    ]
    assert labels == [[0, 1, 2], [0, 1, 2], [0, 1, 2], [1, 2, 0], [1, 0]]
    assert_same_rows(
        retrieval.retrieval_accuracy(vectors_df), [(1, 5, 3, 0.6), (5, 5, 4, 0.8)]
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(10),
        SearchConfig(5, by_label=True),
        SearchConfig(3, by_label=True, metric="cosine"),
    ],
)
def test_tiled_search_matches_brute_force(spark, like_a_cluster, search):
    vectors_df = create_small_dataframe(spark, POINTS, SCHEMA)
    matches_df = neighbors.nearest_neighbors(
        vectors_df, vectors_df, search, block_rows=25
    )
    expected = brute_force.find_neighbors(
        POINTS, POINTS, search.k, search.by_label, search.metric
    )
    assert_same_rows(
        matches_df.select("query_id", "place", "neighbor_id", "neighbor_label", "dist"),
        expected,
    )


def test_search_plan_has_no_join_or_cartesian_product(spark):
    vectors_df = create_small_dataframe(spark, POINTS, SCHEMA)
    plan = get_executed_plan(
        neighbors.nearest_neighbors(
            vectors_df, vectors_df, SearchConfig(3), block_rows=50
        )
    )
    assert "Join" not in plan and "Cartesian" not in plan


def test_tiled_distance_matrix_and_pair_counts_match_brute_force(spark):
    vectors_df = create_small_dataframe(spark, POINTS, SCHEMA)
    pairs = [
        (i, j, brute_force.compute_distance(u, v), a == b)
        for i, a, u in POINTS
        for j, b, v in POINTS
    ]
    matrix = collect_sorted_rows(neighbors.distance_matrix(vectors_df, block_rows=25))
    assert_same_rows(matrix, [pair[:3] for pair in pairs])
    assert set(matrix) == {(j, i, dist) for i, j, dist in matrix}
    assert sum(dist == 0 for *_, dist in matrix) == sum(
        dist == 0 for _, _, dist, _ in pairs
    )

    def count_pairs(threshold):
        return [
            sum(
                i < j and dist <= threshold and same_label == is_positive
                for i, j, dist, same_label in pairs
            )
            for is_positive in (True, False)
        ]

    expected = [
        (threshold, *count_pairs(threshold), *count_pairs(np.inf))
        for threshold in (0, 1, 2, 3)
    ]
    assert_same_rows(
        neighbors.pair_counts(vectors_df, [3, 1, 2, 0], block_rows=25), expected
    )


def test_identity_groups(spark, data_dir):
    val_rows = run_sql(
        data_dir,
        "SELECT vec_id, label, embedding FROM image_embeddings WHERE split = 'val'",
    ).fetchall()
    labels = {vec_id: label for vec_id, label, _ in val_rows}
    expected = []
    for component in brute_force.find_components(
        [(row[0], row[2]) for row in brute_force.find_neighbors(val_rows, val_rows, 1)]
    ):
        purity = max(Counter(labels[member] for member in component).values()) / len(
            component
        )
        expected += [
            (member, min(component), len(component), purity) for member in component
        ]
    assert_same_rows(queries.identity_groups(spark, data_dir), expected)
