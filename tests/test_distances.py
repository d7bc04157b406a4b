"""Tests for task-local neighbor search against brute force, on vectors where a naive matrix product is inaccurate."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from triptych.functions.distances import (
    METRICS,
    VectorBlock,
    SearchConfig,
    iter_distance_matrices,
    count_pairs_within_thresholds,
    find_nearest,
    compute_own_label_ranks,
)

POINT_TRANSFORMS = {
    "plain": lambda rng, points: points,
    "grid": lambda rng, points: np.rint(points),
    "copies": lambda rng, points: points[
        rng.integers(0, min(3, len(points)), len(points))
    ],
    "zeros": lambda rng, points: points * (rng.random((len(points), 1)) < 0.5),
    "far from the origin": lambda rng, points: points + 1e4,
    "tight clusters": lambda rng, points: points * 1e-5
    + rng.integers(0, 2, (len(points), 1)),
    "wild magnitudes": lambda rng, points: points
    * 10.0 ** rng.integers(-30, 30, (len(points), 1)),
}


@st.composite
def blocks(draw):
    rng = np.random.default_rng(draw(st.integers(0, 10_000)))
    num_vectors = draw(st.sampled_from([1, 2, 7, 40, 150]))
    dim = draw(st.sampled_from([1, 3, 64]))
    points = POINT_TRANSFORMS[draw(st.sampled_from(sorted(POINT_TRANSFORMS)))](
        rng, rng.normal(size=(num_vectors, dim))
    )
    labels = rng.integers(0, draw(st.sampled_from([1, 3, 100])), num_vectors)
    return VectorBlock(rng.permutation(num_vectors), labels, points.astype(np.float32))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    blocks(), st.integers(1, 6), st.booleans(), st.sampled_from(METRICS), st.booleans()
)
def test_nearest_neighbors_match_brute_force(
    block, k, by_label, metric, use_full_corpus
):
    corpus = block if use_full_corpus else block[::2]
    query_indices, neighbor_indices, distances = find_nearest(
        block, corpus, SearchConfig(k, by_label, metric)
    )
    queries, candidates = (
        list(zip(side.ids, side.labels, side.vectors)) for side in (block, corpus)
    )
    expected = brute_force.find_neighbors(queries, candidates, k, by_label, metric)
    assert list(
        zip(block.ids[query_indices], corpus.ids[neighbor_indices], distances)
    ) == [(q, n, d) for q, _, n, _, d in expected]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(blocks())
def test_pairwise_distances_and_threshold_counts_match_brute_force(block):
    expected = np.array(
        [
            [brute_force.compute_distance(a, b) for b in block.vectors]
            for a in block.vectors
        ]
    )
    ((_, distances),) = iter_distance_matrices(block, block)
    np.testing.assert_allclose(distances, expected, rtol=1e-9, atol=0)
    thresholds = np.array([0, 1, 2, 3, 11, np.inf])
    pair_mask = block.ids[:, None] < block.ids
    expected_counts = [
        (expected[pair_mask] <= threshold).sum() for threshold in thresholds
    ]
    assert (
        count_pairs_within_thresholds(
            block, block, distances, pair_mask, thresholds
        ).tolist()
        == expected_counts
    )
    ((_, floored_distances),) = iter_distance_matrices(block, block, floor=1)
    assert (
        count_pairs_within_thresholds(
            block, block, floored_distances, pair_mask, thresholds[1:]
        ).tolist()
        == expected_counts[1:]
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(blocks(), st.integers(1, 6))
def test_own_label_ranks_match_brute_force(block, k):
    rows = list(zip(block.ids, block.labels, block.vectors))
    neighbor_labels = {vec_id: [] for vec_id in block.ids}
    for query_id, _, _, label, _ in brute_force.find_neighbors(
        rows, rows, k, True, "euclidean"
    ):
        neighbor_labels[query_id].append(label)
    expected = [
        neighbor_labels[vec_id].index(label) if label in neighbor_labels[vec_id] else k
        for vec_id, label, _ in rows
    ]
    assert compute_own_label_ranks(block, k).tolist() == expected


def test_rejects_invalid_search_config():
    with pytest.raises(ValueError):
        SearchConfig(0)
    with pytest.raises(ValueError):
        SearchConfig(1, metric="manhattan")
