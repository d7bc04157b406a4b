"""Tests that exact search can prune with distance bounds from earlier tiles without changing its results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.test_distances import blocks as awkward_blocks
from triptych.functions import distances
from triptych.functions.distances import METRICS, VectorBlock, SearchConfig
from triptych.operators import neighbors

COLUMNS = "query_id", "place", "neighbor_id", "neighbor_label", "dist"
RANDOM_POINTS = np.random.default_rng(0).normal(size=(200, 3)).astype(np.float32)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(awkward_blocks(), st.integers(1, 6), st.booleans(), st.sampled_from(METRICS))
def test_tightest_bounds_preserve_all_matches(block, k, by_label, metric):
    points = list(zip(block.ids, block.labels, block.vectors))
    expected = brute_force.find_neighbors(points, points, k, by_label, metric)
    kth_distances = {
        query_id: dist for query_id, rank, _, _, dist in expected if rank == k
    }
    block = replace(
        block,
        bounds=np.array([kth_distances.get(vec_id, np.inf) for vec_id in block.ids]),
    )
    chunks = [block[start::2] for start in range(min(2, len(block)))]
    pairs = ((left, right) for i, left in enumerate(chunks) for right in chunks[i:])
    batches = neighbors._top_k_in_tile(SearchConfig(k, by_label, metric), True, pairs)
    actual = [
        (row["query_id"], row["neighbor_id"], row["dist"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(
        (query_id, neighbor_id, dist) for query_id, _, neighbor_id, _, dist in expected
    )


def test_matrix_product_is_scanned_once_when_few_pairs_are_within_bounds(monkeypatch):
    monkeypatch.setattr(
        distances,
        "shortlist_within",
        lambda *_: pytest.fail("the product was scanned again"),
    )
    block = VectorBlock(np.arange(200), np.zeros(200, np.int64), RANDOM_POINTS)
    left = block[:99]
    right = block[99:]
    buffer = np.empty(99 * 101, np.float32)
    forward, reverse = distances.find_nearest_within_bounds(
        left, right, SearchConfig(2), buffer, np.full(99, 0.5), np.full(101, 0.3)
    )
    pairwise_distances = np.linalg.norm(left.vectors[:, None] - right.vectors, axis=2)
    assert sorted(zip(*forward[:2])) == sorted(
        zip(*np.nonzero(pairwise_distances <= 0.5))
    )
    assert sorted(zip(*reverse[:2])) == sorted(
        zip(*np.nonzero(pairwise_distances.T <= 0.3))
    )
