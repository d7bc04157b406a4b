"""Tests for chunked tile comparison, which reuses one matrix product for both search directions."""

from itertools import combinations_with_replacement

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import collect_stage_metrics
from tests.test_distances import blocks
from triptych.functions import distances
from triptych.functions.distances import METRICS, VectorBlock, SearchConfig
from triptych.operators import neighbors
from triptych.session import create_small_dataframe

SCHEMA = "vec_id bigint, label bigint, embedding array<float>"
HIGH_DIM_POINTS = np.random.default_rng(0).normal(size=(200, 512)).astype(np.float32)


def create_vectors_df(spark, points):
    return create_small_dataframe(
        spark,
        [(vec_id, vec_id // 4, point.tolist()) for vec_id, point in enumerate(points)],
        SCHEMA,
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    blocks(),
    st.integers(1, 6),
    st.booleans(),
    st.sampled_from(METRICS),
    st.integers(1, 3),
)
def test_top_k_across_chunks_matches_brute_force(
    block, k, by_label, metric, num_chunks
):
    chunks = [block[start::num_chunks] for start in range(min(num_chunks, len(block)))]
    batches = neighbors._top_k_in_tile(
        SearchConfig(k, by_label, metric),
        True,
        combinations_with_replacement(chunks, 2),
    )
    actual = [
        (row["query_id"], row["neighbor_id"], row["dist"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    points = list(zip(block.ids, block.labels, block.vectors))
    expected = brute_force.find_neighbors(points, points, k, by_label, metric)
    assert sorted(actual) == sorted(
        (query_id, neighbor_id, dist) for query_id, _, neighbor_id, _, dist in expected
    )


def test_gallery_is_shuffled_once_regardless_of_tile_count(spark):
    queries_df, gallery_df = (
        create_vectors_df(spark, HIGH_DIM_POINTS).filter(f"vec_id % 2 = {parity}")
        for parity in (0, 1)
    )
    metrics = collect_stage_metrics(
        spark,
        lambda: neighbors.nearest_neighbors(
            queries_df, gallery_df, SearchConfig(1), 25
        ).count(),
    )
    assert 0.9 * HIGH_DIM_POINTS.nbytes < metrics.shuffled < 2 * HIGH_DIM_POINTS.nbytes


def test_distance_matrix_shuffles_each_vector_once(spark):
    metrics = collect_stage_metrics(
        spark,
        lambda: neighbors.distance_matrix(
            create_vectors_df(spark, HIGH_DIM_POINTS), block_rows=40
        ).count(),
    )
    assert 0.9 * HIGH_DIM_POINTS.nbytes < metrics.shuffled < 2 * HIGH_DIM_POINTS.nbytes


def test_incremental_search_shuffles_stored_vectors_once(spark):
    stored_df, new_df = (
        create_vectors_df(spark, HIGH_DIM_POINTS).filter(condition)
        for condition in ("vec_id < 150", "vec_id >= 150")
    )
    metrics = collect_stage_metrics(
        spark,
        lambda: neighbors.incremental_nearest_neighbors(
            stored_df, new_df, SearchConfig(1), 25
        ).count(),
    )
    assert 0.9 * HIGH_DIM_POINTS.nbytes < metrics.shuffled < 2 * HIGH_DIM_POINTS.nbytes


def test_matrix_product_is_reused_for_both_directions(monkeypatch):
    original_product_operands = distances._product_operands
    calls = []
    monkeypatch.setattr(
        distances,
        "_product_operands",
        lambda *args: calls.append(args) or original_product_operands(*args),
    )
    block = VectorBlock(
        np.arange(len(HIGH_DIM_POINTS)),
        np.zeros(len(HIGH_DIM_POINTS), np.int64),
        HIGH_DIM_POINTS,
    )
    batches = neighbors._top_k_in_tile(
        SearchConfig(10), True, iter([(block[:100], block[100:])])
    )
    assert (len(calls), [batch.num_rows for batch in batches]) == (1, [1_000, 1_000])
