"""Tests for embedding near-duplicate detection against a brute-force reference."""

import numpy as np

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from triptych.llm import queries
from triptych.llm.embedding_dedup import IndexConfig, group_by_embedding
from triptych.llm.quantizer import ProductQuantizer
from triptych.session import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<float>"


def rotate_to_cosines(unit_vectors, cosines, rng):
    """Return unit vectors with exactly the given cosine similarities to ``unit_vectors``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return unit_vectors * cosines[:, None] + orthogonal * np.sqrt(
        1 - cosines[:, None] ** 2
    )


def random_unit_vectors(count, rng):
    points = rng.normal(size=(count, 64))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.embedding_groups(
        run_sql(sample_dir, "SELECT vec_id, embedding FROM embeddings").fetchall()
    )
    assert_same_rows(queries.embedding_near_duplicates(spark, sample_dir), expected)


def test_recall_at_threshold_with_many_inverted_lists(spark):
    rng = np.random.default_rng(0)
    unit_vectors = random_unit_vectors(2_000, rng)
    cosines = np.repeat([0.9501, 0.9499], 1_000)
    vectors_df = create_small_dataframe(
        spark,
        enumerate(
            np.vstack(
                [unit_vectors, 3 * rotate_to_cosines(unit_vectors, cosines, rng)]
            ).tolist()
        ),
        SCHEMA,
    )
    neighbor_counts = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                group_by_embedding(vectors_df, config=IndexConfig(list_rows=8))
            )
        ]
    )
    assert neighbor_counts.reshape(2, 2, -1)[:, 0].mean() >= 0.97
    assert not neighbor_counts.reshape(2, 2, -1)[:, 1].any()


def test_dense_cluster_neighbor_counts_are_exact_across_blocks(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    dense_cluster = rotate_to_cosines(
        random_unit_vectors(1, rng).repeat(300, axis=0), rng.uniform(0.96, 1, 300), rng
    )
    points = rng.permutation(
        np.vstack(
            [
                dense_cluster,
                dense_cluster[:3].repeat(20, axis=0),
                random_unit_vectors(600, rng),
            ]
        )
    )
    rows = list(enumerate(points.tolist()))
    groups_df = group_by_embedding(
        create_small_dataframe(spark, rows, SCHEMA),
        config=IndexConfig(list_rows=64, block_rows=150),
    )
    assert_same_rows(groups_df, brute_force.embedding_groups(rows))


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0],
        [1, None, 1],
        [1, float("nan"), 1],
        [float("inf"), 1, 1],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1, 1, 0]),
        (21, [1, 1]),
        (22, [3e38, 3e38, 0]),
        (23, [0, 1e-40, 1e-40]),
    ]
    rows += [(None, [1, 1, 0]), (23, [0, 1e-40, 1e-40]), (None, [-1, -1, 0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 21, None]]
    expected += [
        (20, 2, 20, True),
        (22, 2, 20, False),
        (None, 2, 20, False),
        *[(23, 1, 23, True)] * 2,
    ]
    assert_same_rows(
        group_by_embedding(
            with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
        ),
        expected,
    )


def test_empty_and_single_row_input(spark):
    assert group_by_embedding(create_small_dataframe(spark, [], SCHEMA)).isEmpty()
    assert collect_sorted_rows(
        group_by_embedding(create_small_dataframe(spark, [(3, [1.0])], SCHEMA))
    ) == [(3, 0, 3, True)]


def test_lookup_table_distances_match_decoded_vector_distances():
    points = random_unit_vectors(500, np.random.default_rng(2))
    quantizer = ProductQuantizer.fit(points, subspaces=8, codewords=16)
    codes = quantizer.encode(points[:20])
    expected = np.square(quantizer.decode(codes)[:, None] - points).sum(axis=2)
    np.testing.assert_allclose(quantizer.squared_distances(codes, points), expected)
