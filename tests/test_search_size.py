"""Tests for the disk usage and per-task memory footprint of vector searches."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_stage_metrics
from triptych.functions.vectors import to_lists
from triptych.vectors import retrieval

ROWS, WIDTH = 8_000, 256
VECTOR_BYTES = 4 * ROWS * WIDTH


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    points = np.random.default_rng(0).normal(size=(ROWS, WIDTH)).astype(np.float32)
    table = pa.table(
        {
            "vec_id": np.arange(ROWS),
            "label": np.arange(ROWS) // 4,
            "embedding": to_lists(points),
        }
    )
    path = str(tmp_path_factory.mktemp("vectors") / "rows")
    spark.createDataFrame(table).write.parquet(path)
    return spark.read.parquet(path)


def test_approximate_accuracy_shuffles_no_extra_vector_copies(spark, vectors):
    metrics = collect_stage_metrics(
        spark, lambda: retrieval.approximate_accuracy(vectors).collect()
    )
    assert VECTOR_BYTES < metrics.shuffled < 3 * VECTOR_BYTES


def test_stored_distances_are_pruned_before_shuffle(spark, vectors, tmp_path):
    subset_df = vectors.filter("vec_id < 600")
    distances_dir = str(tmp_path)
    actual = []
    retrieval.store_distances(subset_df, distances_dir)
    metrics = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            retrieval.stored_distance_accuracy(spark, distances_dir).collect()
        ),
    )
    assert [row.hits for row in actual] == [
        row.hits for row in retrieval.retrieval_accuracy(subset_df).collect()
    ]
    assert metrics.shuffled < actual[0].num_distances == 600**2
