"""Tests that vector blocks are stored losslessly at roughly the size of their source table."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import collect_stage_metrics
from triptych.functions.vectors import to_lists
from triptych.operators import blocks, neighbors
from triptych.sources import files, scratch
from triptych.vectors import retrieval

POINTS = np.random.default_rng(0).normal(size=(5_000, 512))
QUANTIZED = (np.rint(POINTS * 10) / 10).astype(np.float32)


def write_vector_table(spark, output_dir, points):
    """Write the points to Parquet and return the DataFrame and the file size in bytes."""
    ids = np.arange(len(points))
    path = output_dir / "vectors.parquet"
    pq.write_table(
        pa.table({"vec_id": ids, "label": ids // 4, "embedding": to_lists(points)}),
        path,
    )
    return spark.read.parquet(str(path)), path.stat().st_size


@pytest.mark.parametrize(
    "points",
    [POINTS, POINTS.astype(np.float32), QUANTIZED],
    ids=["double", "float", "quantized"],
)
def test_stored_blocks_are_lossless_and_close_to_source_size(
    spark, tmp_path, configure, points
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    vectors_df, source_bytes = write_vector_table(spark, tmp_path, points)
    block_store = blocks.store_by_id(vectors_df, 1)
    chunks = list(block_store.runs(0))
    assert sorted(np.concatenate([chunk.ids for chunk in chunks])) == list(
        range(len(points))
    )
    for chunk in chunks:
        assert len(chunk) <= blocks.ROWS_PER_CHUNK
        np.testing.assert_array_equal(chunk.labels, chunk.ids // 4)
        np.testing.assert_array_equal(chunk.vectors, points[chunk.ids], strict=True)
    assert files.total_size(spark, block_store.folder_uri) < 1.1 * source_bytes


def test_approximate_accuracy_shuffles_quantized_vectors_at_stored_size(
    spark, tmp_path
):
    vectors_df, source_bytes = write_vector_table(spark, tmp_path, QUANTIZED)
    assert (
        source_bytes
        < collect_stage_metrics(
            spark, lambda: retrieval.approximate_accuracy(vectors_df).collect()
        ).shuffled
        < 2.6 * source_bytes
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, configure
):
    configure({scratch._SHUFFLE_CLEANUP_SETTING: "false"})
    first_context = scratch._shuffle_cleanup_enabled(spark)
    first_context.__enter__()
    with scratch._shuffle_cleanup_enabled(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "false"
