"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed batches."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, brute_force
from tests.support import assert_same_rows, get_executed_plan, run_sql
from triptych.films.catalog import ParquetDumps
from triptych.films.dumps import DUMPS, title_genres
from triptych.operators.ridge import LinearModel
from triptych.plans import films, posts
from triptych.plans.tables import read_table
from triptych.posts.features import NUMERIC_FEATURES
from triptych.posts.model import ViewModel
from triptych.sources.versions import VersionedFolder
from triptych.streaming.fixed import materialize_static_side
from triptych.streaming.pace import TriggerConfig
from triptych.streaming.posts import ChannelDailyPosts, PostCadence, ViewScoring
from triptych.streaming.ratings import GenreRatings

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def backfill(write_batch, batch_index, inbox):
    """Write an input batch and backdate its files by 30 days so they predate the existing files."""
    existing_files = set(inbox.iterdir())
    write_batch(batch_index)
    for path in set(inbox.iterdir()) - existing_files:
        os.utime(path, (time.time() - 30 * 86_400,) * 2)


@pytest.fixture
def run_with_a_crash(monkeypatch, inbox):
    """Return a three-batch runner: the second batch crashes after its first write and is replayed; the third is backdated."""

    def run(write_batch, start_query):
        write_batch(0)
        start_query().awaitTermination()
        write_batch(1)
        original_write = VersionedFolder.write

        def write_then_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedFolder, "write", write_then_crash)
            start_query().awaitTermination()
        backfill(write_batch, 2, inbox)
        start_query().awaitTermination()

    return run


def make_shuffled_batch_writer(path, inbox):
    table = pq.read_table(path)
    shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
    return lambda batch_index: pq.write_table(
        table.take(shuffled_indices[batch_index::3]), inbox / f"{batch_index}.parquet"
    )


def test_genre_ratings(spark, awkward_dir, tmp_path, inbox, run_with_a_crash):
    ratings = awkward.make_film_dumps()["title_ratings"]
    columns = DUMPS["title_ratings"].columns
    genres_df = title_genres(ParquetDumps(awkward_dir).read(spark, "title_basics"))
    job = GenreRatings(spark, str(tmp_path / "output"))
    run_with_a_crash(
        lambda batch_index: (inbox / f"{batch_index}.tsv").write_text(
            awkward.to_tsv(columns, ratings[batch_index::3])
        ),
        lambda: job.start(str(inbox), genres_df, pace=ONE_FILE_PER_TRIGGER),
    )
    sql = """
        SELECT genre, count(*), max(numvotes), sum(averagerating::DOUBLE * numvotes) / nullif(sum(numvotes), 0)
        FROM genre_items JOIN ratings USING (tconst) WHERE genre IS NOT NULL GROUP BY genre"""
    assert_same_rows(job.read(), run_sql(awkward_dir, sql, films).fetchall())


def test_channel_daily_posts(spark, awkward_dir, tmp_path, inbox, run_with_a_crash):
    job = ChannelDailyPosts(spark, str(tmp_path / "output"))
    write_batch = make_shuffled_batch_writer(
        f"{awkward_dir}/posts_train.parquet", inbox
    )
    run_with_a_crash(write_batch, lambda: job.start(str(inbox), ONE_FILE_PER_TRIGGER))
    sql = """
        SELECT channel_id, post_day, count(*), sum(post_w_link), sum(views)
        FROM dated_posts WHERE split = 'train' GROUP BY ALL"""
    assert_same_rows(job.read(), run_sql(awkward_dir, sql, posts).fetchall())


def test_post_cadence(spark, awkward_dir, tmp_path, inbox, run_with_a_crash):
    job = PostCadence(spark, str(tmp_path / "output"))
    write_batch = make_shuffled_batch_writer(
        f"{awkward_dir}/posts_train.parquet", inbox
    )
    run_with_a_crash(write_batch, lambda: job.start(str(inbox), ONE_FILE_PER_TRIGGER))
    sql = "SELECT * EXCLUDE (split, first_post_day) FROM train_cadence"
    assert_same_rows(job.read(), run_sql(awkward_dir, sql, posts).fetchall())


def test_view_scoring(spark, awkward_dir, tmp_path, inbox, run_with_a_crash):
    weights = tuple(float(i) for i in range(1, 10))
    ViewModel(LinearModel(NUMERIC_FEATURES, weights, -2.0)).save(
        spark, str(tmp_path / "model")
    )
    train_df, channels_df = (
        read_table(spark, awkward_dir, name) for name in ("posts_train", "channels")
    )
    job = ViewScoring(spark, str(tmp_path / "output"))
    write_batch = make_shuffled_batch_writer(f"{awkward_dir}/posts_test.parquet", inbox)
    run_with_a_crash(
        write_batch,
        lambda: job.start(
            str(inbox),
            str(tmp_path / "model"),
            train_df,
            channels_df,
            ONE_FILE_PER_TRIGGER,
        ),
    )
    test_pdf = run_sql(
        awkward_dir, "SELECT * FROM features WHERE split = 'test'", posts
    ).df()
    assert_same_rows(
        job.read(),
        zip(
            test_pdf.id, test_pdf[list(NUMERIC_FEATURES)].to_numpy(float) @ weights - 2
        ),
    )


def test_static_join_side_is_not_reshuffled(spark, like_a_cluster):
    static_df = materialize_static_side(
        spark.range(100).selectExpr("string(id) AS key", "id"), "key"
    )
    joined_df = (
        spark.range(5).selectExpr("string(id * 30) AS key").join(static_df, "key")
    )
    assert_same_rows(joined_df.select("id"), [(0,), (30,), (60,), (90,)])
    assert get_executed_plan(joined_df).count("Exchange") == 1


def expected_image_embeddings():
    pixels_by_name = awkward.make_image_pixels()
    return [
        (sample_id, split, label, brute_force.grid_means(pixels_by_name[name]))
        for sample_id, split, name, label in awkward.image_manifest()
        if name in pixels_by_name and label is not None
    ]
