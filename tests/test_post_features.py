"""Tests for post loading, validation, features and the persisted cadence table."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import to_date

from tests import awkward
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)
from triptych.plans import posts as queries
from triptych.plans.tables import SCHEMAS, read_table
from triptych.posts.cadence import HAS_CHANNEL_AND_DATE, CadenceTable, with_cadence
from triptych.posts.features import NUMERIC_FEATURES, compute_feature_table
from triptych.posts.loading import TARGET, combine_splits, load_posts, normalize_posts
from triptych.posts.validation import validate_posts
from triptych.session import create_small_dataframe
from triptych.sources.versions import read_published

# Synthetic test posts.
TRAIN_ROWS = [
    (1, 1, datetime(2024, 1, 1, 9), None, 0),
    (3, 1, datetime(2024, 1, 3, 10), "see http://x", 899),
    (3, 1, datetime(2024, 1, 3, 10), "see http://x", 899),
    (4, 2, datetime(2024, 1, 2, 8), "HTTP я", None),
]
TEST_ROWS = [
    (2, 1, datetime(2024, 1, 1, 18), ""),
    (5, 3, datetime(2024, 3, 10, 2, 30), "hi"),
    (6, 1, None, "👩‍🚀"),
]


@pytest.fixture
def posts(spark):
    train_df = create_small_dataframe(spark, TRAIN_ROWS, SCHEMAS["posts_train"])
    test_df = create_small_dataframe(spark, TEST_ROWS, SCHEMAS["posts_test"])
    return combine_splits(train_df, test_df)


@pytest.fixture
def channels(spark):
    return create_small_dataframe(
        spark, [(1, "a", False, 30, 10), (2, "b", True, 5, 0)], SCHEMAS["channels"]
    )


def test_features_match_hand_computed_values(posts, channels):
    assert_same_rows(
        compute_feature_table(posts, channels).select("id", TARGET, *NUMERIC_FEATURES),
        [
            (1, math.log(101), 0, 1.0, 1, 0, 30, 10, 3.0, 0, 0),
            (2, None, 0, 2.0, 2, 0, 30, 10, 3.0, 0, 0),
            (3, math.log(1000), 2, 1.0, 1, 0, 30, 10, 3.0, 1, 12),
            (4, 0.0, 0, 1.0, 1, 1, 5, 0, 0.0, 0, 6),
            (5, None, 0, 1.0, 1, 0, 0, 0, 0.0, 0, 2),
            (6, None, 0, 0.0, 0, 0, 30, 10, 3.0, 0, 3),
        ],
    )


def test_orc_round_trip_preserves_timestamps_across_time_zones(
    spark, tmp_path, configure
):
    for name, rows in (("posts_train", TRAIN_ROWS), ("posts_test", TEST_ROWS)):
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.orc(
            str(tmp_path / name)
        )
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    loaded_df = load_posts(
        spark, str(tmp_path / "posts_train"), str(tmp_path / "posts_test")
    )
    assert loaded_df.count() == 7
    assert collect_sorted_rows(
        loaded_df.filter("id = 5").select("datetime", "date")
    ) == [(TEST_ROWS[1][2], date(2024, 3, 10))]


def test_text_features_are_computed_in_jvm_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(queries.post_text_features(spark, awkward_dir))
    assert "Python" not in plan
    assert "text#" not in plan[: plan.index("Union")]


def test_channel_columns_are_joined_via_daily_aggregates(
    posts, channels, like_a_cluster
):
    plan = get_executed_plan(compute_feature_table(posts, channels))
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and "_day" in joins[0]


def test_quarantined_rows_include_reasons_and_text(spark, posts, channels, tmp_path):
    validate_posts(posts, channels, str(tmp_path))
    assert collect_sorted_rows(
        read_published(spark, str(tmp_path)).select("id", "copies", "reasons", "text")
    ) == [
        (3, 2, ["repeated"], "see http://x"),
        (4, 1, ["zero_users", "bad_views"], "HTTP я"),
        (5, 1, ["unknown_channel"], "hi"),
        (6, 1, ["no_date"], "👩‍🚀"),
    ]


def test_cadence_handles_skewed_channel_with_tied_timestamps(spark, like_a_cluster):
    skewed_df = spark.range(9_000).selectExpr(
        "'train' AS split",
        "id",
        "IF(id % 3 = 0, -1, id) AS channel_id",
        "TIMESTAMP_NTZ '2024-01-01' AS datetime",
    )
    cadence_df = with_cadence(skewed_df.withColumn("date", to_date("datetime")))
    expected = [
        (post_id, post_id // 3 + 1 if post_id % 3 == 0 else 1)
        for post_id in range(9_000)
    ]
    assert (
        collect_sorted_rows(cadence_df.select("id", "post_row_number_over_day"))
        == expected
    )


def test_out_of_order_merges_match_full_recompute(
    spark, awkward_dir, tmp_path, like_a_cluster
):
    raw_dfs = (
        read_table(spark, awkward_dir, name) for name in ("posts_train", "posts_test")
    )
    posts = combine_splits(*raw_dfs).select(
        "split", "id", "channel_id", "datetime", "date"
    )
    table = CadenceTable(spark, str(tmp_path), compact_after=2)
    for batch_filter in (
        "id >= 100 AND date > '2023-10-21'",
        "id < 120",
        "date >= '2023-11-01'",
        "true",
    ):
        table.merge(posts.filter(batch_filter))
    expected_df = with_cadence(posts.distinct())
    assert_same_rows(table.read().select(expected_df.columns), expected_df)
    assert table.merge(posts.filter(HAS_CHANNEL_AND_DATE)).isEmpty()


def test_in_order_post_does_not_rewrite_existing_rows(spark, posts, tmp_path):
    table = CadenceTable(spark, str(tmp_path))
    table.merge(posts.filter("id != 3"))
    changed_df = table.merge(posts.filter("id = 3"))
    assert collect_sorted_rows(
        changed_df.select("id", "post_number", "days_since_first_post")
    ) == [(3, 3, 2)]


def test_merge_prunes_month_partitions_before_oldest_new_post(spark, posts, tmp_path):
    table = CadenceTable(spark, str(tmp_path))
    for batch_filter in ("id < 5", "id = 5"):
        table.merge(posts.filter(batch_filter))
    # Corrupt the January partition so that any attempt to read it fails.
    for path in tmp_path.glob("posts/*/month=2024-01-01/*.parquet"):
        path.write_bytes(b"damaged")
    new_df = normalize_posts(
        create_small_dataframe(
            spark, [(7, 1, datetime(2024, 3, 1), "")], SCHEMAS["posts_test"]
        ),
        "test",
    )
    assert collect_sorted_rows(
        table.merge(new_df).select("id", "post_number", "days_since_first_post")
    ) == [(7, 4, 60)]


def test_preview_returns_five_source_rows(spark, awkward_dir):
    preview_rows = collect_sorted_rows(queries.preview_posts(spark, awkward_dir))
    assert len(preview_rows) == 5
    assert set(preview_rows) <= set(awkward.make_posts()[0])


def test_approx_view_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT channel_id, list(views ORDER BY views) FROM posts
        WHERE channel_id IS NOT NULL AND views IS NOT NULL GROUP BY channel_id"""
    views_by_channel = dict(run_sql(data_dir, sql, queries).fetchall())
    estimates = queries.approx_channel_view_quantiles(spark, data_dir).collect()
    assert {row.channel_id: row.num_posts for row in estimates} == {
        key: len(values) for key, values in views_by_channel.items()
    }
    for channel_id, num_posts, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.001) * num_posts)
            max_rank = math.ceil((probability + 0.001) * num_posts)
            assert (
                estimate
                in views_by_channel[channel_id][max(min_rank - 1, 0) : max_rank]
            )
