"""Tests for join, ranking, encoding and sum operators, including their behavior under data skew."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name, spark_partition_id

from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows
from triptych.operators import joins
from triptych.operators.encoding import OrdinalEncoder
from triptych.operators.joins import lookup_join, prefilter_for_join
from triptych.operators.ranking import top_k_per_group, with_global_index
from triptych.operators.sums import sum_over_partitions
from triptych.session import create_small_dataframe


def create_skewed_df(spark, num_rows=60_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_lookup_join_does_not_match_null_keys(spark):
    left_df = create_small_dataframe(
        spark, [(1, "a"), (1, None), (None, "a"), (2, "b")], "x int, y string"
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "a", 10), (1, None, 11), (None, "a", 12)], "x int, y string, z int"
    )
    expected = [(1, "a", 10), (1, None, None), (None, "a", None), (2, "b", None)]
    assert_same_rows(lookup_join(left_df, lookup_df, ["x", "y"]), expected)
    assert collect_sorted_rows(
        lookup_join(left_df, lookup_df, ["x", "y"], "left_semi")
    ) == [(1, "a")]


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    skewed_df = create_skewed_df(spark)
    key_counts_df = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max(col("value") % col("count")))
        )

    assert "skew=true" in get_aggregation_plan(
        lookup_join(skewed_df, key_counts_df, "key")
    )
    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(key_counts_df, "key", "left")
    )


def test_lookup_join_salts_hot_key_without_adaptive_execution(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1_000)
    joined_df = lookup_join(
        create_skewed_df(spark),
        spark.range(30_000).selectExpr("id AS key", "id + 1 AS next"),
        "key",
    )
    expected = [
        (row_id, 1 if row_id % 3 == 0 else row_id + 1 if row_id < 30_000 else None)
        for row_id in range(60_000)
    ]
    assert collect_sorted_rows(joined_df.select("id", "next")) == expected
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 60_000 / 4
    )


def test_global_index_is_contiguous_and_spreads_hot_key_across_partitions(
    spark, like_a_cluster
):
    indexed_df = with_global_index(create_skewed_df(spark), ["key", "value"])
    sorted_table = indexed_df.toArrow().sort_by(
        [("key", "ascending"), ("value", "ascending")]
    )
    assert sorted_table["position"].to_pylist() == list(range(60_000))
    max_rows_per_file = (
        indexed_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_file < 60_000 / 4


def test_global_index_handles_empty_input(spark):
    assert with_global_index(spark.range(0), ["id"]).isEmpty()


def test_top_k_per_group_prunes_before_shuffle(spark):
    top_k_df = top_k_per_group(create_skewed_df(spark, 300), ["key"], [desc("id")], 2)
    assert collect_sorted_rows(top_k_df.filter("key = 0").select("place", "id")) == [
        (1, 297),
        (2, 294),
    ]
    plan = get_executed_plan(top_k_df)
    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")


def test_encoder_sorts_numerically_and_maps_unseen_values_to_one_code(
    spark, like_a_cluster
):
    encoder = OrdinalEncoder.fit(
        create_small_dataframe(spark, [(10,), (9,), (10,), (None,), (-1,)], "x int"),
        "x",
    )
    encoded_df = encoder.transform(
        create_small_dataframe(spark, [(-1,), (9,), (10,), (5,), (None,)], "x int")
    )
    assert_same_rows(encoded_df, [(-1, 0), (9, 1), (10, 2), (5, 3), (None, 3)])


def test_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    def count_true_and_false_positives(keys_df):
        filtered_df = prefilter_for_join(spark.range(-10_000, 10_000), keys_df, "id")
        return tuple(
            filtered_df.selectExpr(
                "count_if(id % 20 = 0)", "count_if(id % 20 != 0)"
            ).first()
        )

    keys_df = spark.range(-10_000, 10_000, 20)
    true_positives, false_positives = count_true_and_false_positives(keys_df)
    assert true_positives == 1_000 and false_positives < 1_900
    assert count_true_and_false_positives(spark.range(0)) == (0, 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert count_true_and_false_positives(keys_df) == (1_000, 19_000)


def test_sums_arrays_across_partitions(spark):
    def compute_partial_sum(batches):
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            100_000.0
        )

    for num_partitions in (1, 5):
        total = sum_over_partitions(
            spark.range(0, 4, 1, num_partitions), compute_partial_sum
        )
        np.testing.assert_array_equal(total, 6 * np.arange(100_000.0))
