"""Tests for exact deduplication: parity with SQL, range partition boundaries and edge cases."""

import pytest

from tests.llm.corpus import create_documents_df
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from triptych.llm import queries
from triptych.llm.exact_dedup import exact_duplicates
from triptych.plans.expected import expected_sql


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = queries.exact_duplicate_groups
    assert_matches_sql(query(spark, folder), folder, expected_sql(query))


def test_skewed_group_is_split_across_ranges_and_merged(spark, like_a_cluster):
    docs = spark.range(-600, 2_400).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', string(id DIV 2)) AS text"
    )
    groups_df = exact_duplicates(docs, ranges=12)
    assert collect_sorted_rows(groups_df) == collect_sorted_rows(
        exact_duplicates(docs, ranges=1)
    )
    duplicate_counts_df = (
        groups_df.filter("doc_id % 3 = 0")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert collect_sorted_rows(duplicate_counts_df) == [
        (-600, 1_000, False, 999),
        (-600, 1_000, True, 1),
    ]
    range_sizes_df = (
        spark.read.parquet(*groups_df.inputFiles()).groupBy("range").count()
    )
    assert max(size for _, size in range_sizes_df.collect()) < 600


def test_keeps_one_row_per_group_and_orders_null_ids_last(spark):
    rows = [(None, "a"), (5, "a"), (5, "a"), (5, "b"), (None, "c"), (None, "c")]
    expected = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (5, 5, 1, True)]
    expected += [(None, None, 2, True), (None, None, 2, False)]
    assert_same_rows(
        exact_duplicates(create_documents_df(spark, rows)).drop("text_sha256"), expected
    )


def test_empty_input(spark):
    assert exact_duplicates(create_documents_df(spark, [])).isEmpty()
