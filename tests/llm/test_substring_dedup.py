"""Tests for substring deduplication across shards, against SQL and brute-force references."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)
from triptych.llm import queries
from triptych.llm.substring_dedup import remove_repeats
from triptych.plans.expected import expected_sql


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = queries.repeated_passages
    assert_matches_sql(query(spark, folder), folder, expected_sql(query))


@pytest.mark.parametrize("window", [1, 7, 20])
def test_finds_duplicate_passages_at_every_offset_across_shards(
    spark, like_a_cluster, window
):
    texts = []
    for first_offset, second_offset in (
        (first_offset, second_offset)
        for first_offset in range(11)
        for second_offset in range(0, 11, 3)
    ):
        for length in (window - 1, window, 3 * window):
            passage = generate_text(len(texts), length)
            texts += [
                f"{generate_text(-len(texts) - offset, offset)} {passage} {offset}"
                for offset in (first_offset, second_offset)
            ]
    docs = list(enumerate(random.Random(0).sample(texts, len(texts))))
    deduplicated_rows = remove_repeats(
        create_documents_df(spark, docs), window, shard_bytes=3_000
    ).collect()
    words_by_doc_id = {
        row.doc_id: brute_force.split_words(row.text) for row in deduplicated_rows
    }
    assert words_by_doc_id == brute_force.remove_duplicate_substrings(docs, window)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b c d  e"),
            (2, " x\na b\tc d e\n\ny c d e"),
            (3, "z z z z z"),
            (4, None),
        ],
    )
    deduplicated_df = remove_repeats(docs_df, 3).selectExpr(
        "text", "n_words", "n_removed", "repeats.start", "repeats.length"
    )
    expected = [
        ("a b c d  e", 5, 0, [], []),
        (" x\ny ", 10, 8, [1, 7], [5, 3]),
        ("z ", 5, 4, [1], [4]),
    ]
    assert_same_rows(deduplicated_df, [*expected, (None, 0, 0, [], [])])


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "a b c"), (5, "a b c"), (5, "a b c"), (5, "x a b")]
        )
    )
    deduplicated_df = remove_repeats(docs_df, 2, shard_bytes=50)
    assert deduplicated_df.columns == [*docs_df.columns, "n_words"]
    expected = [(5, "a b c", 0), (5, "", 3), (5, "x ", 2), (None, "", 3)]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_removed"), expected)
    assert collect_sorted_rows(
        deduplicated_df.select("row", "shard", "`a.b`").distinct()
    ) == [("row", "shard", "a.b")]


def test_texts_are_shuffled_once(spark, sample_dir):
    assert (
        get_executed_plan(queries.repeated_passages(spark, sample_dir)).count(
            "ReusedExchange"
        )
        == 2
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, [(1, None)]))
    ) == [(1, None, 0, 0, [])]
