"""Tests for near-duplicate line removal and its union-find step against brute-force references."""

import random
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    replace_word,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from triptych.llm import queries
from triptych.llm.line_dedup import remove_repeated_lines
from triptych.llm.line_similarity import LineSimilarity, VectorizedLineSimilarity
from triptych.llm.union_find import union_find
from triptych.session import create_small_dataframe

parametrize_similarity_classes = pytest.mark.parametrize(
    "kind", [LineSimilarity, VectorizedLineSimilarity]
)


def test_query_matches_brute_force_on_edge_case_texts(spark, odd_dir, odd_docs):
    expected_texts = brute_force.remove_similar_lines(
        [doc for doc in odd_docs if doc[1] is not None]
    )
    for result in (
        queries.deduplicated_lines(spark, odd_dir),
        remove_repeated_lines(create_documents_df(spark, odd_docs)),
    ):
        assert_same_rows(
            result.select("doc_id", "text"),
            [(doc_id, expected_texts.get(doc_id)) for doc_id, _ in odd_docs],
        )


@parametrize_similarity_classes
def test_groups_lines_transitively_even_when_dissimilar_to_pivot(
    spark, like_a_cluster, kind
):
    rng, lines = random.Random(0), []
    for seed in range(4):
        lines.append(generate_text(seed, 30))
        for step in range(35):
            lines.append(
                replace_word(
                    lines[-rng.randint(1, min(3, step + 1))],
                    rng.randrange(30),
                    generate_text(100 + step, 1),
                )
            )
    lines = rng.sample(lines, 90) + lines[:5]
    docs = [(doc_id, "\n".join(lines[doc_id::12])) for doc_id in range(12)]
    # With one row per band, LSH buckets contain many false positives and no similar pair is missed.
    result = remove_repeated_lines(
        create_documents_df(spark, docs), kind(bands=12, band_rows=1)
    )
    assert dict(
        result.select("doc_id", "text").collect()
    ) == brute_force.remove_similar_lines(docs)


@parametrize_similarity_classes
def test_high_recall_just_above_threshold_and_no_false_positives(spark, kind):
    lines = [generate_text(seed, 8 + seed % 40) for seed in range(1_200)]
    pairs = [(line, replace_word(line, 4, "other")) for line in lines]
    result = remove_repeated_lines(
        create_documents_df(spark, enumerate(map("\n".join, pairs))), kind()
    )
    removed_counts = dict(result.select("doc_id", "n_removed").collect())
    outcomes = [
        (brute_force.line_similarity(*pair), removed_counts[doc_id])
        for doc_id, pair in enumerate(pairs)
    ]
    borderline = [count for similarity, count in outcomes if 0.8 <= similarity < 0.87]
    assert len(borderline) > 200 and sum(borderline) >= 0.97 * len(borderline)
    assert not any(count for similarity, count in outcomes if similarity < 0.8)


@parametrize_similarity_classes
def test_lines_with_identical_shingles_match_regardless_of_length_or_script(
    spark, kind
):
    patterns = ["-", "ab", "🙂🌍 ", "数据管道", generate_text(7, 20) + " "]
    short_lines = [pattern * (160 // len(pattern) + 2) for pattern in patterns]
    docs = [
        (1, "\n".join(short_lines)),
        (2, "\n".join([*(line * 40 for line in short_lines), "its own line"])),
    ]
    result = remove_repeated_lines(create_documents_df(spark, docs), kind())
    assert_same_rows(result.select("doc_id", "text"), [docs[0], (2, "its own line")])


def test_handles_duplicate_rows_null_ids_blank_lines_and_extra_columns(spark):
    rows = [
        (None, "top\nown"),
        (2, "top\n\n \ntop\nend"),
        (2, "top\n\n \ntop\nend"),
        (3, "\nend"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines"]
    expected = [
        (None, "own", 2, 1),
        *[(2, "top\n\n \nend", 5, 1)] * 2,
        (3, "", 2, 1),
        (4, None, 0, 0),
        (5, "", 1, 0),
    ]
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)
    assert collect_sorted_rows(result.select("row", "kept", "line").distinct()) == [
        ("row", "kept", "line")
    ]


def test_deduplicates_document_with_many_lines(spark):
    lines = [str(i * i % 1_009) for i in range(5_000)]
    result = remove_repeated_lines(create_documents_df(spark, [(1, "\n".join(lines))]))
    assert result.first().text.split("\n") == list(dict.fromkeys(lines))


@parametrize_similarity_classes
def test_empty_input(spark, kind):
    assert remove_repeated_lines(create_documents_df(spark, []), kind()).isEmpty()


def test_union_find_on_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(40)),
        *((1_000, leaf) for leaf in range(100, 300)),
        (-5, -5),
        (0, 1),
    ]
    roots = dict(
        union_find(
            create_small_dataframe(spark, edges, "source bigint, target bigint")
        ).collect()
    )
    expected = brute_force.label_components(
        {node for edge in edges for node in edge}, edges
    )
    assert brute_force.label_components(roots, roots.items()) == expected
    assert len(set(roots.values())) == 3
