"""Tests for sequence packing: exact token IDs, contiguous chunks, and segment tree parity with a linear search."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from triptych.llm import queries, recipe
from triptych.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_tokens,
    tokenize,
)
from triptych.session import create_small_dataframe


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_packs_every_token_once_with_little_padding(
    spark, request, tokenizer_dir, folder
):
    folder = request.getfixturevalue(folder)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{recipe.PACKING_TOKENIZER}")
    expected = []
    for doc_id, text in run_sql(
        folder, "SELECT doc_id, text FROM documents"
    ).fetchall():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected_chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (
                doc_id,
                start,
                len(chunk_ids),
                zlib.crc32(ids_to_bytes(chunk_ids)),
                len(ids),
            )
            for start, chunk_ids in expected_chunks.items()
        ]
    chunks = queries.packed_sequences(spark, folder).orderBy("offset").collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    sequence_lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 4096 + 2


@given(
    st.integers(1, 70).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_matches_brute_force(case):
    window, lengths = case
    capacities = defaultdict(lambda: window)
    for length, sequence_id, offset in zip(lengths, *best_fit(lengths, window)):
        assert offset == window - capacities[sequence_id]
        capacities[sequence_id] -= length
    assert sorted(capacities.values()) == brute_force.best_fit_remaining_capacities(
        lengths, window
    )


def test_whitespace_preserving_tokenizer_receives_full_texts(
    spark, tokenizer_dir, odd_docs
):
    tokenizer = Tokenizer.from_file(path := f"{tokenizer_dir}/byte_bpe_50k.json")
    expected = [
        (doc_id, ids_to_bytes([*tokenizer.encode(text or "").ids, 50_256]))
        for doc_id, text in odd_docs
    ]
    assert_same_rows(
        tokenize(create_documents_df(spark, odd_docs), path, 50_256), expected
    )


def test_groups_pack_independently_regardless_of_partitioning(spark, like_a_cluster):
    rows = [
        (None if i % 9 == 0 else i % 50, ids_to_bytes(range(i % 25)))
        for i in range(300)
    ] + [(1, None)]
    tokens_df = create_small_dataframe(spark, rows, "doc_id bigint, ids binary")
    chunks_df = pack_tokens(tokens_df, window=10, groups=4)
    assert collect_sorted_rows(chunks_df) == collect_sorted_rows(
        pack_tokens(tokens_df.repartition(5), window=10, groups=4)
    )
    totals_df = (
        chunks_df.groupBy("sequence_id")
        .sum("length")
        .toDF("id", "size")
        .selectExpr("max(size)", "sum(size)")
    )
    assert collect_sorted_rows(totals_df) == [(10, 12 * sum(range(25)))]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, ids_to_bytes(range(1, 11))),
        (2, ids_to_bytes([7] * 5)),
        (3, ids_to_bytes([8] * 4)),
        (4, ids_to_bytes([9] * 2)),
    ]
    chunks_df = pack_tokens(
        create_small_dataframe(spark, rows, "doc_id bigint, ids binary"),
        window=6,
        groups=1,
    )
    expected = [
        (6, [0], range(1, 7)),
        (5, [0], [7] * 5 + [99]),
        (4, [0], range(7, 11)),
        (6, [0, 4], [8] * 4 + [9] * 2),
    ]
    sequences_df = assemble_sequences(chunks_df, window=6, pad_id=99).drop(
        "sequence_id"
    )
    assert_same_rows(
        sequences_df, [(*row, ids_to_bytes(ids)) for *row, ids in expected]
    )


def test_empty_input(spark, tokenizer_dir):
    assert pack_documents(
        create_documents_df(spark, []), f"{tokenizer_dir}/{recipe.PACKING_TOKENIZER}", 2
    ).isEmpty()
