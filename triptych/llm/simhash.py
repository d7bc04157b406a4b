"""Near-duplicate document detection with SimHash (Charikar, 2002), using deletion variants to find candidate pairs.

If fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at most one bit.
Each segment is indexed once per bit, with that bit masked out, so an equi-join finds all such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from triptych.llm.documents import document_key, unpack_row, pack_row
from triptych.llm.words import (
    iter_chunks,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
    split_words,
)
from triptych.operators.components import connected_components
from triptych.operators.joins import lookup_join
from triptych.session import repartition_small_scan
from triptych.sources.scratch import materialize, scratch_scope

HASH_SEED = 42
MAX_DISTANCE = 4
LARGE_BUCKET_THRESHOLD = 1_024

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 14


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint), ``component_id`` and ``kept`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Fingerprints use all shingles of the full ASCII-lowercased text.
    A text shorter than ``shingle_words`` is a single shingle, and tied bits are 0. Null, empty and blank texts have
    fingerprint 0 and are matched normally. Null ids sort last, duplicate rows get identical results, other columns
    are ignored, and empty input returns an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`group_by_simhash` group, even if that row has exact duplicates."""
    representatives = _assign_components(docs, shingle_words, max_distance).filter(
        "kept"
    )
    unique_rows = docs.select(document_key().alias("key"), pack_row()).dropDuplicates(
        ["key"]
    )
    return unpack_row(unique_rows.join(representatives, "key", "left_semi"))


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all pairs ``source < target`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Buckets larger than ``max_bucket_size`` skip pairwise comparison. Their members are instead matched on variants
    of the full fingerprint, whose bucket sizes are bounded regardless of data volume. Neither strategy misses a pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = _to_long_array(_variant_masks(max_distance))
    variants = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    variants = variants.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    candidate_buckets = (
        variants.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    # Spark estimates explode output size from its input, so without a hint it would broadcast 64 rows per fingerprint.
    members = materialize(
        lookup_join(variants, candidate_buckets.hint("merge"), "bucket", "inner")
    )

    # Two values within Hamming distance d can be made equal by flipping at most ceil(d / 2) bits in each.
    flip_masks = _to_long_array(_flip_masks((max_distance + 1) // 2))
    skewed_members = (
        members.filter(col("size") > max_bucket_size).select("fingerprint").distinct()
    )
    neighbors = skewed_members.select(
        "*", explode(flip_masks).alias("flip")
    ).selectExpr("*", "fingerprint ^ flip AS bucket")
    pairs = [
        _find_verified_pairs(df, max_distance)
        for df in (members.filter(col("size") <= max_bucket_size), neighbors)
    ]
    return pairs[0].union(pairs[1]).distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(_with_fingerprints(docs, shingle_words))
    with scratch_scope(docs.sparkSession) as materialize_result:
        unique_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        components = connected_components(
            materialize(find_similar_fingerprints(unique_fingerprints, max_distance))
        )
        assignments = unique_fingerprints.join(
            components, col("fingerprint") == col("node"), "left"
        )
        assignments = materialize(
            assignments.selectExpr(
                "fingerprint", "key", "nvl(component, fingerprint) AS component"
            )
        )
        representatives = assignments.groupBy("component").agg(
            F.min("key").alias("leader")
        )
        representative_lookup = materialize_result(
            lookup_join(assignments, representatives, "component").select(
                "fingerprint", "leader"
            )
        )
    return lookup_join(fingerprints, representative_lookup, "fingerprint").selectExpr(
        "key",
        "doc_id",
        "fingerprint",
        "IF(leader.unnamed, NULL, leader.id) AS component_id",
        "key = leader AS kept",
    )


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "fingerprint", _compute_fingerprints(chunk["text"], shingle_words)
            )

    texts = repartition_small_scan(
        docs.select(document_key().alias("key"), "doc_id", "text")
    )
    return texts.mapInArrow(
        fingerprint_batches, texts.drop("text").schema.add("fingerprint", "long")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    # Append a space to each word so that every shingle is a contiguous slice of a single buffer.
    data, word_starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    data, offsets = data.tobytes(), words.offsets.to_numpy()
    shingle_counts = np.diff(offsets) - np.clip(
        np.diff(offsets) - 1, 0, shingle_words - 1
    )
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = (
        np.arange(len(rows)) + (offsets - lengths_to_offsets(shingle_counts))[rows]
    )
    starts = word_starts[first_word]
    stops = word_starts[np.minimum(first_word + shingle_words, offsets[rows + 1])] - 1

    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    hash_fn = xxhash.xxh64_intdigest
    for batch_start in range(0, len(rows), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        hashes = [
            hash_fn(data[start:stop], HASH_SEED)
            for start, stop in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        row_starts = find_run_starts(rows[batch])
        bit_counts[rows[batch][row_starts]] += np.add.reduceat(
            bits, row_starts, dtype=np.uint16
        )
    return pa.array(np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8"))


def _variant_masks(max_distance: int) -> list[int]:
    """Return one mask per bit, selecting all other bits in its segment."""
    num_segments = max_distance // 2 + 1
    bounds = pairwise(
        _FINGERPRINT_BITS * segment // num_segments
        for segment in range(num_segments + 1)
    )
    return [
        (1 << high) - (1 << low) - (1 << bit)
        for low, high in bounds
        for bit in range(low, high)
    ]


def _flip_masks(max_flips: int) -> list[int]:
    single_bits = [1 << bit for bit in range(_FINGERPRINT_BITS)]
    return [
        sum(bits)
        for count in range(max_flips + 1)
        for bits in combinations(single_bits, count)
    ]


def _to_long_array(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _find_verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        members.selectExpr("bucket", f"fingerprint AS {side}")
        for side in ("source", "target")
    )
    match_condition = (
        f"source < target AND bit_count(source ^ target) <= {max_distance}"
    )
    # Force a sort-merge join: either side may be exploded rows, or a table far larger in memory than on disk.
    return (
        left.join(right.hint("merge"), "bucket").filter(match_condition).drop("bucket")
    )
