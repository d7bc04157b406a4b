"""Exact nearest neighbour search and pairwise distances.

Vector DataFrames have ``vec_id`` (unique bigint), ``label`` (non-null bigint) and ``embedding`` columns. Exact results
require comparing every pair, so the work is distributed across :mod:`tiles <triptych.operators.tiles>`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from triptych.functions.distances import (
    VectorBlock,
    SearchConfig,
    iter_distance_matrices,
    count_pairs_within_thresholds,
    compute_pair_distances,
    find_nearest_within_bounds,
)
from triptych.functions.matches import MATCH_SCHEMA, BestMatches
from triptych.operators.blocks import ROWS_PER_CHUNK
from triptych.operators.ranking import top_k_per_group
from triptych.operators.tiles import (
    BLOCK_ROWS,
    RunPairs,
    Wave,
    compare_tiles,
    compare_unordered,
)
from triptych.session import create_small_dataframe
from triptych.sources.scratch import scratch_scope

# Distance matrix tiles emit every pair, so they use smaller blocks.
MATRIX_BLOCK_ROWS = 512

_PAIR_COUNTS = ("same_accepted", "other_accepted", "same_pairs", "other_pairs")


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    search: SearchConfig,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the nearest neighbours of each query, excluding any corpus vector with the same id.

    Columns: ``query_id``, ``query_label``, ``neighbor_id``, ``neighbor_label``, ``dist`` and ``place`` (1-based rank).
    If ``corpus`` and ``queries`` are the same object, each pair of blocks is compared once for both directions.
    """
    with scratch_scope(queries.sparkSession) as materialize_result:
        if corpus is queries:
            waves = compare_unordered(
                queries, block_rows, partial(_top_k_in_tile, search, True), MATCH_SCHEMA
            )
        else:
            waves = compare_tiles(
                queries,
                corpus,
                block_rows,
                partial(_top_k_in_tile, search, False),
                MATCH_SCHEMA,
            )
        return materialize_result(_merge_wave_matches(waves, search))


def incremental_nearest_neighbors(
    stored_df: DataFrame,
    new_df: DataFrame,
    search: SearchConfig,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the neighbours of stored vectors among new ones, and of new vectors among all, computing each tile once."""
    compare_fn = partial(_top_k_in_tile, search, True)
    with scratch_scope(new_df.sparkSession) as materialize_result:
        new_waves = compare_unordered(new_df, block_rows, compare_fn, MATCH_SCHEMA)
        cross_waves = compare_tiles(
            new_df, stored_df, block_rows, compare_fn, MATCH_SCHEMA
        )
        return materialize_result(_merge_wave_matches(cross_waves + new_waves, search))


def merge_top_k_matches(candidates: DataFrame, search: SearchConfig) -> DataFrame:
    """Deduplicate and merge the per-tile top ``k`` matches into the overall top ``k`` for each query."""
    nearest_first = ["dist", "neighbor_id"]
    dedup_keys = ["query_id", "neighbor_label" if search.by_label else "neighbor_id"]
    deduplicated = top_k_per_group(
        candidates.repartition("query_id"), dedup_keys, nearest_first, 1
    ).drop("place")
    return top_k_per_group(deduplicated, ["query_id"], nearest_first, search.k)


def distance_matrix(
    vectors: DataFrame, block_rows: int = MATRIX_BLOCK_ROWS
) -> DataFrame:
    """Return ``(query_id, neighbor_id, dist)`` for every ordered pair of vectors, including self-pairs.

    The result is quadratic in size. Each distance is computed once from the coordinates and emitted in both
    directions, so the matrix is exactly symmetric and has the same ties as :func:`nearest_neighbors`.
    """

    def emit_symmetric_distances(run_pairs: RunPairs) -> Iterator[pa.RecordBatch]:
        for left, right in run_pairs:
            rows, columns = np.nonzero(
                (left.ids[:, None] <= right.ids) | (left is not right)
            )
            left_ids = left.ids[rows]
            right_ids = right.ids[columns]
            dists = compute_pair_distances(left.vectors, right.vectors, rows, columns)
            off_diag = left_ids != right_ids
            for arrays in (
                [left_ids, right_ids, dists],
                [right_ids[off_diag], left_ids[off_diag], dists[off_diag]],
            ):
                yield pa.record_batch(arrays, ["query_id", "neighbor_id", "dist"])

    schema = "query_id bigint, neighbor_id bigint, dist double"
    return compare_unordered(
        vectors, block_rows, emit_symmetric_distances, schema, in_waves=False
    )[0].rows()


def pair_counts(
    vectors: DataFrame, thresholds: Sequence[float], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Count unordered same-label and different-label pairs, both within each distance threshold and in total.

    Columns: ``threshold``, ``same_accepted``, ``other_accepted``, ``same_pairs`` and ``other_pairs``. Each tile emits
    only its counts.
    """
    cutoffs = np.unique(np.asarray(thresholds, float))

    def count_in_tile(run_pairs: RunPairs) -> Iterator[pa.RecordBatch]:
        same_counts, other_counts = np.zeros((2, len(cutoffs) + 1), np.int64)
        for left, right in run_pairs:
            for chunk, distances in iter_distance_matrices(
                left, right, floor=cutoffs[0]
            ):
                pair_mask = (
                    chunk.ids[:, None] < right.ids
                    if left is right
                    else chunk.ids[:, None] != right.ids
                )
                same_label = chunk.labels[:, None] == right.labels
                same_counts += count_pairs_within_thresholds(
                    chunk,
                    right,
                    distances,
                    pair_mask & same_label,
                    np.append(cutoffs, np.inf),
                )
                other_counts += count_pairs_within_thresholds(
                    chunk,
                    right,
                    distances,
                    pair_mask & ~same_label,
                    np.append(cutoffs, np.inf),
                )
        counts = np.broadcast_arrays(
            same_counts[:-1], other_counts[:-1], same_counts[-1], other_counts[-1]
        )
        yield pa.record_batch(
            {"threshold": cutoffs, **dict(zip(_PAIR_COUNTS, np.array(counts)))}
        )

    schema = ", ".join(
        ["threshold double", *(f"{name} bigint" for name in _PAIR_COUNTS)]
    )
    zeros = create_small_dataframe(
        vectors.sparkSession,
        [(cutoff, 0, 0, 0, 0) for cutoff in cutoffs.tolist()],
        schema,
    )
    counts = (
        compare_unordered(vectors, block_rows, count_in_tile, schema, in_waves=False)[0]
        .rows()
        .unionByName(zeros)
    )
    return counts.groupBy("threshold").agg(
        *(F.sum(name).alias(name) for name in _PAIR_COUNTS)
    )


def _merge_wave_matches(waves: list[Wave], search: SearchConfig) -> DataFrame:
    """Merge all waves with :func:`merge_top_k_matches`, releasing each wave's shuffle before the next one runs.

    Once a query has ``k`` matches from earlier waves, its k-th distance is an upper bound that prunes later candidates.
    """
    *previous_waves, wave = waves
    if not previous_waves:
        return merge_top_k_matches(wave.rows(), search)
    with scratch_scope(wave.tiled.sparkSession) as materialize_result:
        previous_matches = materialize_result(
            _merge_wave_matches(previous_waves, search)
        )
    bounds = previous_matches.filter(col("place") == search.k).selectExpr(
        "query_id AS vec_id", "dist AS bound"
    )
    return merge_top_k_matches(
        wave.rows(bounds).unionByName(previous_matches.drop("place")), search
    )


def _top_k_in_tile(
    search: SearchConfig, both_ways: bool, run_pairs: RunPairs
) -> Iterator[pa.RecordBatch]:
    """Find the top-k matches for a tile's left chunks and, if ``both_ways`` is set, for its right chunks.

    Matches are accumulated per chunk, keyed by the chunk's vector ids.
    """
    accumulators: dict[bytes, BestMatches] = {}
    buffer = np.empty(ROWS_PER_CHUNK**2, np.float32)

    def get_accumulator(chunk: VectorBlock) -> BestMatches:
        if (chunk_key := chunk.ids.tobytes()) not in accumulators:
            accumulators[chunk_key] = BestMatches(chunk, search)
        return accumulators[chunk_key]

    for first, second in run_pairs:
        left = search.sorted_by_key(first)
        right = search.sorted_by_key(second)
        pair_accumulators = (
            [get_accumulator(left), get_accumulator(right)]
            if both_ways and first is not second
            else [get_accumulator(left)]
        )
        candidates = find_nearest_within_bounds(
            left, right, search, buffer, *(acc.bounds for acc in pair_accumulators)
        )
        for acc, corpus, matches in zip(pair_accumulators, (right, left), candidates):
            acc.add(corpus, *matches)
    return (acc.batch() for acc in accumulators.values())
