"""Distance computations between two bounded blocks of vectors within a single task.

Matrix multiplication computes all distances quickly but introduces rounding error. Any distance where that error could
affect the result is recomputed from the coordinates in double precision, so results are independent of how vectors are
partitioned into blocks, duplicates have a distance of exactly 0, and identical vectors always tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from triptych.functions.vectors import to_matrix

METRICS = ("euclidean", "cosine")

_QUERY_BATCH_SIZE = 256
_DISTANCE_BATCH_SIZE = 64
# Small enough for a batch of matrix rows to stay in the CPU cache while it is scanned for both search directions.
_SCAN_BATCH_SIZE = 32
# Maximum relative error at which a distance from a matrix product is returned without being recomputed.
_TOLERANCE = 1e-9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors with their ids and labels. Vectors read from an index also have one row of ``cells`` each.

    During a search, ``bounds`` holds each vector's maximum distance for any further matches.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray | None = None
    bounds: np.ndarray | None = None

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> VectorBlock:
        """Build a block from ``vec_id``, ``label`` and ``embedding`` columns, rejecting null and non-finite values."""
        vectors = to_matrix(rows["embedding"])
        if (
            rows["vec_id"].null_count
            or rows["label"].null_count
            or not np.isfinite(vectors).all()
        ):
            raise ValueError("every vector needs an id, a label and finite values")
        cells = to_matrix(rows["cells"]) if "cells" in rows.column_names else None
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, cells)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice | np.ndarray) -> VectorBlock:
        cells, bounds = (
            None if column is None else column[index]
            for column in (self.cells, self.bounds)
        )
        return VectorBlock(
            self.ids[index], self.labels[index], self.vectors[index], cells, bounds
        )


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding a query's ``k`` nearest neighbours, or the nearest vector of its ``k`` nearest labels.

    A query never matches itself, and ties are broken by smallest id. Cosine distance is 1 minus the similarity;
    a zero vector has similarity 0.
    """

    k: int
    by_label: bool = False
    metric: str = "euclidean"

    def __post_init__(self) -> None:
        if self.k < 1 or self.metric not in METRICS:
            raise ValueError(f"k must be positive and the metric one of {METRICS}")

    def keys(self, block: VectorBlock) -> np.ndarray:
        """Return the keys used to deduplicate a query's matches."""
        return block.labels if self.by_label else block.ids

    def sorted_by_key(self, block: VectorBlock) -> VectorBlock:
        """Return the block sorted by its :meth:`keys`."""
        keys = self.keys(block)
        return (
            block
            if (keys[:-1] <= keys[1:]).all()
            else block[np.argsort(keys, kind="stable")]
        )

    def contenders(
        self, block: VectorBlock, tie_groups: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the indices of candidate rows. Among identical vectors, only the smallest few ids can match."""
        if tie_groups is None:
            tie_groups = _label_duplicate_vectors(block.vectors)
        rows = pd.DataFrame({"tie": tie_groups, "key": self.keys(block)}).iloc[
            np.argsort(block.ids)
        ]
        # Keep two rows per key in case the first is the query itself.
        return (
            rows.groupby(["tie", "key"])
            .head(2)
            .groupby("tie")
            .head(2 * self.k + 1)
            .index.to_numpy()
        )


def find_nearest(
    queries: VectorBlock, corpus: VectorBlock, config: SearchConfig
) -> Matches:
    """Return the query indices, corpus indices and distances of all matches, sorted by query and then distance."""
    order = config.contenders(corpus)
    order = order[np.argsort(config.keys(corpus)[order], kind="stable")]
    corpus = corpus[order]
    if config.metric == "cosine":
        queries = _normalize_block(queries)
        corpus = _normalize_block(corpus)

    rows, columns = _find_candidate_pairs(queries, corpus, config)
    distances = compute_pair_distances(
        queries.vectors, corpus.vectors, rows, columns, config.metric
    )
    candidates = pd.DataFrame({"row": rows, "key": config.keys(corpus)[columns]})
    ranked = candidates.iloc[np.lexsort((corpus.ids[columns], distances, rows))]
    top_k = ranked.drop_duplicates().groupby("row").head(config.k).index.to_numpy()
    return rows[top_k], order[columns[top_k]], distances[top_k]


def compute_own_label_ranks(block: VectorBlock, k: int) -> np.ndarray:
    """Return the zero-based rank of each vector's own label among its nearest labels in the block, capped at ``k``.

    Ranks match a Euclidean :func:`find_nearest` by label, which only runs where rounding error makes a rank ambiguous.
    """
    order = np.argsort(block.labels, kind="stable")
    _, label_starts, label_indices = np.unique(
        block.labels[order], return_index=True, return_inverse=True
    )
    operand = _product_operands(
        block.vectors[:1], block.vectors, "euclidean", np.float32
    )[1]
    centred = operand[order, :-1]
    norms = operand[order, -1]
    # Multiplying a matrix by its own transpose only computes half of the symmetric result.
    products = centred @ centred.T
    np.fill_diagonal(products, -np.inf)

    ranks, max_ranks = np.empty((2, len(block)), np.int64)
    for batch in _iter_slices(len(block)):
        sq_distances = (
            np.minimum.reduceat(norms - 2 * products[batch], label_starts, axis=1)
            + norms[batch, None]
        )
        own_sq_distances = np.maximum(
            sq_distances[np.arange(len(sq_distances)), label_indices[batch]], 0
        )
        is_singleton = np.isinf(own_sq_distances)
        own_sq_distances[is_singleton] = 0
        margin = (
            _add_error_margin(own_sq_distances, norms[batch], block, np.float32)
            - own_sq_distances
        )
        ranks[order[batch]] = np.where(
            is_singleton,
            k,
            np.count_nonzero(
                sq_distances < (own_sq_distances - margin)[:, None], axis=1
            ),
        )
        max_ranks[order[batch]] = (
            np.count_nonzero(
                sq_distances <= (own_sq_distances + margin)[:, None], axis=1
            )
            - 1
        )

    ambiguous = np.flatnonzero(ranks < np.minimum(max_ranks, k))
    if len(ambiguous):
        rows, columns, _ = find_nearest(
            block[ambiguous], block, SearchConfig(k, by_label=True)
        )
        hits = np.flatnonzero(block.labels[ambiguous[rows]] == block.labels[columns])
        ranks[ambiguous] = k
        ranks[ambiguous[rows[hits]]] = hits - np.searchsorted(rows, rows[hits])
    return np.minimum(ranks, k)


def compute_top_k_bounds(
    sq_distances: np.ndarray,
    norms: np.ndarray,
    corpus: VectorBlock,
    config: SearchConfig,
) -> np.ndarray:
    """Return an upper bound on the squared distance of each row's top-k matches. The corpus must be sorted by key.

    ``norms`` are the squared query norms used in the matrix product.
    """
    key_starts = np.unique(config.keys(corpus), return_index=True)[1]
    chunk_starts = key_starts[:: max(1, len(key_starts) // (8 * config.k))]
    if len(chunk_starts) <= config.k:
        return np.full(len(sq_distances), np.inf)
    if sq_distances.flags.c_contiguous:
        minima = np.minimum.reduceat(sq_distances, chunk_starts, axis=1)
    else:
        minima = np.column_stack(
            [
                chunk.min(axis=1)
                for chunk in np.split(sq_distances, chunk_starts[1:], axis=1)
            ]
        )
    # Column chunks have disjoint keys. Use the (k + 1)-th smallest minimum, since one may be a self-match.
    return _add_error_margin(
        np.maximum(np.sort(minima, axis=1)[:, config.k], 0),
        norms,
        corpus,
        sq_distances.dtype,
    )


def shortlist_within(
    sq_distances: np.ndarray,
    norms: np.ndarray,
    limits: np.ndarray,
    query_ids: np.ndarray,
    corpus: VectorBlock,
    config: SearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate row and column indices covering every match within its row's limit.

    Takes the same matrix as :func:`compute_top_k_bounds`. The third array lists rows that were skipped because they
    have too many candidates within rounding error of each other; those must fall back to :func:`find_nearest`.
    """
    within_limit = (
        sq_distances
        <= _compute_thresholds(limits, norms, corpus, sq_distances.dtype)[:, None]
    )
    needs_pruning = (
        within_limit.view(np.uint8).sum(axis=1, dtype=np.min_scalar_type(len(corpus)))
        > 4 * config.k
    )
    pairs = []
    rows_to_prune = np.flatnonzero(needs_pruning)
    needs_fallback = np.zeros(len(sq_distances), bool)
    if len(rows_to_prune):
        key_indices = np.unique(config.keys(corpus), return_inverse=True)[1]
        width = corpus.vectors.shape[1] + 2
        for batch_rows in (
            rows_to_prune[batch] for batch in _iter_slices(len(rows_to_prune))
        ):
            scores = sq_distances[batch_rows] - norms[batch_rows, None].astype(
                sq_distances.dtype
            )
            scores[query_ids[batch_rows, None] == corpus.ids] = np.inf
            rows, columns = _select_top_k_candidates(
                scores, norms[batch_rows], key_indices, config.k, width
            )
            needs_fallback[batch_rows] = (
                np.bincount(rows, minlength=len(batch_rows)) > 8 * config.k + 32
            )
            candidates = np.array([batch_rows[rows], columns])
            pairs.append(
                candidates[
                    :,
                    within_limit[candidates[0], candidates[1]]
                    & ~needs_fallback[candidates[0]],
                ]
            )
        within_limit &= ~needs_pruning[:, None]

    layout = "C" if within_limit.flags.c_contiguous else "F"
    rows, columns = np.hstack(
        [
            *pairs,
            np.unravel_index(
                np.flatnonzero(within_limit.ravel(layout)), within_limit.shape, layout
            ),
        ]
    )
    is_not_self = query_ids[rows] != corpus.ids[columns]
    return rows[is_not_self], columns[is_not_self], np.flatnonzero(needs_fallback)


def find_nearest_within_bounds(
    left: VectorBlock,
    right: VectorBlock,
    config: SearchConfig,
    buffer: np.ndarray,
    *bounds: np.ndarray,
) -> list[Matches]:
    """Return candidate pairs and distances covering every match of ``left`` in ``right`` within its query's bound.

    If bounds are also given for ``right``, the same matrix product is reused to match ``right`` against ``left``.
    Both sides must be sorted by key. The product overwrites ``buffer``, a flat float32 array.
    """
    blocks = left, right
    vectors = [
        (_normalize_block(block) if config.metric == "cosine" else block).vectors
        for block in blocks
    ]
    left_operand, right_operand, left_norms, scale = _product_operands(
        *vectors, config.metric, np.float32
    )
    sq_distances = np.matmul(
        left_operand,
        right_operand.T,
        out=buffer[: len(left) * len(right)].reshape(len(left), -1),
    )
    norms = (left_norms, right_operand[:, -1].astype(np.float64))
    results = []
    limits = [
        2 * bound if config.metric == "cosine" else np.square(bound / scale)
        for bound in bounds
    ]
    masks = _add_norms_and_mask(
        sq_distances,
        left_norms,
        [_compute_thresholds(*side, right, np.float32) for side in zip(limits, norms)],
    )
    for query_side, (limit, mask, matrix) in enumerate(
        zip(limits, masks, (sq_distances, sq_distances.T))
    ):
        queries = blocks[query_side]
        corpus = blocks[1 - query_side]
        if (pairs := _find_set_bits(mask, 2 * config.k * len(queries))) is not None:
            is_not_self = left.ids[pairs[0]] != right.ids[pairs[1]]
            rows = pairs[query_side][is_not_self]
            columns = pairs[1 - query_side][is_not_self]
            fallback_rows = ()
        else:
            if np.isinf(limit).any():
                limit = np.minimum(
                    limit,
                    compute_top_k_bounds(matrix, norms[query_side], corpus, config),
                )
            rows, columns, fallback_rows = shortlist_within(
                matrix, norms[query_side], limit, queries.ids, corpus, config
            )
        parts = [
            (
                rows,
                columns,
                compute_pair_distances(
                    vectors[query_side],
                    vectors[1 - query_side],
                    rows,
                    columns,
                    config.metric,
                ),
            )
        ]
        if len(fallback_rows):
            rows, columns, distances = find_nearest(
                queries[fallback_rows], corpus, config
            )
            parts.append((fallback_rows[rows], columns, distances))
        results.append(tuple(map(np.concatenate, zip(*parts))))
    return results


def iter_distance_matrices(
    queries: VectorBlock, corpus: VectorBlock, floor: float = 0.0
) -> Iterator[tuple[VectorBlock, np.ndarray]]:
    """Yield each batch of queries with its matrix of Euclidean distances to the corpus.

    Distances are accurate to nine digits, except that values below ``floor`` may be returned as 0.
    """
    left, right, norms, scale = _product_operands(
        queries.vectors, corpus.vectors, "euclidean", np.float64
    )
    recompute_thresholds = (
        norms * _relative_error_bound(left.shape[1], np.float64) / _TOLERANCE
    )
    query_groups, corpus_groups = np.split(
        _label_duplicate_vectors(np.vstack([queries.vectors, corpus.vectors])),
        [len(queries)],
    )
    for batch in _iter_slices(len(queries)):
        sq_distances = left[batch] @ right.T
        sq_distances += norms[batch, None]
        rows, columns = np.divmod(
            np.flatnonzero(sq_distances <= recompute_thresholds[batch, None]),
            len(corpus),
        )
        sq_distances[rows, columns] = 0
        distances = np.sqrt(sq_distances, out=sq_distances)
        distances *= scale
        is_distinct = query_groups[batch][rows] != corpus_groups[columns]
        needs_recompute = (
            is_distinct
            & (2 * np.sqrt(recompute_thresholds[batch]) * scale >= floor)[rows]
        )
        rows = rows[needs_recompute]
        columns = columns[needs_recompute]
        distances[rows, columns] = compute_pair_distances(
            queries.vectors[batch], corpus.vectors, rows, columns
        )
        yield queries[batch], distances


def count_pairs_within_thresholds(
    queries: VectorBlock,
    corpus: VectorBlock,
    distances: np.ndarray,
    pair_mask: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the exact number of selected pairs within each distance threshold.

    ``pair_mask`` selects pairs from a single matrix yielded by :func:`iter_distance_matrices`.
    """
    sorted_distances = distances[pair_mask]
    sorted_distances.sort()
    lower_bounds = thresholds * (1 - _TOLERANCE)
    upper_bounds = thresholds * (1 + _TOLERANCE)
    counts = np.searchsorted(sorted_distances, lower_bounds, "right")
    for index in np.flatnonzero(
        np.searchsorted(sorted_distances, upper_bounds, "right") > counts
    ):
        borderline = np.nonzero(
            pair_mask
            & (distances > lower_bounds[index])
            & (distances <= upper_bounds[index])
        )
        counts[index] += np.count_nonzero(
            compute_pair_distances(queries.vectors, corpus.vectors, *borderline)
            <= thresholds[index]
        )
    return counts


def compute_pair_distances(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str = "euclidean",
) -> np.ndarray:
    """Compute the distance of each ``(left[rows], right[columns])`` pair directly. Cosine requires unit vectors."""
    distances = np.empty(len(rows))
    for batch in _iter_slices(len(rows), _DISTANCE_BATCH_SIZE):
        a = left[rows[batch]].astype(np.float64, copy=False)
        b = right[columns[batch]]
        if metric == "cosine":
            distances[batch] = 1 - np.multiply(a, b, out=a).sum(axis=1)
        else:
            distances[batch] = np.sqrt(
                np.square(np.subtract(a, b, out=a), out=a).sum(axis=1)
            )
    return distances


def _find_candidate_pairs(
    queries: VectorBlock,
    corpus: VectorBlock,
    config: SearchConfig,
    precision: type = np.float32,
) -> np.ndarray:
    """Return query and corpus index pairs guaranteed to include every match. The corpus must be sorted by key."""
    left, right, norms, _ = _product_operands(
        queries.vectors, corpus.vectors, config.metric, precision
    )
    key_indices = np.unique(config.keys(corpus), return_inverse=True)[1]
    self_columns = pd.Index(corpus.ids).get_indexer(queries.ids)
    # Under cosine distance, a zero query is equidistant from every vector, so only the smallest few ids can match.
    is_zero_cosine_query = ~queries.vectors.any(axis=1) & (config.metric == "cosine")
    loses_tiebreak = np.ones(len(corpus), bool)
    if is_zero_cosine_query.any():
        loses_tiebreak[config.contenders(corpus, np.zeros(len(corpus)))] = False

    pairs = []
    for batch in _iter_slices(len(queries)):
        scores = left[batch] @ right.T
        in_corpus = np.flatnonzero(self_columns[batch] >= 0)
        scores[in_corpus, self_columns[batch][in_corpus]] = np.inf
        scores[np.ix_(is_zero_cosine_query[batch], loses_tiebreak)] = np.inf
        rows, columns = _select_top_k_candidates(
            scores, norms[batch], key_indices, config.k, left.shape[1]
        )
        if precision == np.float32 and len(rows) > len(scores) * (8 * config.k + 32):
            # The vectors are too close together to prune in single precision, so retry in double precision.
            return _find_candidate_pairs(queries, corpus, config, np.float64)
        pairs.append([rows + batch.start, columns])
    return np.hstack(pairs)


def _add_norms_and_mask(
    scores: np.ndarray, norms: np.ndarray, thresholds: list[np.ndarray]
) -> np.ndarray:
    """Add each row's norm to ``scores`` in place and flag the entries within their threshold, in a single pass.

    ``thresholds`` holds the row thresholds and, optionally, the column thresholds. Each produces one packed bitmask.
    """
    norms = norms.astype(scores.dtype)[:, None]
    thresholds = [
        np.broadcast_to(threshold, scores.shape)
        for threshold in (thresholds[0][:, None], *thresholds[1:])
    ]
    masks = np.empty(
        (len(thresholds), len(scores), (scores.shape[1] + 7) // 8), np.uint8
    )
    with np.errstate():
        # Shrink the buffer because NumPy copies rows that are shorter than it. The size is restored on exit.
        np.setbufsize(512)
        for batch in _iter_slices(len(scores), _SCAN_BATCH_SIZE):
            sq_distances = np.add(scores[batch], norms[batch], out=scores[batch])
            for mask, threshold in zip(masks, thresholds):
                mask[batch] = np.packbits(sq_distances <= threshold[batch], axis=1)
    return masks


def _find_set_bits(
    mask: np.ndarray, max_count: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the rows and columns of the set bits in a packed bitmask, or None if there are more than ``max_count``."""
    if np.count_nonzero(mask) > max_count:
        return None
    byte_positions = np.flatnonzero(mask != 0)
    hits, bit_offsets = np.divmod(
        np.flatnonzero(np.unpackbits(mask.ravel()[byte_positions]).view(bool)), 8
    )
    return (
        np.divmod(8 * byte_positions[hits] + bit_offsets, 8 * mask.shape[1])
        if len(hits) <= max_count
        else None
    )


def _select_top_k_candidates(
    scores: np.ndarray, norms: np.ndarray, key_indices: np.ndarray, k: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of scores that could be both the best for their key and in their row's top ``k`` keys."""
    # Column chunks have disjoint keys, so the k-th best chunk bounds the k-th best key without sorting the row.
    key_starts = np.flatnonzero(np.diff(key_indices, prepend=-1))
    chunk_starts = key_starts[:: max(1, len(key_starts) // (8 * k))]
    top_k_minima = np.sort(np.minimum.reduceat(scores, chunk_starts, axis=1), axis=1)[
        :, :k
    ]
    limit = np.where(top_k_minima < np.inf, top_k_minima, -norms[:, None]).max(axis=1)
    margin = (
        _relative_error_bound(width, scores.dtype) * (2 * norms + limit)
        + np.finfo(scores.dtype).tiny * width
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores <= (limit + margin).astype(scores.dtype)[:, None]),
        len(key_indices),
    )

    candidate_scores = scores[rows, columns]
    group_starts = np.flatnonzero(
        np.diff(rows * len(key_indices) + key_indices[columns], prepend=-1)
    )
    key_minima = np.repeat(
        np.minimum.reduceat(candidate_scores, group_starts),
        np.diff(group_starts, append=len(rows)),
    )
    within_margin = candidate_scores <= key_minima + margin[rows]
    return rows[within_margin], columns[within_margin]


def _product_operands(
    queries: np.ndarray, corpus: np.ndarray, metric: str, precision: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return ``(left, right, norms, scale)`` such that ``left @ right.T + norms`` is (distance / scale) squared.

    Centring the vectors on the corpus reduces rounding error, and scaling prevents overflow.
    The scale is a power of two, so scaling is exact and single-precision vectors do not need to be upcast.
    """
    centre, scale, working_dtype = 0.0, 1.0, np.result_type(queries, corpus, precision)
    if metric == "euclidean":
        max_abs = (
            float(max(queries.max(), -queries.min(), corpus.max(), -corpus.min()))
            or 1.0
        )
        scale = math.ldexp(0.5, math.frexp(max_abs)[1])
        centre = np.median(
            np.divide(corpus[:: max(1, len(corpus) // 32)], scale, dtype=working_dtype),
            axis=0,
        )

    def build_operand(vectors: np.ndarray) -> np.ndarray:
        operand = np.empty((len(vectors), vectors.shape[1] + 1), precision)
        for batch in _iter_slices(len(vectors)):
            scaled = np.divide(vectors[batch], scale, dtype=working_dtype)
            operand[batch, :-1] = np.subtract(scaled, centre, out=scaled)
            scaled = scaled.astype(np.float64, copy=False)
            operand[batch, -1] = (
                np.vecdot(scaled, scaled) if metric == "euclidean" else 1
            )
        return operand

    left = build_operand(queries)
    right = build_operand(corpus)
    norms = left[:, -1].astype(np.float64)
    left *= -2
    left[:, -1] = 1
    return left, right, norms, scale


def _relative_error_bound(width: int, precision: type) -> float:
    """Bound the error in comparing two squared distances from a product, relative to query norm plus distance."""
    return 6 * (width + 4) * float(np.finfo(precision).eps)


def _add_error_margin(
    sq_distances: np.ndarray, norms: np.ndarray, corpus: VectorBlock, precision: type
) -> np.ndarray:
    """Add the worst-case rounding error of a matrix product with the corpus to each query's squared distance."""
    width = corpus.vectors.shape[1] + 2
    return (
        sq_distances
        + _relative_error_bound(width, precision) * (norms + sq_distances)
        + np.finfo(precision).tiny * width
    )


def _compute_thresholds(
    limits: np.ndarray, norms: np.ndarray, corpus: VectorBlock, precision: type
) -> np.ndarray:
    """Apply :func:`_add_error_margin` to the limits, then clamp and cast them to finite ``precision`` values."""
    return np.minimum(
        _add_error_margin(limits, norms, corpus, precision), np.finfo(precision).max
    ).astype(precision)


def _iter_slices(length: int, batch_size: int = _QUERY_BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, length, batch_size))


def _label_duplicate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Assign each vector a group id shared by its exact duplicates."""
    return pd.factorize(np.array([vector.tobytes() for vector in vectors], object))[0]


def _normalize_block(block: VectorBlock) -> VectorBlock:
    l2_norms = np.sqrt(
        np.square(block.vectors, dtype=np.float64).sum(axis=1, keepdims=True)
    )
    return VectorBlock(
        block.ids, block.labels, block.vectors / np.where(l2_norms > 0, l2_norms, 1)
    )
