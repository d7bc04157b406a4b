"""Line similarity over character shingles: MinHash LSH, parity sketches and exact Jaccard verification.

The MinHash signature uses one hash per shingle: the hash selects a bin, and each bin keeps its minimum. Short lines are
rehashed in extra rounds to fill the bins, and earlier rounds take precedence over later ones (Dahlgaard, Knudsen
and Thorup, "Fast Similarity Sketching", 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    expr,
    lit,
    make_valid_utf8,
    nullif,
    xxhash64,
)

from triptych.llm.words import (
    HASH_MULTIPLIER,
    iter_chunks,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
)

PARITY_COLUMNS = [f"parity_{word_index}" for word_index in range(32)]

_HASHES_PER_BIN = 4
# UTF-32 is fixed-width, so a shingle can be accessed directly by byte offset regardless of line length.
_UTF32_LINE_EXPR = "encode(make_valid_utf8(line), 'UTF-32')"
# Every line has at least one shingle. A plain explode would make Spark recompute the array just to check for emptiness.
_EXPLODE_FUNCTION = "explode_outer"
_CHUNK_BYTES = 1 << 16
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class LineSimilarity:
    """Detects near-duplicate lines, whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_chars`` characters long; a shorter line is a single shingle. Lines with similarity s become
    candidates with a probability of about ``1 - (1 - s ** band_rows) ** bands``: by default 98.5% at 0.8, 99.7% at
    0.85 and 99.98% at 0.9. This class uses only DataFrame functions, so no Python runs on the executors.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 4

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``(line_id, buckets)`` with one hash per LSH band, or null if all of the band's bins are empty."""
        num_bins = self.bands * self.band_rows
        shingle_hashes = (
            lines.selectExpr("line_id", f"{_UTF32_LINE_EXPR} AS chars")
            .selectExpr("*", f"{self._offsets} AS offsets")
            .selectExpr(
                "*",
                f"explode(sequence(0L, {_HASHES_PER_BIN * num_bins - 1} DIV size(offsets))) AS turn",
            )
            .selectExpr(
                "line_id", "chars", "turn", f"{_EXPLODE_FUNCTION}(offsets) AS offset"
            )
            .selectExpr("line_id", "turn", f"xxhash64({self._shingle}, turn) AS hash")
            .selectExpr(
                "line_id",
                f"{_hash_bin_expr(num_bins)} AS bin",
                "turn << 32 | hash >>> 32 AS rank",
            )
        )
        min_hashes = [
            expr(f"min(rank) FILTER (WHERE bin = {bin_index}) AS bin_{bin_index}")
            for bin_index in range(num_bins)
        ]
        band_hashes = [
            xxhash64(
                lit(band),
                *(
                    f"bin_{bin_index}"
                    for bin_index in range(band, num_bins, self.bands)
                ),
            )
            for band in range(self.bands)
        ]
        buckets = [
            nullif(bucket, xxhash64(lit(band)))
            for band, bucket in enumerate(band_hashes)
        ]
        return (
            shingle_hashes.groupBy("line_id")
            .agg(*min_hashes)
            .select("line_id", array(*buckets).alias("buckets"))
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        """Return the shingle set ``size`` and ``PARITY_COLUMNS`` per ``line_id``. Each shingle flips one parity bit."""
        shingle_sets = lines.selectExpr(
            "line_id", f"array_distinct({self._hashes}) AS hashes"
        )
        hashes = shingle_sets.selectExpr(
            "line_id", f"{_EXPLODE_FUNCTION}(hashes) AS hash"
        )
        bit_masks = hashes.selectExpr(
            "line_id",
            f"pmod(hash >> 6, {len(PARITY_COLUMNS)}) AS word",
            "1L << int(hash & 63) AS bit",
        )
        parity_exprs = [
            f"nvl(bit_xor(bit) FILTER (WHERE word = {word_index}), 0) AS {name}"
            for word_index, name in enumerate(PARITY_COLUMNS)
        ]
        return bit_masks.groupBy("line_id").agg(
            count("*").alias("size"), *map(expr, parity_exprs)
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return ``(source, target)`` for pairs whose ``source_line`` and ``target_line`` meet the threshold."""
        shingle_sets_expr = f"transform(array(source_line, target_line), line -> {self._hashes}) AS sets"
        # Duplicate shingles can only inflate the first denominator, so most matches are confirmed without the union.
        denominators = (
            "size(sets[0]) + size(sets[1]) - shared",
            "size(array_union(sets[0], sets[1]))",
        )
        meets_threshold = " OR ".join(
            f"shared / ({denominator}) >= {self.threshold}D"
            for denominator in denominators
        )
        # Avoid a filter: predicate pushdown would move it below the projections and recompute the sets per reference.
        return (
            pairs.selectExpr("source", "target", shingle_sets_expr)
            .selectExpr("*", "size(array_intersect(sets[0], sets[1])) AS shared")
            .selectExpr(
                f"inline(IF({meets_threshold}, array(struct(source, target)), NULL))"
            )
        )

    @property
    def _offsets(self) -> str:
        return (
            f"sequence(1, greatest(length(chars) - {4 * self.shingle_chars - 1}, 1), 4)"
        )

    @property
    def _shingle(self) -> str:
        return f"substring(chars, offset, {4 * self.shingle_chars})"

    @property
    def _hashes(self) -> str:
        # Bind the encoded line to a lambda variable so it is encoded once rather than once per shingle.
        hashes_expr = f"transform({self._offsets}, offset -> xxhash64({self._shingle}))"
        return f"transform(array({_UTF32_LINE_EXPR}), chars -> {hashes_expr})[0]"


class VectorizedLineSimilarity(LineSimilarity):
    """A :class:`LineSimilarity` that vectorizes the per-character work with NumPy, which is several times faster.

    It uses a different hash function, so its few false negatives near the threshold differ from the base class's.
    """

    def buckets(self, lines: DataFrame) -> DataFrame:
        """See :meth:`LineSimilarity.buckets`."""
        return lines.select(
            "line_id",
            _apply_chunked_udf(self._buckets, "array<bigint>", "line").alias("buckets"),
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        """See :meth:`LineSimilarity.parities`."""
        sketch = _apply_chunked_udf(
            self._parities,
            ", ".join(f"{name} bigint" for name in ("size", *PARITY_COLUMNS)),
            "line",
        )
        return lines.withColumn("sketch", sketch).select("line_id", "sketch.*")

    def links(self, pairs: DataFrame) -> DataFrame:
        """See :meth:`LineSimilarity.links`."""
        jaccard = _apply_chunked_udf(
            self._jaccard, "double", "source_line", "target_line"
        )
        return pairs.filter(jaccard >= self.threshold).select("source", "target")

    def _buckets(self, lines: pa.Array) -> pa.Array:
        num_bins = self.bands * self.band_rows
        shingle_counts, row_indices, hashes = self._shingles(lines)
        extra_rounds = (_HASHES_PER_BIN * num_bins - 1) // shingle_counts
        short_line_shingles = np.flatnonzero(
            np.repeat(extra_rounds > 0, shingle_counts)
        )
        repeats = extra_rounds[row_indices[short_line_shingles]]
        rehash_indices = np.repeat(short_line_shingles, repeats)
        rounds = (
            np.arange(len(rehash_indices))
            - np.repeat(lengths_to_offsets(repeats)[:-1] - 1, repeats)
        ).view(np.uint64)

        min_hashes = np.full(len(lines) * num_bins, _EMPTY_BIN)
        for round_rows, round_hashes, round_index in (
            (row_indices, hashes, 0),
            (
                row_indices[rehash_indices],
                _mix_hashes(hashes[rehash_indices] + rounds),
                rounds,
            ),
        ):
            flat_indices = round_rows * num_bins + (
                (round_hashes & 0xFFFFFFFF) * num_bins >> 32
            ).view(np.int64)
            np.minimum.at(
                min_hashes, flat_indices, round_index << 32 | round_hashes >> 32
            )
        min_hashes = min_hashes.reshape(len(lines), self.bands, self.band_rows)
        buckets = _mix_hashes(np.arange(self.bands, dtype=np.uint64))
        for band_row in range(self.band_rows):
            buckets = _mix_hashes(buckets + min_hashes[:, :, band_row])
        flat_buckets = pa.array(
            buckets.view(np.int64).ravel(),
            mask=(min_hashes == _EMPTY_BIN).all(axis=2).ravel(),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(lines) + 1) * self.bands, flat_buckets
        )

    def _parities(self, lines: pa.Array) -> pa.Array:
        row_indices, hashes = self._sets(lines)
        parity_words = np.zeros((len(PARITY_COLUMNS), len(lines)), np.int64)
        np.bitwise_xor.at(
            parity_words,
            ((hashes >> 6) % len(PARITY_COLUMNS), row_indices),
            1 << (hashes & 63),
        )
        return pa.StructArray.from_arrays(
            [np.bincount(row_indices), *parity_words], ["size", *PARITY_COLUMNS]
        )

    def _jaccard(self, left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = self._sets(left), self._sets(right)
        total_sizes = sum(np.bincount(row_indices) for row_indices, _ in shingle_sets)
        sorted_hashes = np.sort(np.concatenate([hashes for _, hashes in shingle_sets]))
        union_sizes = np.diff(
            np.searchsorted(
                find_run_starts(sorted_hashes), lengths_to_offsets(total_sizes)
            )
        )
        return pa.array((total_sizes - union_sizes) / union_sizes)

    def _sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and sorted hashes of each line's distinct shingles. A hash's high bits encode its row."""
        _, row_indices, hashes = self._shingles(lines)
        hash_bits = 63 - len(lines).bit_length()
        packed_hashes = np.sort(
            row_indices << hash_bits | (hashes >> 64 - hash_bits).view(np.int64)
        )
        packed_hashes = packed_hashes[find_run_starts(packed_hashes)]
        return packed_hashes >> hash_bits, packed_hashes

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle count of each line, and the row index and hash of each shingle."""
        # Lines never contain line feeds, so padding with them cannot make distinct short lines collide.
        padded = pc.utf8_rpad(lines, self.shingle_chars, "\n")
        overlap = self.shingle_chars - 1
        code_points = np.frombuffer(
            str(get_bytes_and_offsets(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        hashes = code_points[: len(code_points) - overlap].copy()
        for offset in range(1, self.shingle_chars):
            hashes *= HASH_MULTIPLIER
            hashes += code_points[offset : offset + len(hashes)]
        shingle_counts = pc.utf8_length(padded).to_numpy().astype(np.int64) - overlap
        cross_line_indices = np.cumsum(shingle_counts + overlap)[:-1, None] - np.arange(
            1, self.shingle_chars
        )
        return (
            shingle_counts,
            np.repeat(np.arange(len(lines)), shingle_counts),
            _mix_hashes(np.delete(hashes, cross_line_indices)),
        )


def _hash_bin_expr(num_bins: int) -> str:
    # For powers of two, a bitmask equals pmod but avoids its branch on the sign, which is mispredicted half the time.
    return (
        f"hash & {num_bins - 1}"
        if num_bins.bit_count() == 1
        else f"pmod(hash, {num_bins})"
    )


def _apply_chunked_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: str
) -> Column:
    """Apply ``func`` to line columns as an Arrow UDF, in chunks that fit in the CPU cache."""

    def process_batch(*lines: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch(list(lines), list(columns))], _CHUNK_BYTES, columns
        )
        return pa.concat_arrays([func(*chunk.columns) for chunk in chunks])

    return arrow_udf(process_batch, return_type)(*map(make_valid_utf8, columns))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = hashes * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
