"""Substring deduplication: remove passages that occur earlier in the corpus, using fixed-size anchor blocks.

Each document is split into non-overlapping anchor blocks of half a window, so every window contains a full anchor.
The rolling block at each word position is probed against the anchors. Full windows are built and compared only around
a hit; consecutive matches extend the hit in both directions to a maximal duplicate span.

Texts are shuffled once, into shards of a few megabytes. After that, shards and hash buckets exchange packed records:
four bytes per probe, and one fingerprint per window near a hit. Each shard deduplicates its blocks and windows before
sending them, so even a passage that appears in a third of the documents does not skew its bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from triptych.llm.documents import unpack_row, estimate_shard_count, pack_row
from triptych.llm.words import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
)

SHARD_BYTES = 2 << 20

_SHARDS_PER_BUCKET = 2
_MESSAGE_SCHEMA = "address int, sender int, records binary"
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, length: bigint>>"
# The two low bits of a probe are flags: the block is an anchor, and the block occurs more than once in its shard.
_ANCHOR, _TWICE, _FLAG_BITS = 1, 2, 2
_WINDOW_DTYPE = np.dtype(
    [("low", "<u8"), ("high", "<u4"), ("position", "<u4"), ("doc_id", "<i8")]
)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeats(
    docs: DataFrame, window_words: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id, or earlier in the same text.

    Windows are compared on the original input, and match if their 96-bit fingerprints and hash buckets match. Returns
    every row with the deduplicated ``text``, plus ``n_words``, ``n_removed`` and ``repeats`` (the maximal removed spans
    as ``start`` and ``length`` in words). These replace input columns of the same names; all others pass through.

    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Null texts stay null, and
    texts shorter than a window are never modified. Rows with the same id are ordered by text, so the second of two
    duplicate rows has all its windows removed; null ids sort last. Task memory scales with ``shard_bytes``, or with
    the total text of a single id if that is larger. Empty input produces empty output.
    """
    num_shards = estimate_shard_count(docs, shard_bytes)
    deduplicator = _ShardDeduplicator(
        window_words, math.ceil(num_shards / _SHARDS_PER_BUCKET)
    )
    sharded = docs.select(
        expr(
            f"int(pmod(xxhash64(nvl(doc_id, xxhash64(text))), {num_shards})) AS shard"
        ),
        col("doc_id").cast("bigint"),
        "text",
        pack_row().withField("text", lit("")).alias("row"),
    )

    def cogroup_with_shards(mail: DataFrame):
        # Re-alias the columns to disambiguate the plan's three uses of the same shuffle.
        return (
            sharded.toDF(*sharded.columns)
            .groupBy("shard")
            .cogroup(mail.groupBy("address"))
        )

    probes = sharded.groupBy("shard").applyInArrow(
        lambda shard: deduplicator.probe(shard), _MESSAGE_SCHEMA
    )
    hits = probes.groupBy("address").applyInArrow(
        _find_repeated_anchors, _MESSAGE_SCHEMA
    )
    windows = cogroup_with_shards(hits).applyInArrow(
        lambda shard, mail: deduplicator.extend(shard, mail), _MESSAGE_SCHEMA
    )
    duplicates = windows.groupBy("address").applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    schema = StructType.fromDDL(_DEDUP_RESULT_SCHEMA).add(sharded.schema["row"])
    deduplicated = cogroup_with_shards(duplicates).applyInArrow(
        lambda shard, mail: deduplicator.cut(shard, mail), schema
    )
    return unpack_row(
        deduplicated,
        **{name: col(name) for name in deduplicated.columns if name != "row"},
    )


@dataclass(frozen=True)
class _ShardDeduplicator:
    """The three deduplication passes over a shard. A position is a word index across the shard's rows, sorted by id."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        """Send each distinct rolling block to its hash bucket, flagging the anchors."""
        words = EncodedWords.of(_sort_shard(shard)["text"])
        starts, keys = self._blocks(words, words.hashes())
        is_anchor = (starts - words.offsets[words.rows[starts]]) % self.block == 0
        keys = np.sort(keys | is_anchor)
        run_offsets = np.append(find_run_starts(keys >> _FLAG_BITS), len(keys))
        distinct_keys = keys[run_offsets[1:] - 1] | (
            np.diff(run_offsets) > 1
        ) * np.uint64(_TWICE)
        return _pack_messages(
            shard["shard"][0].as_py(), distinct_keys >> 32, distinct_keys.astype("<u4")
        )

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Send the first occurrence of each window that starts within one block length before a hit to its bucket."""
        rows = _sort_shard(shard)
        words = EncodedWords.of(rows["text"])
        sender = rows["shard"][0].as_py()
        hashes = words.hashes()
        starts, keys = self._blocks(words, hashes)
        hit_starts = starts[
            pc.is_in(keys, pa.array(_unpack_messages(hits, "<u8")[0])).to_numpy(
                zero_copy_only=False
            )
        ]
        starts = _find_window_starts(words, self.window)
        starts = starts[
            _interval_mask(
                len(words.codes), hit_starts - self.block + 1, hit_starts + 1
            )[starts]
        ]

        high, low = (
            _hash_windows(half[words.codes], self.window)[starts] for half in hashes
        )
        windows = np.empty(len(starts), _WINDOW_DTYPE)
        windows["low"], windows["high"], windows["position"] = (
            low,
            high.astype("<u4"),
            starts,
        )
        windows["doc_id"] = (
            rows["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[words.rows[starts]]
        )
        is_first = _first_occurrence_mask(windows, np.lexsort((high, low)))
        # Later occurrences within the shard are known duplicates; a negative address routes them back to the shard.
        local_duplicates = _pack_messages(
            sender,
            np.full(np.count_nonzero(~is_first), -1 - sender),
            windows["position"][~is_first],
        )
        return pa.concat_tables(
            [
                _pack_messages(sender, self._bucket(high[is_first]), windows[is_first]),
                local_duplicates,
            ]
        )

    def cut(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge duplicate windows into maximal spans and remove those spans from the texts."""
        rows = _sort_shard(shard)
        data, text_offsets = get_bytes_and_offsets(rows["text"])
        word_starts = _find_word_starts(data, text_offsets)
        offsets = np.searchsorted(word_starts, text_offsets)

        starts = np.sort(_unpack_messages(duplicates, "<u4")[0]).astype(np.int64)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        boundaries = np.flatnonzero(
            (np.diff(starts, prepend=0) > self.window)
            | (np.diff(row_indices, prepend=-1) > 0)
        )
        row_indices = row_indices[boundaries]
        span_starts = starts[boundaries]
        span_stops = np.maximum.reduceat(starts, boundaries) + self.window
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))

        byte_starts = word_starts[span_starts]
        byte_stops = np.minimum(
            np.append(word_starts, len(data))[span_stops], text_offsets[row_indices + 1]
        )
        retained_bytes = np.concatenate(
            [
                data[start:stop]
                for start, stop in zip([0, *byte_stops], [*byte_starts, len(data)])
            ]
        )
        texts = to_binary_array(
            retained_bytes,
            text_offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
        ).view(pa.string())
        spans = pa.StructArray.from_arrays(
            [span_starts - offsets[row_indices], span_stops - span_starts],
            ["start", "length"],
        )
        return pa.table(
            {
                "text": pc.if_else(rows["text"].is_valid(), texts, None),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(
                    lengths_to_offsets(span_stops - span_starts)[span_offsets]
                ),
                "repeats": pa.ListArray.from_arrays(span_offsets, spans),
                "row": rows["row"],
            }
        )

    def _blocks(
        self, words: EncodedWords, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling block's position and key. Key layout, high to low: bucket, 30 hash bits, flag bits."""
        starts = _find_window_starts(words, self.block)
        block_hashes = _hash_windows(hashes[0][words.codes], self.block)[starts]
        return (
            starts,
            self._bucket(block_hashes) << 32
            | block_hashes.astype("<u4") >> _FLAG_BITS << _FLAG_BITS,
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.buckets >> 32


def _find_repeated_anchors(mail: pa.Table) -> pa.Table:
    """Return, for each shard, the keys of its blocks that are an anchor in any document and occur more than once."""
    bucket = mail["address"][0].as_py()
    probes, senders = _unpack_messages(mail, "<u4")
    sorted_records = np.sort(probes.astype(np.uint64) << 32 | senders.astype(np.uint64))
    probes = sorted_records >> 32
    run_starts = find_run_starts(probes >> _FLAG_BITS)
    flags = np.bitwise_or.reduceat(probes, run_starts)
    run_lengths = np.diff(run_starts, append=len(probes))
    is_hit = np.repeat(
        (flags & _ANCHOR > 0) & ((flags & _TWICE > 0) | (run_lengths > 1)), run_lengths
    )
    keys = bucket << 32 | probes[is_hit] >> _FLAG_BITS << _FLAG_BITS
    return _pack_messages(bucket, sorted_records[is_hit].astype("<u4"), keys)


def _find_duplicate_windows(mail: pa.Table) -> pa.Table:
    """Return, for each shard, the positions of its windows that duplicate an earlier window."""
    bucket = mail["address"][0].as_py()
    if bucket < 0:
        positions, senders = _unpack_messages(mail, "<u4")
        return _pack_messages(bucket, senders, positions)
    windows, senders = _unpack_messages(mail.sort_by("sender"), _WINDOW_DTYPE)
    is_duplicate = ~_first_occurrence_mask(
        windows, np.lexsort((windows["doc_id"], windows["high"], windows["low"]))
    )
    return _pack_messages(
        bucket, senders[is_duplicate], windows["position"][is_duplicate]
    )


def _pack_messages(sender: int, addresses: np.ndarray, records: np.ndarray) -> pa.Table:
    """Return one row per destination address, with its records packed into a single binary value."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int32)
    starts = find_run_starts(addresses)
    packed = to_binary_array(records[order], np.append(starts, len(order)))
    return pa.table(
        {
            "address": addresses[starts],
            "sender": np.full(len(starts), sender, np.int32),
            "records": packed,
        }
    )


def _unpack_messages(
    mail: pa.Table, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of records and their senders."""
    data, offsets = get_bytes_and_offsets(mail["records"].combine_chunks())
    return data.view(dtype), np.repeat(
        mail["sender"].to_numpy(), np.diff(offsets) // np.dtype(dtype).itemsize
    )


def _sort_shard(shard: pa.Table) -> pa.RecordBatch:
    return (
        shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


def _find_window_starts(words: EncodedWords, length: int) -> np.ndarray:
    """Return the start positions of all windows of ``length`` words that fit within a single text."""
    return np.flatnonzero(
        np.arange(len(words.codes)) + length
        <= np.repeat(words.offsets[1:], words.counts)
    )


def _hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a multilinear hash of each sliding window of ``length`` words."""
    window_hashes = np.zeros(max(0, len(word_hashes) - length + 1), np.uint64)
    for offset in range(length):
        window_hashes += word_hashes[offset : offset + len(window_hashes)] * np.uint64(
            xxhash.xxh64_intdigest(b"", offset) | 1
        )
    return window_hashes


def _first_occurrence_mask(windows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return a mask of the first window with each fingerprint. ``order`` must keep equal fingerprints adjacent."""
    is_first = np.zeros(len(windows), bool)
    for field in ("low", "high"):
        is_first[order[find_run_starts(windows[field][order])]] = True
    return is_first


def _interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one interval."""
    start_counts, stop_counts = (
        np.bincount(np.maximum(endpoints, 0), minlength=size + 1)
        for endpoints in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word."""
    follows_boundary = np.append(True, _IS_SPACE[data])
    in_word = ~follows_boundary[1:]
    follows_boundary[text_offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & in_word)
