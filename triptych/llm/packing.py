"""Tokenize documents and pack them into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full windows and a remainder. Segments are assigned, longest
first, to the sequence with the least remaining capacity that fits them (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Segments are hash-partitioned into groups of thousands that are packed independently, at a
cost of about one partially filled sequence per group. Token ids are serialized as little-endian uint32 values.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from triptych.llm.documents import estimate_shard_count, text_or_empty
from triptych.llm.words import (
    EncodedWords,
    to_binary_array,
    iter_chunks,
    get_bytes_and_offsets,
)
from triptych.session import repartition_small_scan

GROUP_BYTES = 8 << 20
MAX_CACHED_WORDS = 1 << 20

_CACHED_WORD_BYTES = 64
_ID_BYTES = 4
_TEXT_BATCH_SIZE = 256
_TIE_BREAKERS = ("doc_id", "start", "doc_tokens", "ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Run :func:`tokenize` and then :func:`pack_tokens`, in groups of about ``GROUP_BYTES`` of text."""
    return pack_tokens(
        tokenize(docs, tokenizer_file, eos_id, by_word),
        window,
        estimate_shard_count(docs, GROUP_BYTES),
    )


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Encode each full text with a ``tokenizers`` file and append ``eos_id``, returning ``(doc_id, ids)`` per row.

    A null or empty text yields only ``eos_id``; other columns are ignored. Set ``by_word`` if the tokenizer discards
    whitespace and encodes words independently. Each worker then caches word encodings, which is many times faster.
    """
    # Python workers retain broadcast values between tasks, so the word encoding cache is reused as well.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_text("utf-8"), {})
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, cache = broadcast_state.value
        tokenizer = None
        for chunk in iter_chunks(batches):
            tokenizer = tokenizer or _load_untruncated_tokenizer(tokenizer_json)
            if by_word:
                ids = _encode_by_word(tokenizer, cache, chunk["text"])
            else:
                ids = pa.array(
                    _encode(tokenizer, chunk["text"].to_pylist()), pa.binary()
                )
            ids_with_eos = pc.binary_join_element_wise(ids, pack("<I", eos_id), b"")
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})

    texts = repartition_small_scan(
        docs.select(col("doc_id").cast("bigint"), text_or_empty())
    )
    return texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")


def pack_tokens(tokens: DataFrame, window: int, groups: int) -> DataFrame:
    """Pack ``(doc_id, ids)`` rows into sequences of at most ``window`` tokens, placing each token exactly once.

    Returns one row per segment: ``doc_id``, ``start`` within the document, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence (segments are contiguous from 0). Sequence ids are unique but may
    have gaps. Ties are broken by id and content, so task retries are deterministic. Duplicate rows and null document
    ids are packed normally. Rows without tokens produce no segments, and empty input produces empty output.
    """
    nonempty_docs = tokens.selectExpr(
        "doc_id", "ids", f"length(ids) DIV {_ID_BYTES} AS doc_tokens"
    ).filter("doc_tokens > 0")
    segments = nonempty_docs.selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {window})) AS start"
    ).selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {window}) AS length",
        f"substring(ids, int(start * {_ID_BYTES} + 1), {window * _ID_BYTES}) AS ids",
        "doc_tokens",
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), *((name, "ascending") for name in _TIE_BREAKERS)]
        )
        sequence_indices, offsets = best_fit(table["length"].to_pylist(), window)
        sequence_ids = pa.array(sequence_indices * groups + table["group"][0].as_py())
        return (
            table.drop_columns("group")
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", [offsets])
        )

    segments_with_group = segments.withColumn(
        "group", pmod(xxhash64("doc_id", "start", "ids"), groups)
    )
    schema = (
        segments.schema.toNullable().add("sequence_id", "long").add("offset", "long")
    )
    return segments_with_group.groupBy("group").applyInArrow(pack_group, schema)


def assemble_sequences(segments: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return ``n_tokens``, the segment start ``offsets`` and the padded ``ids`` for each ``sequence_id``.

    Sequences are padded to ``window`` unless their length is a power of two, which already batches efficiently.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    target_bytes = expr(
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {window}) * {_ID_BYTES})"
    )
    padded_ids = rpad(concatenated_ids, target_bytes, lit(pack("<I", pad_id)))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def best_fit(lengths: list[int], window: int) -> np.ndarray:
    """Best-fit pack ``lengths`` in the given order, returning a two-row array of sequence indices and offsets."""
    capacity_index = _SequenceCapacityIndex(window)
    placements = []
    num_sequences = 0
    for length in lengths:
        sequence_index, capacity = capacity_index.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences += capacity == window
        placements.append((sequence_index, window - capacity))
        if capacity > length:
            capacity_index.add(sequence_index, capacity - length)
    return np.array(placements, np.int64).reshape(-1, 2).T


class _SequenceCapacityIndex:
    """Indexes sequences by remaining capacity. A segment tree stores the maximum available capacity in each range."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def add(self, sequence_index: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence_index)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._leaves
        sequence_index = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_index, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def _load_untruncated_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        pack(f"<{len(encoding)}I", *encoding.ids)
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXT_BATCH_SIZE], add_special_tokens=False
        )
    ]


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], texts: pa.Array
) -> pa.Array:
    words = EncodedWords.of(texts)
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    encodings = list(map(cache.get, vocabulary))
    cache_misses = [index for index, ids in enumerate(encodings) if ids is None]
    for index, word, ids in zip(
        cache_misses,
        vocabulary[cache_misses],
        _encode(tokenizer, list(map(bytes.decode, vocabulary[cache_misses]))),
    ):
        encodings[index] = ids
        if len(cache) < MAX_CACHED_WORDS and len(word) <= _CACHED_WORD_BYTES:
            cache[word] = ids
    data, offsets = get_bytes_and_offsets(
        pa.array(encodings, pa.large_binary()).take(words.codes)
    )
    return to_binary_array(data, offsets[words.offsets])
