"""SentencePiece encoding using a lattice built with joins, and the corresponding decoding.

Texts are split into words at boundaries that no piece can span. The substrings of each distinct word are joined to
the piece table, the matches are aggregated into a per-word lattice, and the Viterbi algorithm selects the best path.

For a unigram model, a path's weight is the sum of its scores. BPE scores are merge ranks and cannot be meaningfully
summed, so a path's weight is instead the list of merge priorities within its pieces, compared from highest to lowest.
Greedy merging selects the same path as this comparison, so both model types match the SentencePiece library's ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from triptych.llm.documents import document_key, unpack_row, text_or_empty, pack_row
from triptych.llm.piece_model import SPACE_MARKER, IDENTITY_NORMALIZER_SPEC, PieceModel
from triptych.llm.words import (
    EncodedWords,
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from triptych.operators.joins import lookup_join
from triptych.session import create_small_dataframe, task_count, repartition_small_scan
from triptych.sources.scratch import materialize, scratch_scope

MAX_WORD_LENGTH = 256
MAX_BROADCAST_WORDS = 1 << 19

_BROADCAST_WORD_BYTES = 32
_CHUNK_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 128
_MIN_WORDS_PER_TASK = 2_000
_MAX_WORDS_PER_TASK = 25_000
# Subtracted from the lowest piece score to score unknown characters in a unigram model.
_UNKNOWN_PENALTY = 10.0


def encode(
    docs: DataFrame, model: PieceModel, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of the full text, replacing any existing column of that name.

    Null and empty texts produce no ids. Unknown characters fall back to byte pieces, or to the unknown id if the model
    has none. Ties between paths are broken in favor of the longer last piece. Duplicate rows and rows with null ids
    are encoded normally, other columns are preserved, and empty input returns an empty result.

    The ids of up to ``max_broadcast_words`` of the most frequent short words are broadcast. Other words are joined to
    their documents, so this limit only affects performance. Words longer than ``MAX_WORD_LENGTH`` characters are
    segmented within the task by the SentencePiece library, since their lattices would form unbounded groups.
    """
    spark = docs.sparkSession
    splitter = _WordSplitter.of(spark, model)
    texts = repartition_small_scan(
        docs.select(document_key().alias("key"), text_or_empty())
    )
    with scratch_scope(spark) as materialize_result:
        partial_counts = texts.mapInArrow(
            splitter.count_words, "word string, count bigint"
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        lexicon = materialize(segment_words(word_counts, model))
        frequent_bc = spark.sparkContext.broadcast(
            _collect_frequent_words(lexicon, max_broadcast_words)
        )

        def extract_rare_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                splitter.rare_words(chunk, frequent_bc.value)
                for chunk in iter_chunks(batches, _CHUNK_BYTES)
            )

        rare_words = texts.mapInArrow(
            extract_rare_words,
            texts.drop("text").schema.add("place", "integer").add("word", "string"),
        )
        matches_by_doc = lookup_join(
            rare_words, lexicon.drop("count"), "word", "inner"
        ).groupBy("key")
        rare_ids_df = materialize_result(
            matches_by_doc.agg(
                expr("sort_array(collect_set((place, ids))).ids AS rare")
            )
        )

    def assemble_ids(texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch({"text": texts, "rare": rare_ids})], _CHUNK_BYTES
        )
        return pa.concat_arrays(
            [splitter.assemble(chunk, frequent_bc.value) for chunk in chunks]
        )

    joined = lookup_join(
        docs.select(document_key().alias("key"), pack_row()), rare_ids_df, "key"
    ).select("row", "row.text", "rare")
    ids = arrow_udf(assemble_ids, "array<int>")(text_or_empty(), "rare")
    return unpack_row(joined.select("row", ids.alias("ids")), ids=col("ids"))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text, skipping control and out-of-vocabulary ids. Null input returns null.

    The result is the normalized text, with literal space markers converted to spaces. Byte pieces that form invalid
    UTF-8 are decoded as replacement characters.
    """
    surfaces = pa.array([*model.surfaces, b""], pa.large_binary())
    has_space_prefix = np.zeros(len(surfaces), bool)
    has_space_prefix[
        [
            piece_id
            for piece, piece_id in model.ids.items()
            if model.adds_space and piece.startswith(" ")
        ]
    ] = True

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        flat_ids = np.minimum(
            np.append(flat_ids, -1).view(np.uint64), len(surfaces) - 1
        )
        data, starts = get_bytes_and_offsets(surfaces.take(flat_ids))
        decoded = to_binary_array(data, starts[offsets])
        first_nonempty = (
            np.minimum(
                np.searchsorted(starts, starts[offsets[:-1]], "right"), len(flat_ids)
            )
            - 1
        )
        decoded = pc.if_else(
            has_space_prefix[flat_ids[first_nonempty]],
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def decode_in_batches(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                decode_batch(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    return make_valid_utf8(arrow_udf(decode_in_batches, "binary")(ids).cast("string"))


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with each word's best segmentation. ``word`` values must be distinct and non-empty."""
    char_pieces = [piece for piece in model.ids if len(piece) == 1]
    constants = {
        "letters": "".join(char_pieces),
        "letter_ids": np.array([-1, *map(model.ids.get, char_pieces)], np.int32),
        "letter_scores": np.array(
            [
                min(model.scores.values()) - _UNKNOWN_PENALTY,
                *map(model.scores.get, char_pieces),
            ]
        ),
    }
    if model.is_bpe:
        weights = model.merge_priorities()
        weight_type = "array<int>"
        initial_weight = "array()"
        merges = "array(best[edge.start].weight, transform(edge.weight, priority -> priority - edge.start))"
        weight_via_edge = f"sort_array(flatten({merges}), false)"
        weight_via_char = "best[stop - 1].weight"
    else:
        weights = model.scores
        weight_type = "double"
        initial_weight = "0"
        weight_via_edge = "best[edge.start].weight + edge.weight"
        weight_via_char = "best[stop - 1].weight + letter_scores[instr(letters, substring(word, stop, 1))]"

    # Every position has a single-character edge, so those edges are implicit and use the negated position as their id.
    # Inside a lambda, flatten concatenates arrays much faster than concat does.
    viterbi_expr = f"""
        aggregate(
            sequence(1, length(word)),
            array(struct(CAST({initial_weight} AS {weight_type}) AS weight, 0 AS span, 0 AS id)),
            (best, stop) -> flatten(array(best, array(aggregate(
                filter(edges, edge -> edge.stop = stop),
                struct({weight_via_char} AS weight, 1 AS span, -stop AS id),
                (top, edge) -> greatest(top, struct({weight_via_edge} AS weight, stop - edge.start AS span, edge.id)))))),
            best -> aggregate(
                best,
                struct(length(word) AS stop, CAST(array() AS array<int>) AS path),
                (back, _) -> IF(back.stop = 0, back, struct(
                    back.stop - best[back.stop].span AS stop,
                    flatten(array(array(best[back.stop].id), back.path)) AS path)),
                back -> back.path))"""
    lattices = _build_lattices(words, model, weights, weight_type).withColumns(
        {name: lit(v) for name, v in constants.items()}
    )
    return lattices.selectExpr(
        *words.columns,
        f"flatten(transform({viterbi_expr}, id -> {_expand_path_id_expr(model)})) AS ids",
    )


def _build_lattices(
    words: DataFrame, model: PieceModel, weights: dict, weight_type: str
) -> DataFrame:
    """Add an ``edges`` column with the span, id and weight of each multi-character piece found in the word."""
    spark = words.sparkSession
    piece_rows = [
        (piece, model.ids[piece], weight)
        for piece, weight in weights.items()
        if len(piece) > 1
    ]
    pieces = broadcast(
        create_small_dataframe(
            spark, piece_rows, f"piece string, id int, weight {weight_type}"
        )
    )
    # Repartition by word before exploding so that the edges are aggregated without a shuffle.
    num_partitions = task_count(
        spark, words.count(), _MIN_WORDS_PER_TASK, _MAX_WORDS_PER_TASK
    )
    return (
        words.repartition(num_partitions, "word")
        .selectExpr("*", "greatest(length(word), 2) AS size")
        .selectExpr("*", "explode(sequence(0, size - 2)) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(start + 2, least(start + {max(2, *map(len, weights))}, size))) AS stop",
        )
        .join(pieces, expr("substring(word, start + 1, stop - start) = piece"), "left")
        .filter("id IS NOT NULL OR stop = 2")
        .groupBy(*words.columns)
        .agg(
            expr(
                "collect_list(IF(id IS NULL, NULL, struct(start, stop, id, weight))) AS edges"
            )
        )
    )


def _expand_path_id_expr(model: PieceModel) -> str:
    """Build SQL that expands a path ``id`` to piece ids, resolving negative ids to a character or its fallback."""
    char_expr = "substring(word, -id, 1)"
    fallback = f"array({model.unknown_id})"
    if model.byte_ids:
        hex_bytes = f"regexp_extract_all(hex({char_expr}), '..', 0)"
        fallback = f"transform({hex_bytes}, byte -> array{tuple(model.byte_ids)}[int(conv(byte, 16, 10))])"
    char_index = f"instr(letters, {char_expr})"
    return f"CASE WHEN id >= 0 THEN array(id) WHEN {char_index} > 0 THEN array(letter_ids[{char_index}]) ELSE {fallback} END"


def _collect_frequent_words(lexicon: DataFrame, max_words: int) -> pa.Table:
    """Collect ``(word, ids)`` for short words above the lowest frequency cutoff that yields at most ``max_words``."""
    short_words = lexicon.filter(octet_length("word") <= _BROADCAST_WORD_BYTES)
    # Bucket counts on a log scale so that the histogram has at most a few hundred rows.
    short_words = short_words.withColumn("level", floor(4 * log2("count")))
    histogram = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    excluded_levels = [
        level
        for (level, _), total in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if total > max_words
    ]
    return (
        short_words.filter(col("level") > max(excluded_levels, default=-1))
        .select("word", "ids")
        .toArrow()
        .combine_chunks()
    )


def _lookup_word_indices(frequent_words: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's row index in ``frequent_words``, or -1. The hash table is built on the smaller side."""
    vocab_indices = pc.index_in(frequent_words["word"], vocabulary).combine_chunks()
    row_indices = np.full(len(vocabulary), -1, np.int32)
    row_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        vocab_indices.is_valid()
    )
    return row_indices


@dataclass(frozen=True, eq=False)
class _WordSplitter:
    """Splits texts into words on the executors, consistently across all three passes."""

    serialized: Broadcast
    breaks: np.ndarray
    adds_space: bool
    rewrites_text: bool
    unknown_id: int

    @classmethod
    def of(cls, spark: SparkSession, model: PieceModel) -> _WordSplitter:
        serialized = spark.sparkContext.broadcast(model.serialized)
        return cls(
            serialized,
            model.word_breaks(),
            model.adds_space,
            model.rewrites_text,
            model.unknown_id,
        )

    def count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-chunk word counts, excluding words that are too long for a lattice."""
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            words, is_long = self._words(chunk)
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            ).filter(~is_long)

    def rare_words(
        self, chunk: pa.RecordBatch, frequent_words: pa.Table
    ) -> pa.RecordBatch:
        """Return each word occurrence that needs a lexicon join, with its position in the text as ``place``."""
        words, is_long = self._words(chunk)
        positions = np.flatnonzero(
            (
                (_lookup_word_indices(frequent_words, words.vocabulary) < 0) & ~is_long
            ).take(words.codes)
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        rare_words = words.vocabulary.take(words.codes[positions])
        doc_positions = (positions - words.offsets[rows]).astype(np.int32)
        return pa.record_batch(
            {"key": chunk["key"].take(rows), "place": doc_positions, "word": rare_words}
        )

    def assemble(self, chunk: pa.RecordBatch, frequent_words: pa.Table) -> pa.Array:
        """Assemble the piece ids of each text, reading the ids of rare words from the ``rare`` column."""
        words, is_long = self._words(chunk)
        id_sources = [
            frequent_words["ids"].combine_chunks(),
            self._segmented(words.vocabulary.filter(is_long)),
        ]
        indices = _lookup_word_indices(frequent_words, words.vocabulary)
        indices[is_long] = len(id_sources[0]) + np.arange(len(id_sources[1]))
        indices = indices.take(words.codes)
        rare_ids = chunk["rare"].flatten()
        indices[indices < 0] = sum(map(len, id_sources)) + np.arange(len(rare_ids))

        ids_per_word = pa.concat_arrays(
            [
                id_lists.cast(pa.list_(pa.int32()))
                for id_lists in (*id_sources, rare_ids)
            ]
        ).take(indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[words.offsets]
        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_positions = np.flatnonzero(ids == self.unknown_id)
        if len(
            duplicates := np.setdiff1d(
                unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
            )
        ):
            ids = np.delete(ids, duplicates)
            offsets = offsets - np.searchsorted(duplicates, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def _words(self, chunk: pa.RecordBatch) -> tuple[EncodedWords, np.ndarray]:
        """Return the words of the normalized texts and a mask of vocabulary entries too long for a lattice."""
        data, offsets = get_bytes_and_offsets(self._normalized(chunk["text"]))
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in (0, 1):
            byte_pairs = data[start : len(data) - (len(data) - start) % 2].view("<u2")
            is_boundary[start + 1 : -1 : 2] = self.breaks.take(byte_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_lists = pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets),
            to_binary_array(data, boundaries).view(pa.string()),
        )
        words = EncodedWords.of_lists(word_lists)
        return words, pc.utf8_length(words.vocabulary).to_numpy() > MAX_WORD_LENGTH

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.rewrites_text:
            processor = SentencePieceProcessor(model_proto=self.serialized.value)
            texts = pa.array(
                [processor.normalize(text) for text in texts.to_pylist()], pa.string()
            )
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring_regex(texts, SPACE_MARKER, " ")

    def _segmented(self, long_words: pa.Array) -> pa.Array:
        if not len(long_words):
            return pa.array([], pa.list_(pa.int32()))
        processor = SentencePieceProcessor(
            model_proto=self.serialized.value + IDENTITY_NORMALIZER_SPEC
        )
        return pa.array(
            processor.encode(long_words.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )
