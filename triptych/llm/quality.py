"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

N-grams are extracted from lowercased words and from word shapes, which encode a word's character classes and whether
it repeats the previous word. Shapes let the model detect low-quality text made up of words unseen in training.

Shards of the training set run the per-coordinate updates of McMahan et al., "Ad Click Prediction: a View from the
Trenches" (2013), in parallel, and their optimizer states are averaged after each epoch.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, expr, struct, xxhash64

from triptych.llm.documents import text_or_empty
from triptych.llm.words import (
    HASH_MULTIPLIER,
    EncodedWords,
    iter_chunks,
    get_bytes_and_offsets,
    find_run_starts,
)
from triptych.operators.sums import sum_over_partitions
from triptych.session import repartition_small_scan
from triptych.sources.scratch import materialize, scratch_scope
from triptych.sources.versions import publish, read_published

EXAMPLES_PER_SHARD = 4_000

# Byte classes used for word shapes. Any other byte, such as part of an accented letter, is treated as lowercase.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)


@dataclass(frozen=True)
class QualityConfig:
    """Feature and training hyperparameters. N-grams up to ``max_order`` are hashed to ``hash_bits`` bits.

    Training uses at most ``max_examples`` labelled ids, sampled by hash. ``alpha`` and ``beta`` set the learning
    rates, and ``l1`` and ``l2`` the regularization. The model depends on these and the data, not on the cluster.
    """

    max_order: int = 2
    hash_bits: int = 18
    max_examples: int = 50_000
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per hash bucket. Bucket 0 also holds the bias."""

    config: QualityConfig
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
    ) -> QualityModel:
        """Train on the full text of documents that have a ``(doc_id, label)`` row with a label of 0 or 1.

        Null ids and other label values are skipped. Multiple labels for an id are averaged, and every row with that
        id is a training example. If there are no examples, all weights are 0.
        """
        state = np.zeros((2, 1 << config.hash_bits), np.float32)
        with scratch_scope(docs.sparkSession):
            sampled_labels = materialize(
                _sample_labels(docs, labels, config.max_examples)
            )
            num_shards = max(1, math.ceil(sampled_labels.count() / EXAMPLES_PER_SHARD))
            examples = (
                docs.select("doc_id", "text")
                .join(broadcast(sampled_labels), "doc_id")
                .repartitionById(num_shards, expr(f"int(pmod(ticket, {num_shards}))"))
                .sortWithinPartitions("ticket", "text")
                .select(text_or_empty(), "label")
                .persist()
            )
            try:
                for _ in range(config.epochs):
                    state = (
                        state + _sum_shard_updates(examples, state, config) / num_shards
                    )
            finally:
                examples.unpersist()
        return cls(config, _compute_ftrl_weights(*state, config))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

        The score depends only on the full text, so duplicate rows score equally and null ids have no effect. Null and
        empty texts are scored on the bias alone. Other columns are preserved, and empty input returns an empty result.
        """
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        config = self.config

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = []
            for chunk in iter_chunks([pa.record_batch({"text": texts})]):
                offsets, indices, values = _features(chunk["text"], config)
                margins += np.add.reduceat(
                    weights_bc.value[indices] * values, offsets[:-1]
                ).tolist()
            return pa.array(_sigmoid(np.array(margins)))

        return repartition_small_scan(docs).withColumn(
            "score", arrow_udf(predict_proba, "double")(text_or_empty())
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose :meth:`score` is at least ``threshold``, leaving all columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.filter(col("score") >= threshold).select("row.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model as a new version in ``folder``."""
        publish(
            spark.createDataFrame(
                pa.Table.from_pylist([asdict(self.config) | {"weights": self.weights}])
            ),
            folder,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load the latest model version from ``folder``."""
        record = read_published(spark, folder).toArrow().to_pylist()[0]
        weights = np.array(record.pop("weights"), np.float32)
        return cls(QualityConfig(**record), weights)


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return (
        matched_labels.withColumn("ticket", xxhash64("doc_id"))
        .orderBy("ticket")
        .limit(max_examples)
    )


def _sum_shard_updates(
    examples: DataFrame, state: np.ndarray, config: QualityConfig
) -> np.ndarray:
    """Train each shard for one epoch and return the sum of the optimizer state deltas."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        z, n = local_state = state_bc.value.astype(
            np.float64
        )  # FTRL accumulators, named as in the paper.
        for chunk in iter_chunks(batches):
            offsets, all_indices, all_values = _features(chunk["text"], config)
            for (start, stop), label in zip(
                pairwise(offsets), chunk["label"].to_pylist()
            ):
                indices = all_indices[start:stop]
                values = all_values[start:stop]
                z_old, n_old = z[indices], n[indices]
                weights = _compute_ftrl_weights(z_old, n_old, config)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[indices] = n_new = n_old + np.square(gradient)
                z[indices] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights
                )
        return (local_state - state_bc.value).ravel()

    total_delta = sum_over_partitions(examples, train_shard, np.float32)
    state_bc.destroy()
    return (
        total_delta.reshape(state.shape) if len(total_delta) else np.zeros_like(state)
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: QualityConfig
) -> np.ndarray:
    """Compute FTRL weights from each feature's adjusted gradient sum ``z`` and sum of squared gradients ``n``."""
    soft_thresholded = np.clip(z, -config.l1, config.l1) - z
    return soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _features(
    texts: pa.Array, config: QualityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features as CSR offsets, indices and values. Each value is sqrt(feature count / word count)."""
    words = EncodedWords.of(texts)
    bits = config.hash_bits
    lowercased = EncodedWords(
        pc.utf8_lower(words.vocabulary), words.codes, words.offsets
    )
    rows = words.rows.astype(np.uint64) << bits
    packed_keys = [np.arange(len(texts), dtype=np.uint64) << bits]
    for tokens in (lowercased.hashes()[0][words.codes], _compute_word_shapes(words)):
        ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(min(config.max_order, len(tokens))):
            ngram_hashes = (
                (ngram_hashes ^ ngram_hashes >> 29)[:-1] + tokens[offset:]
            ) * HASH_MULTIPLIER
            packed_keys.append(
                (rows[offset:] | ngram_hashes >> 64 - bits)[
                    rows[offset:] == rows[: len(ngram_hashes)]
                ]
            )

    packed_keys = np.sort(np.concatenate(packed_keys)).view(np.int64)
    starts = find_run_starts(packed_keys)
    rows = packed_keys[starts] >> bits
    indices = packed_keys[starts] & (1 << bits) - 1
    values = np.sqrt(
        np.diff(starts, append=len(packed_keys)) / np.maximum(words.counts, 1)[rows]
    )
    values[indices == 0] = 1
    return np.append(find_run_starts(rows), len(rows)), indices, values


def _compute_word_shapes(words: EncodedWords) -> np.ndarray:
    """Return a bitmask of each word's byte classes, plus a bit set if it repeats the previous word in its text."""
    class_masks = np.ones(256, np.uint64)
    for bit, chars in enumerate(_BYTE_CLASSES):
        class_masks[list(chars.encode())] = 1 << bit
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    return (
        np.bitwise_or.reduceat(class_masks[data], offsets[:-1])[words.codes] << 1
        | is_repeat
    )
