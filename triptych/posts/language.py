"""Naive Bayes language detection over the letter trigrams of full texts, trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, log1p, make_valid_utf8

from triptych.functions.trigrams import iter_text_chunks, extract_letter_trigrams
from triptych.operators.joins import lookup_join
from triptych.session import repartition_small_scan
from triptych.sources.scratch import materialize
from triptych.sources.versions import publish, read_published

NO_TEXT = "nan"
UNDETERMINED = "und"

# Maximum number of 4-byte weights in the broadcast matrix of languages by hash slots.
MAX_WEIGHTS = 1 << 24

# Smoothing: the relative frequency assumed for a trigram never observed in a language.
_UNSEEN_SHARE = 1e-6
# Weights are fixed-point integers with this many units per nat, so sums are exact and equal texts score equally.
_WEIGHT_SCALE = 1000
_MIN_KNOWN_SHARE = 0.25
# Modulus and multiplier for hashing trigrams to slots, small enough for their product to fit in 63 bits.
_PRIME, _MULTIPLIER = 2_654_435_761, 1_640_531_527


def labelled_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that have a language label and non-empty text."""
    return documents.where("lang IS NOT NULL AND text != ''")


class LanguageDetector:
    """Detects the language of a text column using a ``profile`` of ``(slot, lang, weight)`` rows."""

    def __init__(self, profile: DataFrame) -> None:
        self.profile = profile

    @classmethod
    def fit(cls, documents: DataFrame) -> LanguageDetector:
        """Train a detector on the ``text`` and ``lang`` of all labelled documents.

        There is no minimum trigram frequency. Hashing trigrams to a fixed number of slots bounds the profile size.
        """
        texts = repartition_small_scan(
            labelled_documents(documents).selectExpr(
                "lang", "make_valid_utf8(text) AS text"
            )
        )
        partial_counts = texts.mapInArrow(
            _count_trigrams, "lang string, trigram bigint, seen bigint"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "trigram").agg(F.sum("seen").alias("seen"))
        )
        totals = counts.groupBy("lang").agg(F.sum("seen").alias("total"))
        weight = ceil(
            log1p(col("seen") / col("total") / _UNSEEN_SHARE) * _WEIGHT_SCALE
        ).cast("int")
        grouped_by_slot = counts.groupBy(
            "lang", _hash_trigrams(col("trigram"), totals.count()).alias("slot")
        )
        slot_counts = lookup_join(
            grouped_by_slot.agg(F.sum("seen").alias("seen")), totals, "lang"
        )
        return cls(slot_counts.select("slot", "lang", weight.alias("weight")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageDetector:
        """Load the latest detector saved to ``path``."""
        return cls(read_published(spark, path))

    def save(self, path: str) -> LanguageDetector:
        """Save the profile and return a detector backed by the saved data."""
        return LanguageDetector(publish(self.profile, path))

    def language(self, text_column: str) -> Column:
        """Detect each text's language code: ``nan`` for null or empty text, ``und`` if too few trigrams are known."""
        broadcast_table = self._table

        def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                codes = [
                    _classify(chunk, *broadcast_table.value)
                    for chunk in iter_text_chunks(texts)
                ]
                yield pc.if_else(
                    pc.equal(texts.fill_null(""), ""), NO_TEXT, pa.concat_arrays(codes)
                )

        return arrow_udf(detect, "string")(make_valid_utf8(text_column))

    @cached_property
    def _table(self) -> Broadcast:
        profile = self.profile.toArrow()
        slots, slot_indices = np.unique(profile["slot"].to_numpy(), return_inverse=True)
        languages, language_indices = np.unique(
            profile["lang"].to_numpy(), return_inverse=True
        )
        if len(slots) * len(languages) > MAX_WEIGHTS:
            raise ValueError(
                f"the profile is too large to broadcast; fit() keeps it within {MAX_WEIGHTS} weights"
            )
        weights = np.zeros((len(languages), len(slots)), np.int32)
        weights[language_indices, slot_indices] = profile["weight"].to_numpy()
        return self.profile.sparkSession.sparkContext.broadcast(
            (pd.Index(slots), languages.tolist(), weights)
        )


def holdout_predictions(documents: DataFrame, is_holdout: Column) -> DataFrame:
    """Add ``predicted_lang`` to the labelled holdout documents, using a detector trained on the rest."""
    detector = LanguageDetector.fit(documents.where(~is_holdout))
    holdout = repartition_small_scan(labelled_documents(documents).where(is_holdout))
    return holdout.withColumn("predicted_lang", detector.language("text"))


def _hash_trigrams(
    trigrams: Column | np.ndarray, num_languages: int
) -> Column | np.ndarray:
    return (
        trigrams
        % _PRIME
        * _MULTIPLIER
        % _PRIME
        % (MAX_WEIGHTS // max(num_languages, 1))
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunk_counts = [
                pc.value_counts(extract_letter_trigrams(chunk)[0])
                for chunk in iter_text_chunks(texts)
            ]
            grouped = pa.Table.from_struct_array(
                pa.concat_arrays(chunk_counts)
            ).group_by("values", use_threads=False)
            counts = grouped.aggregate([("counts", "sum")])
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "trigram": counts["values"],
                "seen": counts["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _classify(
    texts: pa.Array, used_slots: pd.Index, languages: list[str], weights: np.ndarray
) -> pa.Array:
    trigrams, trigram_counts = extract_letter_trigrams(texts)
    slot_indices = used_slots.get_indexer(_hash_trigrams(trigrams, len(languages)))
    known_positions = np.flatnonzero(slot_indices >= 0)
    offsets = np.searchsorted(
        known_positions, np.cumsum(trigram_counts) - trigram_counts
    )
    known_counts = np.diff(offsets, append=len(known_positions))

    language_indices = np.full(len(texts), len(languages))
    if len(known_positions):
        scores = np.add.reduceat(
            weights.take(slot_indices[known_positions], axis=1),
            offsets[known_counts > 0],
            axis=1,
            dtype=np.int64,
        )
        language_indices[known_counts > 0] = scores.argmax(axis=0)
    language_indices[known_counts <= trigram_counts * _MIN_KNOWN_SHARE] = len(languages)
    return pa.array([*languages, UNDETERMINED]).take(language_indices)
