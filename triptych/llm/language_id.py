"""Word-based language identification with backoff to character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean over its longest known character n-grams, backing off as far as unigrams (Jauhiainen, Linden and Jauhiainen,
"HeLI, a Word-Based Backoff Method for Language Identification", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
    xxhash64,
)

from triptych.llm.documents import document_key, text_or_empty
from triptych.llm.words import (
    CHUNK_BYTES,
    EncodedWords,
    iter_chunks,
    lengths_to_offsets,
)
from triptych.operators.joins import lookup_join
from triptych.operators.ranking import top_k_per_group
from triptych.session import repartition_small_scan
from triptych.sources.scratch import materialize, scratch_scope
from triptych.sources.versions import publish, read_published

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 5
MAX_LANGUAGES = 1_000
# Relative frequency assigned to a feature that was not seen in a language.
FREQUENCY_FLOOR = 1e-8

# Words and n-grams share one table, so words are prefixed with a character that never occurs in an n-gram.
_WORD_MARKER = "="


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Maps each ``feature`` to the ``langs`` it occurs in and its ``gains`` (log frequency relative to the floor)."""

    profile: pa.Table

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 1_000,
        sample_bytes: int = 16 << 20,
    ) -> LanguageModel:
        """Train on a sample of the rows that have a non-null ``lang`` and at least one letter in ``text``.

        Sampling is hash-based and bounds the model size. Each language contributes up to ``docs_per_language`` full
        texts, stopping once it reaches its equal share of ``sample_bytes``. All words and n-grams of the sampled texts
        are retained. Duplicate rows are counted once per occurrence.
        """
        labelled_docs = docs.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        labelled_docs = labelled_docs.select(
            document_key().alias("key"), col("lang").cast("string"), "text"
        )
        with scratch_scope(docs.sparkSession):
            sample = labelled_docs.join(
                broadcast(
                    _sample_training_docs(
                        labelled_docs, docs_per_language, sample_bytes
                    )
                ),
                "key",
                "left_semi",
            )
            words = repartition_small_scan(materialize(sample)).select(
                "lang", explode(split(_normalize_text(), " ")).alias("word")
            )
            counts = materialize(
                _count_features(
                    words.filter("word != ''").groupBy("lang", "word").count()
                )
            )
            totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
            gains = lookup_join(counts, totals, ["lang", "size"]).selectExpr(
                "feature",
                f"struct(lang, float(ln(greatest(count / total / {FREQUENCY_FLOOR}, 1))) AS gain) AS entry",
            )
            entries = gains.groupBy("feature").agg(
                collect_list("entry").alias("entries")
            )
            return cls(
                entries.selectExpr(
                    "feature", "entries.lang AS langs", "entries.gain AS gains"
                ).toArrow()
            )

    @property
    def languages(self) -> list[str]:
        """The model's languages in alphabetical order."""
        return sorted(
            self.profile["langs"].combine_chunks().flatten().unique().to_pylist()
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, based only on each row's full text.

        ``score`` is the predicted language's per-word likelihood, normalized across languages. Ties are broken
        alphabetically. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
        empty. Duplicate rows and null ids are scored normally, other columns pass through, and empty input produces
        empty output.
        """
        languages = self.languages
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(
            _build_scoring_tables(self.profile, languages)
        )
        # Each chunk is scored against all languages at once, so use smaller chunks when there are many languages.
        chunk_bytes = CHUNK_BYTES // (1 + len(languages) // 64)

        def predict(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            indexed_batch = pa.record_batch(
                {"text": texts, "row": np.arange(len(texts))}
            )
            for chunk in iter_chunks([indexed_batch] if languages else [], chunk_bytes):
                words = EncodedWords.of(chunk["text"])
                row_indices = chunk["row"].to_numpy()[words.counts > 0]
                mean_gains = _Scorer(*broadcast_tables.value).mean_gains(words)
                labels[row_indices] = np.array(languages, object)[
                    mean_gains.argmax(axis=0)
                ]
                scores[row_indices] = 1 / np.exp(
                    mean_gains - mean_gains.max(axis=0)
                ).sum(axis=0)
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
            )

        prediction = arrow_udf(predict, "lang string, score double")(_normalize_text())
        return repartition_small_scan(docs).withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a new version under ``path``."""
        publish(spark.createDataFrame(self.profile), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the latest model version from ``path``."""
        return cls(read_published(spark, path).toArrow())


def _normalize_text() -> Column:
    """Lowercase the text and replace everything except letters and their combining marks with spaces."""
    return regexp_replace(
        concat(lit("."), lower(text_or_empty())), r"[^\p{L}\p{M}](?:\P{L}+|(?<! ))", " "
    )


def _sample_training_docs(
    labelled_docs: DataFrame, docs_per_language: int, sample_bytes: int
) -> DataFrame:
    doc_sizes = materialize(
        labelled_docs.selectExpr("key", "lang", "octet_length(text) AS bytes")
    )
    language_counts = materialize(doc_sizes.groupBy("lang").count())
    hash_fraction = F.abs(xxhash64("key") / 2.0**63)
    if (num_languages := language_counts.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} different values, and a model holds at most {MAX_LANGUAGES}"
        )
    # Prefilter by hash so that only about twice the requested number of documents are ranked, even for large languages.
    candidates = lookup_join(doc_sizes, language_counts, "lang").filter(
        hash_fraction * col("count") <= 2 * docs_per_language + 100
    )
    sampled_docs = materialize(
        top_k_per_group(candidates, ["lang"], [hash_fraction], docs_per_language)
    )
    bytes_per_language = sample_bytes / max(1, num_languages)
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("place")
    ) - col("bytes")
    return (
        sampled_docs.withColumn("used", preceding_bytes)
        .filter(col("used") < bytes_per_language)
        .select("key")
    )


def _count_features(word_counts: DataFrame) -> DataFrame:
    """Return ``(lang, size, feature, count)`` for n-grams of space-padded words, and for whole words with size 0."""
    ngram_sizes = range(1, MAX_NGRAM_SIZE + 1)
    ngram_exprs = ", ".join(
        f"regexp_extract_all(concat(' ', word, ' '), '(?=(.{{{size}}})).', 1)"
        for size in ngram_sizes
    )
    features = word_counts.selectExpr(
        "lang",
        "count",
        f"explode(concat(array('{_WORD_MARKER}' || word), {ngram_exprs})) AS feature",
    )
    features = features.selectExpr(
        "*", f"IF(startswith(feature, '{_WORD_MARKER}'), 0, length(feature)) AS size"
    )
    return (
        features.filter("feature != ' '")
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _build_scoring_tables(profile: pa.Table, languages: list[str]) -> tuple:
    langs, gains = (profile[name].combine_chunks() for name in ("langs", "gains"))
    language_indices = pc.index_in(langs.flatten(), pa.array(languages, pa.string()))
    feature_to_index = dict(zip(profile["feature"].to_pylist(), range(len(profile))))
    return (
        len(languages),
        feature_to_index,
        pa.ListArray.from_arrays(
            lengths_to_offsets(langs.value_lengths()), language_indices
        ),
        gains,
    )


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scorer. ``entries`` maps a feature to its row in ``numbers`` (language indices) and ``gains``."""

    languages: int
    entries: dict[str, int]
    numbers: pa.ListArray
    gains: pa.ListArray

    def mean_gains(self, words: EncodedWords) -> np.ndarray:
        """Return the mean word gain per language for each text that has at least one word."""
        features = [
            self._features(word)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        features = pa.array(features, pa.list_(pa.int32()))
        language_indices = self.numbers.take(features.values)
        gains = self.gains.take(features.values)
        word_indices = (
            features.value_parent_indices()
            .take(language_indices.value_parent_indices())
            .to_numpy()
        )
        flat_indices = (
            language_indices.values.to_numpy() * np.int64(len(features)) + word_indices
        )
        gain_sums = np.bincount(
            flat_indices, gains.values, self.languages * len(features)
        ).reshape(self.languages, -1)
        word_gains = gain_sums / np.maximum(features.value_lengths(), 1)
        starts = words.offsets[:-1][words.counts > 0]
        counts = words.counts[words.counts > 0]
        return (
            np.array(
                [
                    np.add.reduceat(language_gains[words.codes], starts)
                    for language_gains in word_gains
                ]
            )
            / counts
        )

    def _features(self, word: str) -> list[int]:
        get_index = self.entries.get
        if (index := get_index(_WORD_MARKER + word)) is not None:
            return [index]
        padded = f" {word} "
        for size in range(MAX_NGRAM_SIZE, 0, -1):
            ngram_indices = [
                get_index(padded[start : start + size])
                for start in range(len(padded) - size + 1)
            ]
            if known_indices := [index for index in ngram_indices if index is not None]:
                return known_indices
        return []
