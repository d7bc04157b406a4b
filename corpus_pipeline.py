"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Nulls, empty texts and duplicate rows are handled as documented by each operator, other
columns pass through unchanged, and an empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from triptych.cli import run_query
from triptych.llm.documents import has_words, unpack_row, pack_row
from triptych.llm.line_dedup import remove_repeated_lines
from triptych.llm.recipe import train_quality_model, read_table, pack_training_documents
from triptych.llm.simhash import drop_near_duplicates
from triptych.llm.substring_dedup import remove_repeats
from triptych.sources.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``data_dir`` and drop documents that score below 0.5."""
    return train_quality_model(spark, data_dir).keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line."""
    return _apply_text_removal(docs, remove_repeated_lines)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (SimHash Hamming distance of at most 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first occurrence."""
    return _apply_text_removal(docs, remove_repeats)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4,096 tokens."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``data_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    with scratch_scope(spark) as persist_result:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, data_dir))
        return persist_result(STAGES[-1][1](spark, docs, data_dir))


def _apply_text_removal(
    docs: DataFrame, removal_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text removal operator, drop documents it strips of all words, and update ``n_chars`` where text changed."""
    cleaned_df = removal_fn(
        docs.select(
            "doc_id", "text", pack_row().withField("text", lit("")).alias("row")
        )
    )
    is_unchanged = col("n_removed") == 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length
        )
    return unpack_row(
        cleaned_df.filter(is_unchanged | has_words(col("text"))), **column_updates
    )


if __name__ == "__main__":
    run_query("corpus_pipeline", {"run": run})
