"""Queries that run each corpus operator with production settings on a full table in a data directory.

Queries that can be expressed in SQL have a ``.sql`` file of the same name next to this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    trim,
)

from triptych.llm import pieces, recipe
from triptych.llm.documents import collapse_whitespace, text_or_empty
from triptych.llm.embedding_dedup import group_by_embedding
from triptych.llm.exact_dedup import exact_duplicates
from triptych.llm.language_id import LanguageModel
from triptych.llm.line_dedup import remove_repeated_lines
from triptych.llm.piece_model import PieceModel
from triptych.llm.recipe import in_fold, read_table
from triptych.llm.simhash import group_by_simhash
from triptych.llm.substring_dedup import remove_repeats
from triptych.llm.url_filter import classify_urls


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, using a maximum Hamming distance of 2."""
    groups = group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and near-duplicate group, using a cosine similarity threshold of 0.95."""
    return group_by_embedding(read_table(spark, data_dir, "embeddings"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word passage, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(trim(collapse_whitespace(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with one third of the labels held out."""
    scored = recipe.train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        in_fold(1, of=3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment's position and token id checksum."""
    packed = recipe.pack_training_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one fifth of the documents held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, of=5)
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = PieceModel.load(
        recipe.resolve_tokenizer_path(tokenizer_dir, recipe.PIECE_MODEL)
    )
    encoded = pieces.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    round_trips = pieces.decode("ids", model) == text_or_empty()
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trips.alias("round_trip"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its host's trust and distrust scores."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in recipe.URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), rules, recipe.BLOCKED_HOST_WORDS
    )
