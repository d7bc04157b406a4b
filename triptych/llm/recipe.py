"""Tables, settings and models shared by the predefined corpus queries and the pipeline.

A data directory contains one ``<table>.parquet`` for each of ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from triptych.llm.packing import pack_documents
from triptych.llm.quality import QualityModel
from triptych.llm.url_filter import ALLOW, BLOCK

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# URL filter rules as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, holding out one third."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(1, of=3))
        .selectExpr("doc_id", "quality AS label")
    )
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and pack their token ids into training sequences."""
    tokenizer_file = resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Return a predicate for whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
