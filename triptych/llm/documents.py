"""Column expressions and shard sizing helpers shared by the corpus operators."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_BYTES_PER_ROW = 64


def text_or_empty() -> Column:
    """Return ``text`` with nulls coalesced to the empty string and invalid UTF-8 sequences replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # The pattern skips single spaces, which are the common case and need no replacement.
    return regexp_replace(
        text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
    )


def has_words(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or false for null."""
    # Checking the first character almost always short-circuits, which avoids decoding the text for the regex.
    return coalesce(
        (F.ascii(text) > ord(" ")) | text.rlike(f"[^{WHITESPACE_CHARS}]"), lit(False)
    )


def document_key() -> Column:
    """Return a non-null key that sorts by ``doc_id``, nulls last, and distinguishes texts that share an id."""
    return expr(
        "named_struct('unnamed', doc_id IS NULL, 'id', nvl(doc_id, 0), 'version', xxhash64(text))"
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the :func:`pack_row` struct, using ``updates`` to replace same-named columns or append new ones."""
    updated_row = reduce(
        lambda row, update: row.withField(*update), updates.items(), col("row")
    )
    return df.select(updated_row.alias("row")).select("row.*")


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards needed for each to hold about ``shard_bytes`` of text."""
    total_bytes = docs.selectExpr(
        f"sum(nvl(octet_length(text), 0) + {_BYTES_PER_ROW}L)"
    ).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)
