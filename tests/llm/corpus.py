"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from triptych.session import create_small_dataframe

SYLLABLES = "ka ro mi te su lan vor pé ßu dex".split()
# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = "row key line kept range place score ids shard rare word n_removed repeats group host label a.b".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_word(text, index, replacement="changed"):
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


def make_edge_case_texts():
    """Return nulls, blanks, whitespace variants, non-Latin text, duplicates, a very long text and a very long word."""
    base = generate_text(0, 300)
    mixed_whitespace = (
        "one\ttwo\x0bthree\x0c\r\nfour  five\xa0six\u2003seven\x1feight\x85nine "
    )
    short_texts = [
        None,
        "",
        " ",
        "\n\n",
        "a",
        "A b",
        " a  B ",
        "ÄB c d",
        "👩‍🚀 e\u0301 木\0木",
        "<|endoftext|> it's",
        mixed_whitespace,
    ]
    return [
        *short_texts,
        base,
        base,
        base.upper(),
        replace_word(base, 150),
        "go " * 90,
        generate_text(1, 30_000),
        "x" * 70_000,
    ]


def create_documents_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )
