"""Column expressions for raw text: missing-value markers, lists, numbers and post features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    split,
    when,
)


def split_items(column: str) -> Column:
    """Split a comma-separated list without trimming, keeping empty and duplicate items."""
    return split(column, ",", -1)


def non_empty_items(column: str) -> Column:
    """Return the non-empty items of a comma-separated list, keeping duplicates."""
    return array_remove(split_items(column), "")


def distinct_items(column: str) -> Column:
    """Return the distinct non-empty items of a comma-separated list."""
    return array_distinct(non_empty_items(column))


def parse_int(column: str) -> Column:
    """Parse text as a 32-bit integer, returning null on malformed input or overflow."""
    return col(column).try_cast("int")


def parse_rating(column: str, digits: int = 3) -> Column:
    """Parse text as a decimal with precision ``digits`` and scale 1, returning null on malformed input or overflow."""
    return col(column).try_cast(f"decimal({digits},1)")


def has_link(column: str) -> Column:
    """Return 1 if the text contains lowercase ``http``, otherwise 0 (including for null)."""
    return when(col(column).contains("http"), 1).otherwise(0)


def text_length(column: str) -> Column:
    """Return the number of code points in the text, or 0 for null."""
    return coalesce(length(column), lit(0))
