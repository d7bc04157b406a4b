"""Numeric column expressions: weighted means and the log transform used to model view counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log1p, try_divide

# Added to view counts before the log transform, so that posts with very few views do not dominate the error.
VIEW_SHIFT = 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the aggregate ``sum(value * weight) / sum(weight)``, or null where undefined.

    Each sum ignores nulls independently, so a row with a null value still adds its weight to the denominator.
    """
    weight = weight.cast("double")
    return try_divide(F.sum(value * weight), F.sum(weight))


def log_views(column: str, shift: int = VIEW_SHIFT) -> Column:
    """Return ``ln(views + shift + 1)``, or null where undefined."""
    return log1p(col(column).cast("double") + shift)


def views_from_log(column: str, shift: int = VIEW_SHIFT) -> Column:
    """Invert :func:`log_views` to recover view counts."""
    return expm1(column) - shift
