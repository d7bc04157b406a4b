"""Compares train and test feature distributions to detect drift before a model is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from triptych.posts.features import NUMERIC_FEATURES
from triptych.posts.loading import TARGET


def feature_summary(features: DataFrame) -> DataFrame:
    """Summarize each numeric feature per split, including its correlation with the target if neither is constant."""
    unpivoted = features.unpivot(
        ["split", TARGET], list(NUMERIC_FEATURES), "feature", "value"
    )
    has_variance = (F.min("value") < F.max("value")) & (F.min(TARGET) < F.max(TARGET))
    correlation = try_divide(
        covar_pop("value", TARGET), stddev_pop("value") * stddev_pop(TARGET)
    )
    return unpivoted.groupBy("split", "feature").agg(
        count("*").alias("num_posts"),
        count_if(col("value") == 0).alias("zero_posts"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        when(has_variance, correlation).alias("target_correlation"),
    )
