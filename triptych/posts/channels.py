"""Per-channel statistics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, percentile_approx

from triptych.functions.metrics import regression_metrics
from triptych.operators.joins import lookup_join
from triptych.operators.ridge import fit_ridge_per_group, joined_prediction
from triptych.posts.cadence import CADENCE_FEATURES
from triptych.posts.features import (
    TEXT_FEATURES,
    compute_post_features,
    fill_missing_with_zero,
)
from triptych.posts.loading import TARGET, filter_split
from triptych.sources.scratch import materialize
from triptych.sources.versions import publish

# Channel features are excluded because they are constant within a channel.
PER_CHANNEL_FEATURES = (*CADENCE_FEATURES, *TEXT_FEATURES)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def fit_channel_models(
    posts: DataFrame, output_path: str, min_posts: int = 30, penalty: float = 1.0
) -> DataFrame:
    """Fit and publish a ridge model of log views per channel with enough train posts; return each with its MAE."""
    features = filter_split(
        fill_missing_with_zero(compute_post_features(posts)), "train"
    ).filter("channel_id IS NOT NULL")
    train = materialize(features.select("channel_id", TARGET, *PER_CHANNEL_FEATURES))
    fitted = fit_ridge_per_group(
        train, "channel_id", PER_CHANNEL_FEATURES, TARGET, penalty, min_posts
    )
    model_table = fitted.withColumnRenamed("num_rows", "num_posts").withColumn(
        "features", lit(list(PER_CHANNEL_FEATURES))
    )
    models = publish(model_table, output_path).drop("features")
    metrics = (
        lookup_join(train, models, "channel_id", "inner")
        .withColumn("prediction", joined_prediction(PER_CHANNEL_FEATURES))
        .groupBy("channel_id")
        .agg(*regression_metrics(TARGET, "prediction", "mae"))
    )
    return models.join(metrics, "channel_id")


def view_quantiles(train_posts: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute the post count and approximate ``QUANTILES`` of views per channel.

    Rank error is bounded by ``relative_error``. Merging bounded-size sketches avoids collecting a channel's views.
    """
    posts = train_posts.select("id", "channel_id", "views").dropna().distinct()
    estimates = percentile_approx(
        "views", list(QUANTILES.values()), int(1 / relative_error)
    ).alias("estimates")
    return (
        posts.groupBy("channel_id")
        .agg(count("*").alias("num_posts"), estimates)
        .selectExpr(
            "channel_id",
            "num_posts",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )
