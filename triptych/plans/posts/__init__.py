"""Built-in queries on channel posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triptych.operators.encoding import OrdinalEncoder
from triptych.plans.tables import read_table
from triptych.posts import cadence, channels, evaluation, features, model
from triptych.posts.language import LanguageDetector, holdout_predictions
from triptych.posts.loading import (
    POST_KEY,
    combine_splits,
    deduplicate_posts,
    filter_split,
)
from triptych.posts.summary import feature_summary
from triptych.posts.validation import validate_posts
from triptych.sources.scratch import new_scratch_path


def preview_posts(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary training posts without a full table scan."""
    return read_table(spark, data_dir, "posts_train").limit(rows)


def posts_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per split, the posts whose keys or targets are invalid for feature computation."""
    quarantine_path = new_scratch_path(spark, "post-quarantine")
    return validate_posts(
        _read_posts(spark, data_dir),
        read_table(spark, data_dir, "channels"),
        quarantine_path,
    )


def post_cadence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel posting cadence features for each post, over the combined train and test splits."""
    posts = deduplicate_posts(
        _read_posts(spark, data_dir), "channel_id", "datetime", "date"
    )
    return cadence.with_cadence(posts).select(
        *POST_KEY, "channel_id", "first_post_day", *cadence.CADENCE_FEATURES
    )


def post_previous_days_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel history features for each post, using only earlier days."""
    return cadence.previous_days_features(_read_posts(spark, data_dir))


def cadence_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training posts' cadence features, merge in the test posts, and return rows with their merge action."""
    posts = (
        _read_posts(spark, data_dir)
        .filter(cadence.HAS_CHANNEL_AND_DATE)
        .select(*POST_KEY, "channel_id", "datetime", "date")
    )
    table = cadence.CadenceTable(spark, new_scratch_path(spark, "cadence"))
    for split in ("train", "test"):
        table.merge(filter_split(posts, split))
    return table.read_with_actions().select(
        *POST_KEY, "channel_id", *cadence.CADENCE_FEATURES, "merge_action"
    )


def post_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each post with its channel's privacy flag, size and activity ratio."""
    posts = deduplicate_posts(_read_posts(spark, data_dir), "channel_id")
    return features.with_channel_features(
        posts, read_table(spark, data_dir, "channels")
    )


def post_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link flag and text length for each post."""
    return deduplicate_posts(
        features.with_text_features(_read_posts(spark, data_dir)),
        *features.TEXT_FEATURES,
    )


def detect_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the documents, save it, and predict the language of each post."""
    detector = LanguageDetector.fit(read_table(spark, data_dir, "documents")).save(
        new_scratch_path(spark, "detector")
    )
    return deduplicate_posts(
        features.with_text_features(_read_posts(spark, data_dir), detector),
        features.LANGUAGE,
    )


def language_detector_holdout(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Return the true and predicted language of every ``folds``-th document, using a detector trained on the rest."""
    predictions = holdout_predictions(
        read_table(spark, data_dir, "documents"), col("doc_id") % folds == 0
    )
    return predictions.select("doc_id", "lang", "predicted_lang")


def encode_channel_ids(
    spark: SparkSession, data_dir: str, column: str = "channel_id"
) -> DataFrame:
    """Ordinal-encode ``column`` for each post, using an encoder fitted on the training posts."""
    posts = _read_posts(spark, data_dir)
    return OrdinalEncoder.fit(filter_split(posts, "train"), column).transform(
        deduplicate_posts(posts, column)
    )


def feature_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's distribution in the train and test splits, and its correlation with the target."""
    return feature_summary(_features(spark, data_dir))


def ridge_coefficients(
    spark: SparkSession, data_dir: str, penalty: float = model.DEFAULT_PENALTY
) -> DataFrame:
    """Return the intercept and weights of the ridge model for log views."""
    return model.coefficients(_features(spark, data_dir), penalty)


def ridge_training_errors(
    spark: SparkSession, data_dir: str, penalty: float = model.DEFAULT_PENALTY
) -> DataFrame:
    """Compute the ridge model's five error metrics on the training posts."""
    return model.training_errors(_features(spark, data_dir), penalty)


def score_posts_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ridge model, then score the test posts with the saved model and export the predictions."""
    features_df = _features(spark, data_dir)
    output_dir = new_scratch_path(spark, "view-model")
    model.ViewModel.fit(features_df).save(spark, f"{output_dir}/model")
    test_posts = read_table(spark, data_dir, "posts_test")
    return model.score_with_saved_model(
        features_df, test_posts, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def view_model_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five error metrics of the full view model, including language, on a holdout set of recent posts."""
    detector = LanguageDetector.fit(read_table(spark, data_dir, "documents"))
    return evaluation.holdout_errors(_features(spark, data_dir, detector))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error for each ridge penalty on the most recent training posts."""
    errors = evaluation.penalty_search(_features(spark, data_dir))
    return errors.withColumn("penalty", col("penalty").cast("decimal(9,2)"))


def ridge_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining over the training posts and return the errors."""
    return evaluation.monthly_backtest(_features(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error on the most recent training posts, excluding each feature group in turn."""
    return evaluation.group_ablation(_features(spark, data_dir))


def nonlinear_view_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for a holdout set of the most recent training posts."""
    return evaluation.forest_holdout_predictions(_features(spark, data_dir))


def channel_ridge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate ridge model for each channel with enough posts."""
    return channels.fit_channel_models(
        _read_posts(spark, data_dir), new_scratch_path(spark, "channel-models")
    )


def approx_channel_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of view counts for each channel."""
    return channels.view_quantiles(read_table(spark, data_dir, "posts_train"))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_splits(
        read_table(spark, data_dir, "posts_train"),
        read_table(spark, data_dir, "posts_test"),
    )


def _features(
    spark: SparkSession, data_dir: str, detector: LanguageDetector | None = None
) -> DataFrame:
    return features.compute_feature_table(
        _read_posts(spark, data_dir), read_table(spark, data_dir, "channels"), detector
    )
