"""Feature engineering for train and test posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triptych.functions.text import has_link, text_length
from triptych.operators.joins import lookup_join
from triptych.posts.cadence import CADENCE_FEATURES, with_cadence
from triptych.posts.language import LanguageDetector
from triptych.posts.loading import CHANNEL_COLUMNS, POST_KEY, TARGET, PostFolders
from triptych.sources.scratch import scratch_scope
from triptych.sources.versions import publish

CHANNEL_FEATURES = ("is_private", "post_count", "user_count", "users_activity")
TEXT_FEATURES = ("post_w_link", "post_length")
LANGUAGE = "post_lang"

FEATURE_GROUPS = {
    "cadence": CADENCE_FEATURES,
    "channel": CHANNEL_FEATURES,
    "text": TEXT_FEATURES,
}
NUMERIC_FEATURES = (*CADENCE_FEATURES, *CHANNEL_FEATURES, *TEXT_FEATURES)
ALL_FEATURES = (*CADENCE_FEATURES, *CHANNEL_FEATURES, LANGUAGE, *TEXT_FEATURES)


def with_text_features(
    posts: DataFrame, detector: LanguageDetector | None = None
) -> DataFrame:
    """Replace ``text`` with a link flag, the text length and, if a detector is given, the language."""
    features = {"post_w_link": has_link("text"), "post_length": text_length("text")}
    if detector:
        features[LANGUAGE] = detector.language("text")
    return posts.withColumns(features).drop("text")


def with_channel_features(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel's privacy flag, post and subscriber counts, and posts per subscriber; null where unknown."""
    return lookup_join(posts, _select_channel_features(channels), "channel_id")


def fill_missing_with_zero(features: DataFrame) -> DataFrame:
    """Cast ``is_private`` to int and fill null numeric features and train targets with 0, skipping absent columns."""
    numeric_exprs = {
        name: f"int({name})" if name == "is_private" else name
        for name in NUMERIC_FEATURES
    }
    fill_exprs = {name: f"coalesce({expr}, 0)" for name, expr in numeric_exprs.items()}
    fill_exprs[TARGET] = f"CASE WHEN split = 'train' THEN coalesce({TARGET}, 0) END"
    existing_columns = set(features.columns)
    return features.withColumns(
        {
            name: F.expr(expr)
            for name, expr in fill_exprs.items()
            if name in existing_columns
        }
    )


def compute_post_features(
    posts: DataFrame, detector: LanguageDetector | None = None
) -> DataFrame:
    """Return one row per post with text and cadence features. The raw text is dropped before any shuffle."""
    return with_cadence(with_text_features(posts, detector).distinct())


def compute_feature_table(
    posts: DataFrame, channels: DataFrame, detector: LanguageDetector | None = None
) -> DataFrame:
    """Return one row per post with the zero-filled target and features. Cadence is computed across both splits."""
    return fill_missing_with_zero(
        with_cadence(
            with_text_features(posts, detector).distinct(),
            channels=_select_channel_features(channels),
        )
    )


def build_feature_tables(
    spark: SparkSession,
    folders: PostFolders,
    detector: LanguageDetector,
    output_path: str,
) -> DataFrame:
    """Build features from the ORC inputs, publish them partitioned by split, and return the published data."""
    with scratch_scope(spark):
        features = compute_feature_table(*folders.load(spark), detector)
        return publish(
            features.select(*POST_KEY, TARGET, *ALL_FEATURES),
            output_path,
            partition_by=["split"],
        )


def _select_channel_features(channels: DataFrame) -> DataFrame:
    return channels.selectExpr(
        *CHANNEL_COLUMNS, "try_divide(post_count, user_count) AS users_activity"
    )
