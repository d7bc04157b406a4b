"""The ridge model of log views: fitting, saving, scoring and exporting predictions."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, when

from triptych.functions.metrics import regression_metrics
from triptych.functions.numeric import log_views, views_from_log
from triptych.operators.ridge import LinearModel, Moments, fit_ridge
from triptych.posts.features import LANGUAGE, NUMERIC_FEATURES, build_feature_tables
from triptych.posts.language import LanguageDetector
from triptych.posts.loading import POST_KEY, TARGET, PostFolders, filter_split
from triptych.session import create_small_dataframe
from triptych.sources.orc import read_orc
from triptych.sources.scratch import materialize
from triptych.sources.versions import publish, read_published, read_published_or_plain

DEFAULT_PENALTY = 1.0
LANGUAGE_CODE = "post_lang_code"

_MODEL_SCHEMA = "features array<string>, weights array<double>, intercept double, languages array<string>"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ViewModel:
    """Predicts ``ln(views + 101)`` from a feature table.

    If the table has a language column, it is ordinal-encoded as an extra feature, using its index in the sorted
    ``languages`` of the train posts. Unseen languages are encoded as ``len(languages)``.
    """

    linear: LinearModel
    languages: tuple[str, ...] = ()

    @classmethod
    def fit(cls, features: DataFrame, penalty: float = DEFAULT_PENALTY) -> ViewModel:
        """Fit the language encoding and weights on the train split only."""
        train = filter_split(features, "train")
        if LANGUAGE not in train.columns:
            return cls(fit_ridge(train, NUMERIC_FEATURES, TARGET, penalty))
        languages = tuple(
            sorted(
                language for (language,) in train.select(LANGUAGE).distinct().collect()
            )
        )
        encoded = _with_language_code(train, languages)
        return cls(
            fit_ridge(encoded, (*NUMERIC_FEATURES, LANGUAGE_CODE), TARGET, penalty),
            languages,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ViewModel:
        """Load the latest model saved to ``path``."""
        (row,) = read_published(spark, path).collect()
        return cls(
            LinearModel(tuple(row.features), tuple(row.weights), row.intercept),
            tuple(row.languages),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights together with their feature names and the language encoding."""
        publish(
            create_small_dataframe(
                spark, [(*astuple(self.linear), self.languages)], _MODEL_SCHEMA
            ),
            path,
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add a log-scale ``prediction`` column."""
        encoded = (
            _with_language_code(features, self.languages)
            if self.languages
            else features
        )
        return encoded.withColumn("prediction", self.linear.prediction()).drop(
            LANGUAGE_CODE
        )


def coefficients(features: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Fit on the numeric features and return the intercept and weights, or no rows if there are no train posts."""
    moments = Moments.of(filter_split(features, "train"), NUMERIC_FEATURES, TARGET)
    terms = []
    if moments.count:
        model = moments.fit(penalty)
        terms = [("intercept", model.intercept), *zip(model.features, model.weights)]
    return create_small_dataframe(
        features.sparkSession, terms, "term string, coefficient double"
    )


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Compute the row count and the five error metrics over the scored train posts."""
    return filter_split(scored, "train").agg(
        count("*").alias("num_posts"), *regression_metrics(TARGET, "prediction")
    )


def training_errors(features: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Fit on the numeric features and return :func:`prediction_errors`; metrics are null without train posts."""
    train = materialize(
        filter_split(features, "train").select("split", TARGET, *NUMERIC_FEATURES)
    )
    moments = Moments.of(train, NUMERIC_FEATURES, TARGET)
    prediction = (
        moments.fit(penalty).prediction() if moments.count else lit(None).cast("double")
    )
    return prediction_errors(train.withColumn("prediction", prediction))


def validate_predictions(predictions: DataFrame, test_posts: DataFrame) -> None:
    """Raise unless ``predictions`` contains exactly one non-null prediction per test id and no other rows."""
    prediction_flags = predictions.selectExpr(
        "id", "1 AS given", "int(prediction IS NOT NULL) AS filled", "0 AS wanted"
    )
    grouped_by_id = prediction_flags.union(
        test_posts.selectExpr("id", "0", "0", "1")
    ).groupBy("id")
    invalid_rows = (
        grouped_by_id.agg(
            expr("sum(given) = 1 AND sum(filled) = 1 AND max(wanted) = 1 AS ok")
        )
        .filter("NOT ok")
        .take(5)
    )
    if invalid_rows:
        raise ValueError(
            f"not every test id has exactly one prediction, for example {[row.id for row in invalid_rows]}"
        )


def predict_views(
    spark: SparkSession,
    folders: PostFolders,
    detector: LanguageDetector,
    output_path: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Run the prediction pipeline on the ORC inputs and return each post's language, target and prediction.

    Publishes ``features``, ``model``, ``training_errors`` and ``predictions`` under ``output_path``. ``predictions``
    contains ``(id, views)`` for the test posts, with ``views`` still on the log scale.
    """
    features = build_feature_tables(spark, folders, detector, f"{output_path}/features")
    model = ViewModel.fit(features, penalty)
    model.save(spark, f"{output_path}/model")
    scored = model.score(features).select(*POST_KEY, LANGUAGE, TARGET, "prediction")

    metrics = publish(
        prediction_errors(scored), f"{output_path}/training_errors"
    ).first()
    logger.info(
        "mean absolute error on %d train posts: %.6f", metrics.num_posts, metrics.mae
    )
    predictions = filter_split(scored, "test")
    validate_predictions(predictions, read_orc(spark, folders.test, {"id": "bigint"}))
    publish(
        predictions.selectExpr("id", "prediction AS views"),
        f"{output_path}/predictions",
    )
    return scored


def score_with_saved_model(
    features: DataFrame, test_posts: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score the test posts with a saved model, then publish and return ``(id, prediction, predicted_views)``."""
    scored = ViewModel.load(features.sparkSession, model_path).score(
        filter_split(features, "test")
    )
    predictions = materialize(
        scored.select(
            "id", "prediction", views_from_log("prediction").alias("predicted_views")
        )
    )
    validate_predictions(predictions, test_posts)
    return publish(predictions, output_path)


def exported_prediction_errors(
    export_path: str, test_posts: DataFrame, actual_views: DataFrame
) -> DataFrame:
    """Evaluate exported log-scale predictions against the ``(id, views)`` observed later, without fitting a model.

    Returns one row with ``num_predictions``, ``num_scored`` (posts with non-negative views), ``unknown_ids`` (observed
    ids with no prediction) and the five error metrics. Raises unless every test post has exactly one prediction.
    """
    exported = read_published_or_plain(test_posts.sparkSession, export_path)
    prediction_column = "prediction" if "prediction" in exported.columns else "views"
    predictions = exported.selectExpr("id", f"{prediction_column} AS prediction")
    validate_predictions(predictions, test_posts)
    targets = actual_views.groupBy("id").agg(
        F.max(when(col("views") >= 0, log_views("views"))).alias(TARGET)
    )
    return predictions.join(targets, "id", "full").agg(
        count("prediction").alias("num_predictions"),
        expr(f"count(prediction, {TARGET}) AS num_scored"),
        expr("count_if(prediction IS NULL) AS unknown_ids"),
        *regression_metrics(TARGET, "prediction"),
    )


def _with_language_code(features: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    position = array_position(lit(list(languages)).cast("array<string>"), col(LANGUAGE))
    return features.withColumn(
        LANGUAGE_CODE, when(position > 0, position - 1).otherwise(len(languages))
    )
