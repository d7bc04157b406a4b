"""Out-of-time evaluation of the view models.

Only train posts with a date and a non-negative view count are used. Each report fits all of its ridge models in one
pass over the data and scores them in a second pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    inline,
    lit,
    row_number,
    struct,
    trunc,
)

from triptych.functions.metrics import regression_metrics
from triptych.operators.joins import lookup_join
from triptych.operators.ridge import Moments, joined_prediction, moment_sums
from triptych.posts.features import ALL_FEATURES, FEATURE_GROUPS, NUMERIC_FEATURES
from triptych.posts.loading import POST_KEY, TARGET
from triptych.posts.model import DEFAULT_PENALTY, ViewModel, prediction_errors
from triptych.session import create_small_dataframe
from triptych.sources.scratch import materialize

HOLDOUT_DAYS = 28
PENALTIES = (0.01, 1.0, 100.0, 10_000.0, 1_000_000.0)

_MIN_FOREST_PARTITIONS = 8
_POSTS_PER_FOREST_PARTITION = 1_000_000


def split_by_recency(
    features: DataFrame, days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, holdout)``, holding out the ``days`` calendar days that end on the latest post date."""
    posts = _materialize_labelled_posts(features)
    max_date = posts.agg(F.max("date")).first()[0]
    is_recent = datediff(lit(max_date).cast("date"), "date") < days
    return posts.filter(~is_recent), posts.filter(is_recent)


def holdout_errors(
    features: DataFrame, penalty: float = DEFAULT_PENALTY, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute all five holdout error metrics for :class:`ViewModel`; return no rows if either set is empty."""
    train, holdout = split_by_recency(features, days)
    if train.isEmpty():
        return prediction_errors(train.withColumn("prediction", col(TARGET))).filter(
            "num_posts > 0"
        )
    return prediction_errors(ViewModel.fit(train, penalty).score(holdout))


def penalty_search(
    features: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Compute holdout metrics per ridge penalty and flag the lowest MAE, breaking ties by the smaller penalty."""
    train, holdout = split_by_recency(features, days)
    moments = Moments.of(train, NUMERIC_FEATURES, TARGET)
    candidates = [
        _build_candidate(moments, {"penalty": float(penalty)}, penalty)
        for penalty in sorted(set(penalties))
    ]
    metrics = _errors_per_candidate(holdout, candidates, "penalty")
    rank = row_number().over(
        Window.partitionBy("holdout_posts").orderBy("mae", "penalty")
    )
    train_count = lit(moments.count).cast("bigint").alias("fit_posts")
    return metrics.select(
        "penalty",
        train_count,
        "holdout_posts",
        "mae",
        "rmse",
        (rank == 1).alias("is_best"),
    )


def group_ablation(
    features: DataFrame, penalty: float = DEFAULT_PENALTY, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute ridge holdout metrics with each feature group excluded in turn; ``none`` labels the full model."""
    train, holdout = split_by_recency(features, days)
    moments = Moments.of(train, NUMERIC_FEATURES, TARGET)
    candidates = [
        _build_candidate(
            moments,
            {"left_out": name, "num_features": len(NUMERIC_FEATURES) - len(group)},
            penalty,
            group,
        )
        for name, group in {"none": (), **FEATURE_GROUPS}.items()
    ]
    return _errors_per_candidate(holdout, candidates, "left_out", "num_features").drop(
        "holdout_posts"
    )


def monthly_backtest(
    features: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Run a monthly expanding-window backtest, using the mean target of all earlier months as the baseline."""
    posts = _materialize_labelled_posts(features).withColumn(
        "month_start", trunc("date", "month")
    )
    monthly_sums = sorted(
        posts.groupBy("month_start")
        .agg(moment_sums(NUMERIC_FEATURES, TARGET))
        .collect()
    )
    cumulative_moments = accumulate(
        Moments.from_row(NUMERIC_FEATURES, sums) for _, sums in monthly_sums
    )
    model_rows = []
    for (month_start, _), moments in zip(monthly_sums[1:], cumulative_moments):
        model = moments.fit(penalty)
        model_rows.append(
            (
                month_start,
                moments.count,
                moments.mean_target,
                model.intercept,
                model.weights,
            )
        )
    schema = "month_start date, fit_posts bigint, baseline double, intercept double, weights array<double>"
    return (
        lookup_join(
            posts,
            create_small_dataframe(features.sparkSession, model_rows, schema),
            "month_start",
            "inner",
        )
        .withColumn("prediction", joined_prediction(NUMERIC_FEATURES))
        .groupBy("month_start", "fit_posts")
        .agg(
            count("*").alias("month_posts"),
            *regression_metrics(TARGET, "prediction", "mae", "rmse"),
            avg(F.abs(col(TARGET) - col("baseline"))).alias("baseline_mae"),
        )
    )


def forest_holdout_predictions(
    features: DataFrame,
    days: int = HOLDOUT_DAYS,
    trees: int = 20,
    depth: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Train a random forest on the earlier posts and return the target and prediction for each holdout post."""
    train, holdout = split_by_recency(features, days)
    if train.isEmpty():
        return create_small_dataframe(
            features.sparkSession, [], f"id bigint, {TARGET} double, prediction double"
        )
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features")
    forest = RandomForestRegressor(
        labelCol=TARGET,
        numTrees=trees,
        maxDepth=depth,
        maxBins=64,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.6",
        seed=seed,
    )
    # The random forest samples per partition, so partitioning must depend only on the data to be reproducible.
    num_partitions = (
        _MIN_FOREST_PARTITIONS + train.count() // _POSTS_PER_FOREST_PARTITION
    )
    model = forest.fit(
        assembler.transform(
            train.repartition(num_partitions, "id").sortWithinPartitions("id")
        )
    )
    return model.transform(assembler.transform(holdout)).select(
        "id", TARGET, "prediction"
    )


def _materialize_labelled_posts(features: DataFrame) -> DataFrame:
    labelled_posts = features.filter(
        "split = 'train' AND date IS NOT NULL AND views >= 0"
    )
    feature_columns = [name for name in ALL_FEATURES if name in features.columns]
    return materialize(
        labelled_posts.select(*POST_KEY, "date", TARGET, *feature_columns)
    )


def _build_candidate(
    moments: Moments,
    metadata: Mapping[str, object],
    penalty: float,
    excluded_features: Sequence[str] = (),
) -> Column:
    """Build a struct of a candidate model's metadata and prediction, which is null if there is no training data."""
    prediction = (
        moments.fit(penalty, excluded_features).prediction()
        if moments.count
        else lit(None).cast("double")
    )
    return struct(
        *(lit(value).alias(name) for name, value in metadata.items()),
        prediction.alias("prediction"),
    )


def _errors_per_candidate(
    holdout: DataFrame, candidates: Sequence[Column], *group_columns: str
) -> DataFrame:
    return (
        holdout.select(TARGET, inline(array(*candidates)))
        .filter("prediction IS NOT NULL")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("holdout_posts"),
            *regression_metrics(TARGET, "prediction", "mae", "rmse"),
        )
    )
