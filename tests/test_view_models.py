"""Tests for ridge fitting and evaluation against a least-squares reference on features computed in SQL."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from triptych.operators.ridge import fit_ridge
from triptych.plans import posts as queries
from triptych.plans.tables import read_table
from triptych.posts import evaluation, model
from triptych.posts.channels import PER_CHANNEL_FEATURES
from triptych.posts.features import (
    ALL_FEATURES,
    FEATURE_GROUPS,
    NUMERIC_FEATURES,
    compute_feature_table,
)
from triptych.posts.language import LanguageDetector
from triptych.posts.loading import TARGET, PostFolders, combine_splits
from triptych.session import create_small_dataframe
from triptych.sources.versions import read_published

TOLERANCE = 1e-8


def load_features(data_dir):
    return run_sql(data_dir, "SELECT * FROM features", queries).df()


def filter_training_rows(features):
    return features[
        (features.split == "train") & features.post_day.notna() & (features.views >= 0)
    ]


def split_by_recency(features):
    posts = filter_training_rows(features)
    is_recent = posts.post_day > posts.post_day.max() - pd.Timedelta(days=28)
    return posts[~is_recent], posts[is_recent]


def compute_ridge_errors(
    train_pdf, eval_pdf, feature_names=NUMERIC_FEATURES, penalty=1.0
):
    residuals = eval_pdf[TARGET] - brute_force.predict_ridge(
        train_pdf, eval_pdf, feature_names, TARGET, penalty
    )
    return residuals.abs().mean(), np.sqrt((residuals**2).mean())


@pytest.mark.parametrize("penalty", [0.0, 1.0, 1e6])
def test_fit_with_constant_and_badly_scaled_features(spark, penalty):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3)) * [1e-3, 1e7, 0] + [0, 5e7, 0.1]
    y = x @ [300, 1e-7, 0] + rng.normal(size=500)
    train_df = create_small_dataframe(
        spark,
        np.column_stack([x, y]).tolist(),
        "a double, b double, c double, y double",
    )
    fitted_model = fit_ridge(train_df, ["a", "b", "c"], "y", penalty)
    intercept, weights = brute_force.ridge(x[:, :2], y, penalty)
    np.testing.assert_allclose(
        [fitted_model.intercept, *fitted_model.weights],
        [intercept, *weights, 0],
        rtol=1e-6,
    )


def test_coefficients_and_training_errors(spark, data_dir):
    train_pdf = load_features(data_dir).query("split == 'train'")
    intercept, weights = brute_force.ridge(
        train_pdf[list(NUMERIC_FEATURES)], train_pdf[TARGET]
    )
    expected = [("intercept", intercept), *zip(NUMERIC_FEATURES, weights)]
    assert_same_rows(queries.ridge_coefficients(spark, data_dir), expected, TOLERANCE)

    mae, rmse = compute_ridge_errors(train_pdf, train_pdf)
    nonzero_target_pdf = train_pdf[train_pdf[TARGET] != 0]
    relative_errors = (
        1
        - brute_force.predict_ridge(
            train_pdf, nonzero_target_pdf, NUMERIC_FEATURES, TARGET
        )
        / nonzero_target_pdf[TARGET]
    )
    expected = [
        (
            len(train_pdf),
            mae,
            rmse**2,
            rmse,
            100 * relative_errors.abs().mean(),
            100 * np.sqrt((relative_errors**2).mean()),
        )
    ]
    assert_same_rows(
        queries.ridge_training_errors(spark, data_dir), expected, TOLERANCE
    )


def test_scoring_with_saved_model(spark, data_dir):
    features = load_features(data_dir)
    train_pdf = features.query("split == 'train'")
    test_pdf = features.query("split == 'test'")
    predictions = brute_force.predict_ridge(
        train_pdf, test_pdf, NUMERIC_FEATURES, TARGET
    )
    expected = zip(test_pdf.id, predictions, np.exp(predictions) - 101)
    assert_same_rows(
        queries.score_posts_from_saved_model(spark, data_dir), expected, TOLERANCE
    )


def test_full_model_holdout_errors(spark, data_dir):
    features = load_features(data_dir).merge(
        queries.detect_post_language(spark, data_dir).toPandas()
    )
    lang_to_index = {
        lang: index
        for index, lang in enumerate(
            sorted(set(split_by_recency(features)[0].post_lang))
        )
    }
    train_pdf, holdout_pdf = split_by_recency(
        features.assign(
            post_lang=features.post_lang.map(lang_to_index).fillna(len(lang_to_index))
        )
    )
    actual_df = queries.view_model_holdout_errors(spark, data_dir).select(
        "num_posts", "mae", "rmse"
    )
    assert_same_rows(
        actual_df,
        [
            (
                len(holdout_pdf),
                *compute_ridge_errors(train_pdf, holdout_pdf, ALL_FEATURES),
            )
        ],
        TOLERANCE,
    )


def test_penalty_search(spark, data_dir):
    train_pdf, holdout_pdf = split_by_recency(load_features(data_dir))
    errors = {
        penalty: compute_ridge_errors(train_pdf, holdout_pdf, penalty=penalty)
        for penalty in evaluation.PENALTIES
    }
    best_penalty = min(errors, key=lambda penalty: errors[penalty][0])
    expected = [
        (
            Decimal(str(p)),
            len(train_pdf),
            len(holdout_pdf),
            *errors[p],
            p == best_penalty,
        )
        for p in errors
    ]
    assert_same_rows(queries.ridge_penalty_search(spark, data_dir), expected, TOLERANCE)


def test_group_ablation(spark, data_dir):
    train_pdf, holdout_pdf = split_by_recency(load_features(data_dir))
    expected = []
    for name, group in {"none": (), **FEATURE_GROUPS}.items():
        remaining_features = [
            feature for feature in NUMERIC_FEATURES if feature not in group
        ]
        expected.append(
            (
                name,
                len(remaining_features),
                *compute_ridge_errors(train_pdf, holdout_pdf, remaining_features),
            )
        )
    assert_same_rows(
        queries.feature_group_ablation(spark, data_dir), expected, TOLERANCE
    )


def test_monthly_backtest(spark, data_dir):
    posts = filter_training_rows(load_features(data_dir))
    expected = []
    for month, holdout_pdf in list(posts.groupby(posts.post_day.dt.to_period("M")))[1:]:
        train_pdf = posts[posts.post_day < month.start_time]
        baseline_mae = (holdout_pdf[TARGET] - train_pdf[TARGET].mean()).abs().mean()
        expected.append(
            (
                month.start_time.date(),
                len(train_pdf),
                len(holdout_pdf),
                *compute_ridge_errors(train_pdf, holdout_pdf),
                baseline_mae,
            )
        )
    assert_same_rows(
        queries.ridge_monthly_backtest(spark, data_dir), expected, TOLERANCE
    )


def test_channel_models(spark, data_dir):
    expected = []
    for channel_id, posts in (
        load_features(data_dir).query("split == 'train'").groupby("channel_id")
    ):
        if len(posts) >= 30:
            intercept, weights = brute_force.ridge(
                posts[list(PER_CHANNEL_FEATURES)], posts[TARGET]
            )
            mae, _ = compute_ridge_errors(posts, posts, PER_CHANNEL_FEATURES)
            expected.append((channel_id, len(posts), intercept, list(weights), mae))
    assert expected
    assert_same_rows(queries.channel_ridge_models(spark, data_dir), expected, 1e-10)


def test_random_forest_outperforms_ridge_on_holdout(spark, sample_dir):
    train_pdf, holdout_pdf = split_by_recency(load_features(sample_dir))
    predictions = queries.nonlinear_view_model(spark, sample_dir).toPandas()
    assert sorted(predictions.id) == sorted(holdout_pdf.id)
    assert (
        predictions[TARGET] - predictions.prediction
    ).abs().mean() < 0.9 * compute_ridge_errors(train_pdf, holdout_pdf)[0]


def test_random_forest_has_no_holdout_target_leakage(spark, awkward_dir):
    train_df, test_df, channels_df = (
        read_table(spark, awkward_dir, name)
        for name in ("posts_train", "posts_test", "channels")
    )
    inflated_df = train_df.withColumn(
        "views", expr("IF(date >= '2023-12-04' AND views >= 0, views + 5000, views)")
    )
    original_df, altered_df = (
        evaluation.forest_holdout_predictions(
            compute_feature_table(combine_splits(posts_df, test_df), channels_df),
            trees=3,
            depth=3,
        )
        for posts_df in (train_df, inflated_df)
    )
    assert collect_sorted_rows(original_df) != collect_sorted_rows(altered_df)
    assert_same_rows(original_df.drop(TARGET), altered_df.drop(TARGET))


def test_reports_handle_empty_training_set(spark, awkward_dir):
    train_df, test_df, channels_df = (
        read_table(spark, awkward_dir, name)
        for name in ("posts_train", "posts_test", "channels")
    )
    features_df = compute_feature_table(
        combine_splits(train_df.limit(0), test_df), channels_df
    )
    assert collect_sorted_rows(model.training_errors(features_df)) == [
        (0, None, None, None, None, None)
    ]
    for report in (
        model.coefficients,
        evaluation.holdout_errors,
        evaluation.penalty_search,
        evaluation.group_ablation,
        evaluation.monthly_backtest,
        evaluation.forest_holdout_predictions,
    ):
        assert report(features_df).isEmpty()


def test_prediction_job_from_orc_folders(spark, awkward_dir, tmp_path):
    table_names = ("posts_train", "posts_test", "channels")
    for name in table_names:
        source_df = read_table(spark, awkward_dir, name)
        without_french_df = (
            source_df.where("NOT coalesce(text LIKE 'il %', false)")
            if name == "posts_train"
            else source_df
        )
        without_french_df.write.orc(str(tmp_path / name))
    detector = LanguageDetector.fit(read_table(spark, awkward_dir, "documents"))
    output_dir = str(tmp_path / "output")
    scored_df = model.predict_views(
        spark,
        PostFolders(*(str(tmp_path / name) for name in table_names)),
        detector,
        output_dir,
    )

    features = read_published(spark, f"{output_dir}/features").toPandas()
    lang_to_index = {
        lang: index
        for index, lang in enumerate(
            sorted(set(features.query("split == 'train'").post_lang))
        )
    }
    assert set(features.post_lang) - set(lang_to_index) == {"fr"}
    features["post_lang"] = features.post_lang.map(lang_to_index).fillna(
        len(lang_to_index)
    )
    train_pdf = features.query("split == 'train'")
    features["expected"] = brute_force.predict_ridge(
        train_pdf, features, ALL_FEATURES, TARGET
    )
    expected = zip(features.split, features.id, features.expected)
    assert_same_rows(scored_df.select("split", "id", "prediction"), expected, TOLERANCE)
    test_pdf = features.query("split == 'test'")
    assert_same_rows(
        read_published(spark, f"{output_dir}/predictions"),
        zip(test_pdf.id, test_pdf.expected),
        TOLERANCE,
    )
    training_errors = read_published(spark, f"{output_dir}/training_errors").first()
    assert training_errors.mae == pytest.approx(
        compute_ridge_errors(train_pdf, train_pdf, ALL_FEATURES)[0]
    )
    assert model.ViewModel.load(spark, f"{output_dir}/model").languages == tuple(
        lang_to_index
    )


@pytest.mark.parametrize(
    "given",
    [[(1, 0)], [(1, 0), (2, None)], [(1, 0), (2, 0), (2, 0)], [(1, 0), (2, 0), (3, 0)]],
)
def test_validation_requires_exactly_one_prediction_per_post(spark, given):
    test_posts_df = create_small_dataframe(spark, [(1,), (2,), (2,)], "id bigint")
    with pytest.raises(ValueError, match="exactly one prediction"):
        model.validate_predictions(
            create_small_dataframe(spark, given, "id bigint, prediction double"),
            test_posts_df,
        )


def test_exported_predictions_are_evaluated_against_true_views(spark, tmp_path):
    predictions = {1: 5.0, 2: 4.0, 3: 9.5, 4: 1.0, 5: 2.0}
    views = {1: 0, 2: 900, 3: None, 4: -1, 8: 5, 9: None}
    export_dir = str(tmp_path / "export")
    create_small_dataframe(
        spark, predictions.items(), "id bigint, views double"
    ).write.parquet(export_dir)
    true_views_df = create_small_dataframe(
        spark, [*views.items()] * 2, "id bigint, views bigint"
    )
    errors_df = model.exported_prediction_errors(
        export_dir, spark.range(1, 6), true_views_df
    )
    assert_same_rows(errors_df, [brute_force.compute_error_metrics(predictions, views)])
    unscored_df = model.exported_prediction_errors(
        export_dir, spark.range(1, 6), true_views_df.limit(0)
    )
    assert collect_sorted_rows(unscored_df) == [(5, 0, 0, *[None] * 5)]
    with pytest.raises(ValueError, match="exactly one prediction"):
        model.exported_prediction_errors(export_dir, spark.range(1, 7), true_views_df)
