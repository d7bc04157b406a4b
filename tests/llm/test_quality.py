"""Tests for the quality classifier: holdout accuracy, the FTRL update rule, and edge cases."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from triptych.llm import quality, queries
from triptych.llm.quality import QualityConfig, QualityModel
from triptych.session import create_small_dataframe


def make_low_quality_text(text):
    """Return a synthetic low-quality version of the text."""
    return text.upper().replace(" ", "!! ")


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [
            (
                doc_id,
                (
                    generate_text(doc_id, 40)
                    if doc_id % 2
                    else make_low_quality_text(generate_text(doc_id, 40))
                ),
            )
            for doc_id in range(60)
        ],
    )
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (99, 0),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "EXAMPLES_PER_SHARD", 20)
        return QualityModel.fit(
            with_conflicting_columns(docs_df), labels(spark, label_rows)
        )


def test_holdout_recall_meets_threshold_for_each_class(spark, sample_dir):
    true_labels = dict(
        run_sql(sample_dir, "SELECT doc_id, quality FROM labels").fetchall()
    )
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(30)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    holdout_df = (
        spark.range(30)
        .filter("crc32(string(id)) % 3 = 1")
        .selectExpr("id AS doc_id", "0 AS quality")
    )
    holdout_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = queries.quality_scores(spark, str(tmp_path))
    assert collect_sorted_rows(scores_df.select("score", "predicted").distinct()) == [
        (0.5, 1)
    ]
    assert_same_rows(
        scores_df.filter("held_out").select("doc_id"), holdout_df.select("doc_id")
    )


def test_training_matches_per_coordinate_ftrl_updates(spark):
    config = QualityConfig(epochs=2)
    text = "To be, or NOT to to be"
    _, indices, values = quality._features(pa.array([text]), config)
    z, n = Counter(), Counter()

    def compute_weight(index):
        denominator = (config.beta + math.sqrt(n[index])) / config.alpha + config.l2
        return (
            0
            if abs(z[index]) <= config.l1
            else -(z[index] - math.copysign(config.l1, z[index])) / denominator
        )

    for _ in range(2 * config.epochs):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value
                        for index, value in zip(indices, values)
                    )
                )
            )
            - 1
        )
        for index, gradient in zip(indices, error * values):
            z[index] += gradient - (
                math.sqrt(n[index] + gradient**2) - math.sqrt(n[index])
            ) / config.alpha * compute_weight(index)
            n[index] += gradient**2
    fitted_model = QualityModel.fit(
        create_documents_df(spark, [(1, text), (1, text)]),
        labels(spark, [(1, 1)]),
        config,
    )
    np.testing.assert_allclose(
        fitted_model.weights[indices],
        [compute_weight(index) for index in indices],
        rtol=1e-5,
    )
    assert np.count_nonzero(fitted_model.weights) == len(indices)


def test_max_examples_limits_training_set(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "a")])
    labels_df = labels(spark, [(1, 1), (2, 1)])
    single_example_model = QualityModel.fit(
        docs_df, labels_df.limit(1), QualityConfig(epochs=1)
    )
    capped_model = QualityModel.fit(
        docs_df, labels_df, replace(single_example_model.config, max_examples=1)
    )
    np.testing.assert_array_equal(capped_model.weights, single_example_model.weights)


def test_filter_scores_full_text_and_leaves_rows_unmodified(spark, model):
    good_text = generate_text(100, 500) + make_low_quality_text(generate_text(101, 20))
    bad_text = generate_text(102, 2_000) + make_low_quality_text(
        generate_text(103, 50_000)
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, good_text), (1, good_text), (1, good_text), (2, bad_text)]
        )
    )
    assert_same_rows(model.keep_good(docs_df), docs_df.filter("NOT doc_id <=> 2"))


def test_scores_edge_case_texts(spark, model, odd_docs):
    scores = dict(
        model.score(with_conflicting_columns(create_documents_df(spark, odd_docs)))
        .select("text", "score")
        .collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[None]
        == scores[""]
        == scores[" "]
        == pytest.approx(1 / (1 + np.exp(-model.weights[0])))
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = QualityModel.fit(empty_df, labels(spark, []))
    assert (
        not untrained_model.weights.any() and untrained_model.score(empty_df).isEmpty()
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = QualityModel.load(spark, str(tmp_path))
    assert loaded_model.config == model.config
    np.testing.assert_array_equal(loaded_model.weights, model.weights)
