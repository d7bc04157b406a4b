"""Tests for language identification: held-out accuracy, backoff order and edge cases."""

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from triptych.llm import queries
from triptych.llm.language_id import LanguageModel
from triptych.session import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string"
# Two synthetic languages. The word "stone" belongs to "aa", but its n-grams are typical of "bb".
TRAINING_ROWS = [
    (1, "Stone, both; quiz both kick kick kick kick", "aa"),
    (None, "stones astone stoned both", "bb"),
    *[(3, None, "cc"), (4, "123", "dd"), (5, "unlabelled", None)] * 2,
]


def identify(spark, model, texts):
    predictions_df = model.identify(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df.select("doc_id", "lang_pred", "score")
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        with_conflicting_columns(create_small_dataframe(spark, TRAINING_ROWS, SCHEMA))
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    lang_expr = "IF(crc32(string(id)) % 5 = 0, 'held', 'seen') AS lang"
    docs = (
        spark.range(30)
        .selectExpr("id AS doc_id", lang_expr)
        .selectExpr("*", "lang AS text")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = (
        queries.document_languages(spark, str(tmp_path))
        .select("held_out", "lang_pred")
        .distinct()
    )
    assert collect_sorted_rows(predictions_df) == [(False, "seen"), (True, "seen")]


def test_backs_off_from_words_to_shorter_ngrams(spark, model):
    assert model.languages == ["aa", "bb"]
    predictions = identify(
        spark,
        model,
        ["STONE", "stonex", "xxstxx", "xqx", "kick " * 10 + "stones " * 30_000],
    )
    assert [lang for lang, _ in predictions] == ["aa", "bb", "bb", "aa", "bb"]


def test_ties_and_texts_without_letters(spark, model):
    predictions = identify(
        spark, model, ["both", "木", None, "", "12 + 3", "\u0301 👩"]
    )
    assert_same_rows(predictions, [("aa", 0.5)] * 2 + [("und", 0.0)] * 4)


def test_fits_and_scores_edge_case_texts(spark, odd_docs):
    model = LanguageModel.fit(
        create_documents_df(spark, odd_docs).selectExpr(
            "*", "string(doc_id % 2 = 0) AS lang"
        )
    )
    assert all(
        0 <= score <= 1
        for _, score in identify(spark, model, [text for _, text in odd_docs])
    )


@pytest.mark.parametrize("bound", [{"docs_per_language": 2}, {"sample_bytes": 4}])
def test_training_sample_is_capped_per_language(spark, bound):
    docs = create_small_dataframe(
        spark,
        [
            (doc_id, letter, "ab"[doc_id % 2])
            for doc_id, letter in enumerate("cdefghijkl")
        ],
        SCHEMA,
    )
    features = LanguageModel.fit(docs, **bound).profile["feature"].to_pylist()
    assert sum(len(feature) == 1 for feature in features) == 4


def test_empty_input(spark, model):
    assert identify(spark, model, []) == []
    assert identify(
        spark, LanguageModel.fit(create_small_dataframe(spark, [], SCHEMA)), ["word"]
    ) == [("und", 0.0)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = ["stone both", "stonex kicks"]
    assert identify(spark, LanguageModel.load(spark, str(tmp_path)), texts) == identify(
        spark, model, texts
    )
