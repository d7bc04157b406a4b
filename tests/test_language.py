"""Tests for the language detector: edge cases, untruncated long texts, and holdout accuracy."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward import PHRASES
from tests.support import assert_same_rows, run_sql
from triptych.functions.trigrams import iter_text_chunks, extract_letter_trigrams
from triptych.plans import posts as queries
from triptych.plans.tables import read_table
from triptych.posts.language import LanguageDetector
from triptych.session import create_small_dataframe


def detect_languages(spark, detector, texts):
    texts_df = create_small_dataframe(spark, enumerate(texts), "id int, text string")
    return [
        language
        for _, language in sorted(
            texts_df.select("id", detector.language("text")).collect()
        )
    ]


@pytest.fixture(scope="module")
def detector(spark, awkward_dir):
    return LanguageDetector.fit(read_table(spark, awkward_dir, "documents"))


def test_trigrams_respect_word_and_text_boundaries():
    trigrams, counts = extract_letter_trigrams(
        pa.array(["Ab,c https://x.y", None, "", "É"])
    )
    decoded_trigrams = [
        "".join(chr(key >> shift & 0x1FFFFF) for shift in (42, 21, 0))
        for key in trigrams
    ]
    assert (decoded_trigrams, counts.tolist()) == (
        [" ab", "ab ", " c ", " é "],
        [3, 0, 0, 1],
    )


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * 300_000, None, "b", "c" * 200_000, "", "d" * 900_000, "e"]
    assert [
        text
        for chunk in iter_text_chunks(pa.array(texts))
        for text in chunk.to_pylist()
    ] == texts


def test_handles_edge_case_texts(spark, detector):
    # Synthetic test inputs.
    cases = {
        None: "nan",
        "": "nan",
        " ": "und",
        "123": "und",
        "Ёлка и сосна": "und",
        "https://the.example/the": "und",
    }
    cases |= {"THE CHILDREN": "en", "die Kinder 👩‍🚀": "de", "les\tenfants\n": "fr"}
    assert detect_languages(spark, detector, cases) == list(cases.values())
    assert detect_languages(spark, detector, ["nan"]) != ["nan"]


def test_detection_uses_full_text(spark, detector):
    assert detect_languages(
        spark, detector, [f"{PHRASES['en']} " * 2_000 + f"{PHRASES['de']} " * 5_000]
    ) == ["de"]


def test_large_profile_retains_rare_trigrams(spark):
    # Synthetic text: random ideographs whose trigrams are all more frequent than those of the last word.
    frequent_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x9000, 250_000))
    )
    documents = [(f"{frequent_text} {frequent_text} ёжик", "xx"), (PHRASES["en"], "en")]
    detector = LanguageDetector.fit(
        create_small_dataframe(spark, documents, "text string, lang string")
    )
    assert detector.profile.count() > 200_000
    assert detect_languages(spark, detector, ["ёжик", "children"]) == ["xx", "en"]


def test_detector_save_load_round_trip(spark, detector, tmp_path):
    detector.save(str(tmp_path))
    assert_same_rows(
        LanguageDetector.load(spark, str(tmp_path)).profile, detector.profile
    )


def test_untrained_detector_returns_undetermined(spark):
    untrained_detector = LanguageDetector.fit(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert detect_languages(spark, untrained_detector, ["hello", ""]) == ["und", "nan"]


def test_holdout_accuracy_meets_threshold(spark, sample_dir):
    statement = "SELECT doc_id, length(text) FROM documents WHERE doc_id % 5 = 0 AND lang IS NOT NULL AND text <> ''"
    text_lengths = dict(run_sql(sample_dir, statement).fetchall())
    predictions = queries.language_detector_holdout(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(text_lengths)
    is_correct = [
        row.lang == row.predicted_lang
        for row in predictions
        if text_lengths[row.doc_id] >= 200
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_post_language_matches_language_specific_words(spark, sample_dir):
    languages_by_word = defaultdict(set)
    for text, lang in run_sql(
        sample_dir, "SELECT text, lang FROM documents WHERE text || lang IS NOT NULL"
    ).fetchall():
        for word in text.lower().split():
            languages_by_word[word].add(lang)
    predictions = {
        (split, post_id): lang
        for split, post_id, lang in queries.detect_post_language(
            spark, sample_dir
        ).collect()
    }
    posts = run_sql(sample_dir, "SELECT split, id, text FROM posts", queries).fetchall()
    assert len(predictions) == len(posts)

    is_correct = []
    for split, post_id, text in posts:
        assert (predictions[split, post_id] == "nan") == (not text)
        words = set((text or "").lower().split())
        unambiguous_word_langs = [
            min(languages_by_word[word])
            for word in words
            if len(languages_by_word[word]) == 1
        ]
        if len(unambiguous_word_langs) >= 3 and len(set(unambiguous_word_langs)) == 1:
            is_correct.append(predictions[split, post_id] == unambiguous_word_langs[0])
    assert sum(is_correct) / len(is_correct) >= 0.97
