"""Tests for film reports on a synthetic catalog small enough to verify by hand."""

import json
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from triptych.films import genres, markets, people
from triptych.films.dumps import DUMPS
from triptych.films.validation import validate_dumps
from triptych.functions.text import parse_int, parse_rating
from triptych.plans import films
from triptych.session import create_small_dataframe
from triptych.sources.versions import read_published

RAW_DUMPS = {
    "title_basics": [
        ("t1", None, "Alpha", None, None, "Comedy,Drama"),
        ("t2", None, "Beta", None, None, "Comedy"),
        ("t3", None, "Gamma", None, None, "Comedy"),
        ("t4", None, "Delta", None, None, None),
        ("t5", None, "Epsilon", None, None, "Comedy"),
        ("t6", None, "Zeta", None, None, "Western"),
    ],
    "title_ratings": [
        ("t1", "8.0", "100"),
        ("t2", "10.0", "10"),
        ("t4", "9,0", "5"),
        ("t5", "3.0", "90"),
    ],
    "title_crew": [
        ("t1", "d1", "d1,w1"),
        ("t2", "d1", "d1"),
        ("t3", "d1", None),
        ("t5", "w1", "w1"),
    ],
    "name_basics": [
        ("d1", "Dee"),
        ("a1", "Ari"),
        ("a2", "Ari"),
        ("a3", "Ari"),
        ("w1", "Wyn"),
    ],
    "title_akas": [
        ("t1", "1", "Alfa", "RU"),
        ("t1", "2", "Alpha", "US"),
        *[("t9", "1", "Lost", "RU")] * 3,
    ],
    "title_principals": [
        *[(title_id, "1", "d1", "director") for title_id in ("t1", "t2")],
        *[(title_id, "2", "a1", "actor") for title_id in ("t1", "t2", "t3")],
        *[
            (title_id, "3", person_id, "self")
            for title_id in ("t2", "t5")
            for person_id in ("a2", "a3")
        ],
    ],
}


@pytest.fixture(scope="module")
def dumps(spark):
    schemas = {
        name: ", ".join(f"{column} string" for column in dump.columns)
        for name, dump in DUMPS.items()
    }
    return {
        name: create_small_dataframe(spark, rows, schemas[name])
        for name, rows in RAW_DUMPS.items()
    }


@pytest.fixture(scope="module")
def tables(dumps):
    aliases = ("genres", "ratings", "crew", "names", "akas", "credits")
    return SimpleNamespace(
        **{
            alias: DUMPS[name].curate(dumps[name])
            for alias, name in zip(aliases, DUMPS)
        }
    )


def test_parses_numbers_leniently(spark):
    raw_df = create_small_dataframe(
        spark,
        [(" 7 ",), ("10.0",), ("3.95",), ("7,5",), ("12k",), ("99999999999",)],
        "t string",
    )
    parsed_columns = {
        "rating": parse_rating("t"),
        "narrow": parse_rating("t", digits=2),
        "whole": parse_int("t"),
    }
    assert_same_rows(
        raw_df.withColumns(parsed_columns),
        [
            (" 7 ", Decimal("7.0"), Decimal("7.0"), 7),
            ("10.0", Decimal("10.0"), None, None),
            ("3.95", Decimal("4.0"), Decimal("4.0"), None),
            *[(text, None, None, None) for text in ("7,5", "12k", "99999999999")],
        ],
    )


def test_genre_reports(tables):
    assert collect_sorted_rows(genres.count_genre_titles(tables.genres, "Comedy")) == [
        ("Comedy", 4)
    ]
    assert collect_sorted_rows(genres.count_genre_titles(tables.genres, "comedy")) == []
    assert collect_sorted_rows(
        genres.summarize_rated_genre(tables.genres, tables.ratings, "Comedy", 4)
    ) == [("Comedy", 2, 100)]
    assert_same_rows(
        genres.build_genre_profile(tables.genres, tables.ratings, "Comedy"),
        [("Comedy", 4, 5.85, "Beta", 10)],
    )
    assert (
        collect_sorted_rows(
            genres.build_genre_profile(tables.genres, tables.ratings, "Western")
        )
        == []
    )


def test_writer_director_titles_require_localized_title(tables):
    titles_df = markets.find_writer_director_titles(
        tables.genres, tables.crew, tables.names, tables.akas, "Comedy", "RU"
    )
    assert collect_sorted_rows(titles_df) == [("Comedy", "Dee", "Alpha", "Alfa")]


def test_collaborator_summary_counts_records_and_merges_people_with_same_name_and_stats(
    tables,
):
    input_dfs = (
        tables.genres,
        tables.ratings,
        tables.crew,
        tables.names,
        tables.credits,
    )
    director_stats = ("Dee", 3, 1700 / 210, 100)
    expected = [
        (*director_stats, "Ari", 4, 1700 / 210, 100, 5, 100, 3300 / 410),
        (*director_stats, "Ari", 2, 3.7, 90, 2, 10, 10.0),
    ]
    assert_same_rows(
        people.summarize_director_collaborators(*input_dfs, "d1"), expected
    )


def test_director_without_credits_has_no_collaborators(tables):
    input_dfs = (
        tables.genres,
        tables.ratings,
        tables.crew,
        tables.names,
        tables.credits,
    )
    assert people.summarize_director_collaborators(*input_dfs, "w1").isEmpty()


def test_invalid_rows_are_quarantined_with_failed_rule(spark, dumps, tmp_path):
    failure_counts = {
        row.rule: row.failed_rows
        for row in validate_dumps(dumps, str(tmp_path)).collect()
    }
    assert len(failure_counts) == 10
    expected_failures = {
        "rating_unreadable": 1,
        "aka_without_title": 3,
        "aka_repeated": 2,
    }
    assert {
        rule: count for rule, count in failure_counts.items() if count
    } == expected_failures
    quarantined_records = {
        row.rule: json.loads(row.record)
        for row in read_published(spark, str(tmp_path)).collect()
    }
    assert quarantined_records.keys() == expected_failures.keys()
    assert quarantined_records["rating_unreadable"] == {
        "tconst": "t4",
        "averagerating": "9,0",
        "numvotes": "5",
    }


def test_approx_people_counts_are_within_tolerance(spark, data_dir):
    statement = """
        SELECT genre, category, count(*), count(DISTINCT nconst)
        FROM (SELECT DISTINCT * FROM genre_items) JOIN credits USING (tconst)
        WHERE genre IS NOT NULL AND category IS NOT NULL AND nconst IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    exact_counts = run_sql(data_dir, statement, films).fetchall()
    for actual, expected in zip(
        collect_sorted_rows(films.approx_people_per_genre(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.03, abs=1)
