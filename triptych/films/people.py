"""Reports on careers and collaborations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from triptych.films.dumps import CAREER_CATEGORIES, PERFORMER_CATEGORIES
from triptych.films.genres import vote_weighted_rating
from triptych.functions.text import distinct_items
from triptych.operators.joins import lookup_join
from triptych.operators.ranking import top_k_per_group
from triptych.sources.scratch import materialize

# 2^15 registers give the HyperLogLog sketch a standard error of about 0.6%.
SKETCH_PRECISION = 15


def filter_credits(credits: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Return ``(tconst, nconst)`` for credits in ``categories`` where both IDs are non-null, keeping duplicates."""
    return (
        credits.filter(col("category").isin(*categories))
        .select("tconst", "nconst")
        .dropna()
    )


def summarize_careers(
    genres: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return title counts, maximum vote count and vote-weighted rating for each director and performer.

    Each credit contributes one record per genre entry of its title, so ``num_films`` counts a title once for
    each of its genres; ``distinct_titles`` counts it once.
    """
    credit_counts = (
        filter_credits(credits, CAREER_CATEGORIES)
        .groupBy("nconst", "tconst")
        .agg(count("*").alias("credits"))
    )
    career_records = lookup_join(
        credit_counts, _build_title_records(genres, ratings), "tconst", "inner"
    )
    return (
        career_records.withColumn("records", expr("records * credits"))
        .groupBy("nconst")
        .agg(*_career_aggregates(), count("*").alias("distinct_titles"))
        .select(
            "nconst", "num_films", "distinct_titles", "max_votes", "avg_weighted_rating"
        )
    )


def summarize_director_collaborators(
    genres: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    names: DataFrame,
    credits: DataFrame,
    director_id: str,
) -> DataFrame:
    """Return collaboration metrics and both :func:`summarize_careers` results for each of a director's performers.

    Expects curated tables. A collaboration record combines a performer's credit, a genre entry and one of the
    director's crew pairs on a title; counts are multiplied to avoid join fan-out. Both people must have a row in
    ``names`` and a career summary. Performers with the same name and career metrics are grouped into one row.
    """
    pair_counts = (
        crew.filter(col("director") == director_id)
        .groupBy("tconst", "director")
        .agg(count("*").alias("pairs"))
    )
    directed_titles = (
        _build_title_records(genres, ratings)
        .join(pair_counts, "tconst")
        .withColumn("records", expr("records * pairs"))
    )
    collaborations = materialize(
        lookup_join(
            filter_credits(credits, PERFORMER_CATEGORIES),
            materialize(directed_titles),
            "tconst",
            "inner",
        )
    )

    person_ids = collaborations.select(
        explode(array("nconst", lit(director_id))).alias("nconst")
    ).distinct()
    career_stats = summarize_careers(
        genres, ratings, lookup_join(credits, person_ids, "nconst", "left_semi")
    )
    people = materialize(
        career_stats.join(names.select("nconst", "primaryname"), "nconst")
    )

    director_stats = _prefix_role_columns(
        people.filter(col("nconst") == director_id), "director"
    ).withColumnRenamed("nconst", "director")
    performer_stats = _prefix_role_columns(people, "fav")
    enriched = lookup_join(
        lookup_join(collaborations, performer_stats, "nconst", "inner"),
        director_stats,
        "director",
        "inner",
    )
    return enriched.groupBy(
        *director_stats.columns[1:], *performer_stats.columns[1:]
    ).agg(*_career_aggregates())


def summarize_director_performer_pairs(
    crew: DataFrame, credits: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return collaboration metrics for each director-performer pair, counting each shared title once.

    ``crew`` is the raw dump, with an unexploded ``directors`` list.
    """
    collaborations = _join_directors_to_performers(
        crew.select("tconst", "directors").join(ratings, "tconst", "left"), credits
    )
    return collaborations.groupBy("director", "performer").agg(
        count("*").alias("num_titles"),
        F.max("numvotes").alias("max_votes"),
        vote_weighted_rating().alias("avg_weighted_rating"),
    )


def find_most_frequent_performers(
    crew: DataFrame, credits: DataFrame, names: DataFrame
) -> DataFrame:
    """Return each director's most frequent performer, excluding the director and breaking ties by smallest ID.

    ``crew`` is the raw dump, with an unexploded ``directors`` list.
    """
    collaborations = _join_directors_to_performers(
        crew.select("tconst", "directors"), credits
    ).filter("director != performer")
    title_counts = collaborations.groupBy("director", "performer").agg(
        count("*").alias("num_titles")
    )
    top_performers = top_k_per_group(
        title_counts, ["director"], [desc("num_titles"), "performer"], 1
    )
    for role in ("director", "performer"):
        top_performers = lookup_join(
            top_performers,
            names.selectExpr(f"nconst AS {role}", f"primaryname AS {role}_name"),
            role,
        )
    return top_performers.select(
        "director", "director_name", "performer", "performer_name", "num_titles"
    )


def count_people_per_genre(basics: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the exact credit count and approximate distinct count of people per genre and credit category.

    ``basics`` is the raw dump, with an unexploded ``genres`` list.
    """
    valid_credits = credits.select("tconst", "nconst", "category").dropna()
    return (
        lookup_join(
            valid_credits,
            basics.select("tconst", distinct_items("genres").alias("genres")),
            "tconst",
            "inner",
        )
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "category")
        .agg(
            count("*").alias("num_credits"),
            hll_sketch_estimate(hll_sketch_agg("nconst", SKETCH_PRECISION)).alias(
                "approx_people"
            ),
        )
    )


def _build_title_records(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per title with its rating, votes and number of genre entries (``records``)."""
    return (
        genres.groupBy("tconst")
        .agg(count("*").alias("records"))
        .join(ratings, "tconst", "left")
    )


def _career_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("num_films"),
        F.max("numvotes").alias("max_votes"),
        vote_weighted_rating("records").alias("avg_weighted_rating"),
    ]


def _prefix_role_columns(people: DataFrame, role: str) -> DataFrame:
    return people.selectExpr(
        "nconst",
        f"primaryname AS {role}_name",
        f"num_films AS {role}_num_films",
        f"avg_weighted_rating AS {role}_avg_rating",
        f"max_votes AS {role}_max_votes",
    )


def _join_directors_to_performers(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per title, distinct director and distinct performer, keeping the columns of ``titles``."""
    performers = (
        filter_credits(credits, PERFORMER_CATEGORIES)
        .withColumnRenamed("nconst", "performer")
        .distinct()
    )
    directed_titles = titles.filter("directors IS NOT NULL").withColumn(
        "directors", distinct_items("directors")
    )
    return lookup_join(performers, directed_titles, "tconst", "inner").withColumn(
        "director", explode("directors")
    )
