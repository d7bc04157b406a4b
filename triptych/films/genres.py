"""Reports on genres.

``genres`` has one row per title and genre entry and ``ratings`` one per rated title, like the curated
``title_basics`` and ``title_ratings``. A title that lists a genre twice is counted twice unless otherwise noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)

from triptych.functions.numeric import weighted_mean
from triptych.operators.ranking import top_k_per_group

MAX_RATING = 10


def vote_weighted_rating(count_column: str | None = None) -> Column:
    """Return the aggregate mean of ``averagerating`` weighted by ``numvotes``, times ``count_column`` if given.

    Ratings are summed as integer tenths, so the result does not depend on row order.
    """
    votes = col("numvotes").cast("double")
    rating_tenths = (col("averagerating") * 10).cast("int")
    return (
        weighted_mean(
            rating_tenths, votes * col(count_column) if count_column else votes
        )
        / 10
    )


def count_genre_titles(genres: DataFrame, genre: str) -> DataFrame:
    """Count the titles in a genre, returning an empty DataFrame if there are none."""
    return (
        genres.filter(col("genre") == genre)
        .groupBy("genre")
        .agg(count("tconst").alias("num_films"))
    )


def summarize_rated_genre(
    genres: DataFrame, ratings: DataFrame, genre: str, min_rating: float
) -> DataFrame:
    """Return the title count and maximum vote count for a genre's titles rated at least ``min_rating``."""
    matching_titles = genres.filter(col("genre") == genre).join(
        ratings.filter(col("averagerating") >= min_rating), "tconst"
    )
    return matching_titles.groupBy("genre").agg(
        count("*").alias("num_films"), F.max("numvotes").alias("max_num_votes")
    )


def build_genre_profiles(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title count (including unrated), vote-weighted rating and best title per genre with a rated title.

    The best title has the highest rating, with ties broken by most votes, then smallest ID. It is computed in the
    same aggregation as the other metrics.
    """
    flagged_ratings = ratings.withColumn("is_rated", lit(True))
    genre_ratings = genres.filter("genre IS NOT NULL").join(
        flagged_ratings, "tconst", "left"
    )
    sort_key = expr(
        """struct(averagerating IS NULL, -averagerating, numvotes IS NULL, -bigint(numvotes),
                  tconst, primarytitle, averagerating)"""
    )
    profiles = genre_ratings.groupBy("genre").agg(
        count("*").alias("num_films"),
        vote_weighted_rating().alias("avg_weighted_rating"),
        F.min(when(col("is_rated"), sort_key)).alias("best"),
    )
    return profiles.filter("best IS NOT NULL").selectExpr(
        "genre",
        "num_films",
        "avg_weighted_rating",
        "best.tconst AS best_tconst",
        "best.primarytitle AS best_film_title",
        "best.averagerating AS best_film_rating",
    )


def build_genre_profile(genres: DataFrame, ratings: DataFrame, genre: str) -> DataFrame:
    """Run :func:`build_genre_profiles` for one genre, reading only that genre's partition."""
    return build_genre_profiles(genres.filter(col("genre") == genre), ratings).drop(
        "best_tconst"
    )


def get_top_titles(genres: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` distinct titles per genre, ranked by rating, votes and ID."""
    rated_titles = (
        genres.filter("genre IS NOT NULL")
        .join(ratings.filter("averagerating IS NOT NULL"), "tconst")
        .distinct()
    )
    top_titles = top_k_per_group(
        rated_titles,
        ["genre"],
        [desc("averagerating"), desc_nulls_last("numvotes"), "tconst"],
        k,
    )
    return top_titles.select(
        "genre", "place", "tconst", "primarytitle", "averagerating", "numvotes"
    )


def summarize_rating_thresholds(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the count and maximum votes of each genre's titles at or above each integer rating from 1 to 10."""
    rated_titles = genres.filter("genre IS NOT NULL").join(
        ratings.filter("averagerating >= 1"), "tconst"
    )
    rating_bin = least(floor("averagerating").cast("int"), lit(MAX_RATING)).alias(
        "reached"
    )
    bin_stats = rated_titles.groupBy("genre", rating_bin).agg(
        count("*").alias("films"), F.max("numvotes").alias("votes")
    )
    return (
        bin_stats.withColumn("min_rating", explode(sequence(lit(1), "reached")))
        .groupBy("genre", "min_rating")
        .agg(F.sum("films").alias("num_films"), F.max("votes").alias("max_num_votes"))
    )
