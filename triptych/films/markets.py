"""Reports on writer-director titles by release region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, count_distinct, explode

from triptych.functions.text import distinct_items, non_empty_items
from triptych.operators.joins import lookup_join


def find_writer_director_titles(
    genres: DataFrame,
    crew: DataFrame,
    names: DataFrame,
    akas: DataFrame,
    genre: str,
    region: str,
) -> DataFrame:
    """Return a genre's titles written by their director, one row per writer-director and local title in ``region``.

    Expects curated tables. Duplicate list entries and duplicate local titles produce duplicate rows.
    """
    writer_directors = crew.filter("director = writer").selectExpr(
        "tconst", "director AS nconst"
    )
    titles = genres.filter(col("genre") == genre).join(writer_directors, "tconst")
    titles_with_names = lookup_join(
        titles, names.select("nconst", "primaryname"), "nconst", "inner"
    )
    local_titles = akas.filter(col("region") == region).selectExpr(
        "titleid AS tconst", "title"
    )
    return lookup_join(local_titles, titles_with_names, "tconst", "inner").select(
        "genre", "primaryname", "primarytitle", "title"
    )


def summarize_writer_director_markets(
    basics: DataFrame, crew: DataFrame, names: DataFrame, akas: DataFrame
) -> DataFrame:
    """Count distinct writer-directors and their distinct titles per genre and region.

    Expects raw dumps: intersecting a title's director and writer lists avoids exploding them into pairs.
    """
    writer_director_ids = array_intersect(
        non_empty_items("directors"), non_empty_items("writers")
    )
    writer_directors = crew.select(
        "tconst", explode(writer_director_ids).alias("nconst")
    )
    matched_directors = lookup_join(
        writer_directors, names.select("nconst"), "nconst", "left_semi"
    )
    regions = (
        akas.filter("region IS NOT NULL")
        .selectExpr("titleid AS tconst", "region")
        .distinct()
    )
    releases = matched_directors.join(basics.select("tconst", "genres"), "tconst").join(
        regions, "tconst"
    )
    return (
        releases.withColumn("genre", explode(distinct_items("genres")))
        .groupBy("genre", "region")
        .agg(
            count_distinct("tconst").alias("num_titles"),
            count_distinct("nconst").alias("num_directors"),
        )
    )
