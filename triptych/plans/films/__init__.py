"""Built-in film queries.

Reports on a single genre or director read the curated catalog to benefit from its partitioning and bucketing. Reports
on the full dataset scan the dumps directly. The dumps may be Parquet or TSV.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triptych.films import genres, markets, network, people
from triptych.films.catalog import FilmCatalog, open_dumps
from triptych.films.dumps import CAREER_CATEGORIES, DUMPS, PERFORMER_CATEGORIES
from triptych.films.validation import validate_dumps
from triptych.sources.catalog import DEFAULT_BUCKETS
from triptych.sources.scratch import get_application_folder, new_scratch_path

DEFAULT_GENRE = "Comedy"
DEFAULT_MIN_RATING = 4.0
DEFAULT_REGION = "RU"
DEFAULT_DIRECTOR = "nm99000001"


def title_genres_table(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the curated table of titles and their genres, partitioned by genre."""
    return _get_catalog(spark, data_dir, buckets).table("title_basics")


def title_ratings_table(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the curated table of typed ratings and vote counts."""
    return _get_catalog(spark, data_dir, buckets).table("title_ratings")


def title_crew_table(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the curated table of director-writer pairs for each title."""
    return _get_catalog(spark, data_dir, buckets).table("title_crew")


def performer_credits_table(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return performer credits, scanning only the performer partitions of the curated credits table."""
    credits = _get_catalog(spark, data_dir, buckets).table("title_principals")
    performer_credits = credits.filter(col("category").isin(*PERFORMER_CATEGORIES))
    return performer_credits.select(
        "tconst", "nconst", "ordering", "category", "job", "characters"
    )


def genre_title_count(
    spark: SparkSession,
    data_dir: str,
    genre: str = DEFAULT_GENRE,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Count the titles in a genre."""
    return genres.count_genre_titles(
        _get_catalog(spark, data_dir, buckets).table("title_basics"), genre
    )


def rated_genre_summary(
    spark: SparkSession,
    data_dir: str,
    genre: str = DEFAULT_GENRE,
    min_rating: float = DEFAULT_MIN_RATING,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return the title count and maximum vote count for a genre's titles rated at least ``min_rating``."""
    tables = _get_catalog(spark, data_dir, buckets).tables(
        "title_basics", "title_ratings"
    )
    return genres.summarize_rated_genre(*tables, genre, min_rating)


def genre_profile(
    spark: SparkSession,
    data_dir: str,
    genre: str = DEFAULT_GENRE,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return the title count, vote-weighted rating and top title for a genre."""
    return genres.build_genre_profile(
        *_get_catalog(spark, data_dir, buckets).tables("title_basics", "title_ratings"),
        genre,
    )


def writer_director_titles(
    spark: SparkSession,
    data_dir: str,
    genre: str = DEFAULT_GENRE,
    region: str = DEFAULT_REGION,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Find a genre's titles that were written by their director, with their localized titles for ``region``."""
    tables = _get_catalog(spark, data_dir, buckets).tables(
        "title_basics", "title_crew", "name_basics", "title_akas"
    )
    return markets.find_writer_director_titles(*tables, genre, region)


def director_collaborators(
    spark: SparkSession,
    data_dir: str,
    director: str = DEFAULT_DIRECTOR,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return career and collaboration statistics for a director and each performer they worked with."""
    table_names = (
        "title_basics",
        "title_ratings",
        "title_crew",
        "name_basics",
        "title_principals",
    )
    return people.summarize_director_collaborators(
        *_get_catalog(spark, data_dir, buckets).tables(*table_names), director
    )


def all_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count, vote-weighted rating and top title for every genre."""
    return genres.build_genre_profiles(
        *_curated(spark, data_dir, "title_basics", "title_ratings")
    )


def top_titles_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated titles in each genre."""
    return genres.get_top_titles(
        *_curated(spark, data_dir, "title_basics", "title_ratings"), k
    )


def genre_rating_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles per genre at or above each integer rating threshold."""
    return genres.summarize_rating_thresholds(
        *_curated(spark, data_dir, "title_basics", "title_ratings")
    )


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career statistics for every director and performer."""
    return people.summarize_careers(
        *_curated(spark, data_dir, "title_basics", "title_ratings"),
        _read_credits(spark, data_dir),
    )


def writer_director_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize writer-directors and the titles they both wrote and directed, by genre and region."""
    dumps = _dumps(
        spark, data_dir, "title_basics", "title_crew", "name_basics", "title_akas"
    )
    return markets.summarize_writer_director_markets(*dumps)


def director_performer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collaboration statistics for every director-performer pair with a shared title."""
    dumps = *_dumps(spark, data_dir, "title_crew"), _read_credits(
        spark, data_dir, PERFORMER_CATEGORIES
    )
    return people.summarize_director_performer_pairs(
        *dumps, *_curated(spark, data_dir, "title_ratings")
    )


def director_favourite_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the performer who shares the most titles with each director."""
    crew, names = _dumps(spark, data_dir, "title_crew", "name_basics")
    return people.find_most_frequent_performers(
        crew, _read_credits(spark, data_dir, PERFORMER_CATEGORIES), names
    )


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of people per genre and credit category."""
    return people.count_people_per_genre(
        *_dumps(spark, data_dir, "title_basics", "title_principals")
    )


def collaboration_hops(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_DIRECTOR
) -> DataFrame:
    """Compute the hop count from ``start`` to every reachable person, where each hop is a shared title."""
    return network.compute_collaboration_hops(_read_credits(spark, data_dir), start)


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of people linked by shared titles."""
    return network.find_collaboration_components(_read_credits(spark, data_dir))


def collaboration_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's centrality in the graph of people linked by shared titles."""
    return network.compute_collaboration_centrality(_read_credits(spark, data_dir))


def film_dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dumps and return the checked and failed row counts for each data quality rule."""
    return validate_dumps(
        dict(zip(DUMPS, _dumps(spark, data_dir, *DUMPS))),
        new_scratch_path(spark, "film-quarantine"),
    )


def _dumps(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    dumps = open_dumps(spark, data_dir)
    return [dumps.read(spark, name) for name in names]


def _read_credits(
    spark: SparkSession, data_dir: str, categories: tuple[str, ...] = CAREER_CATEGORIES
) -> DataFrame:
    return open_dumps(spark, data_dir).read(
        spark, "title_principals", col("category").isin(*categories)
    )


def _curated(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [
        DUMPS[name].curate(dump)
        for name, dump in zip(names, _dumps(spark, data_dir, *names))
    ]


def _get_catalog(spark: SparkSession, data_dir: str, buckets: int) -> FilmCatalog:
    """Return the catalog for ``data_dir``, scoped to the current Spark application."""
    scratch_dir = get_application_folder(spark)
    database = (
        "films_" + hashlib.sha256(f"{scratch_dir} {data_dir}".encode()).hexdigest()[:12]
    )
    return FilmCatalog(
        spark,
        open_dumps(spark, data_dir),
        database,
        f"{scratch_dir}/{database}",
        buckets,
    )
