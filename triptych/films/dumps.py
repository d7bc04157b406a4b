"""Schemas of the six raw film dumps and the transforms that produce their curated tables.

In a dump, every column is a string and missing fields are null. Curation parses numeric columns and explodes
lists without deduplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, nullif

from triptych.functions.text import split_items, parse_int, parse_rating

PERFORMER_CATEGORIES = ("actor", "actress", "self")
CAREER_CATEGORIES = ("director", *PERFORMER_CATEGORIES)


def title_genres(basics: DataFrame) -> DataFrame:
    """Explode each title's genre list into one row per entry, converting empty entries to null."""
    exploded = basics.select(
        "tconst", "primarytitle", explode(split_items("genres")).alias("genre")
    )
    return exploded.withColumn("genre", nullif("genre", lit("")))


def typed_ratings(ratings: DataFrame, rating_digits: int = 3) -> DataFrame:
    """Parse ratings and vote counts. Invalid values become null, as does a rating of 10 with ``rating_digits=2``."""
    parsed_columns = {
        "averagerating": parse_rating("averagerating", rating_digits),
        "numvotes": parse_int("numvotes"),
    }
    return ratings.withColumns(parsed_columns)


def crew_pairs(crew: DataFrame) -> DataFrame:
    """Explode the crew lists into one row per title, director and writer, dropping titles where either is null."""
    title_directors = crew.withColumn("director", explode(split_items("directors")))
    return title_directors.select(
        "tconst", "director", explode(split_items("writers")).alias("writer")
    )


def typed_credits(principals: DataFrame) -> DataFrame:
    """Return credits with ``ordering`` parsed as an integer."""
    ordering = parse_int("ordering").alias("ordering")
    return principals.select(
        "tconst", "nconst", ordering, "category", "job", "characters"
    )


def unchanged(dump: DataFrame) -> DataFrame:
    """Return the dump unchanged."""
    return dump


@dataclass(frozen=True)
class DumpSpec:
    """A dump's declared columns, curation transform and curated table layout."""

    columns: tuple[str, ...]
    curate: Callable[[DataFrame], DataFrame]
    partition_column: str | None = None

    @property
    def key(self) -> str:
        """The ID column used to bucket the curated table."""
        return self.columns[0]


DUMPS = {
    "title_basics": DumpSpec(
        (
            "tconst",
            "titletype",
            "primarytitle",
            "startyear",
            "runtimeminutes",
            "genres",
        ),
        title_genres,
        "genre",
    ),
    "title_ratings": DumpSpec(("tconst", "averagerating", "numvotes"), typed_ratings),
    "title_crew": DumpSpec(("tconst", "directors", "writers"), crew_pairs),
    "name_basics": DumpSpec(
        ("nconst", "primaryname", "birthyear", "deathyear", "primaryprofession"),
        unchanged,
    ),
    "title_akas": DumpSpec(
        ("titleid", "ordering", "title", "region", "language", "isoriginaltitle"),
        unchanged,
    ),
    "title_principals": DumpSpec(
        ("tconst", "ordering", "nconst", "category", "job", "characters"),
        typed_credits,
        "category",
    ),
}
