"""Incrementally update per-genre rating statistics as rating files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from triptych.films.dumps import DUMPS, typed_ratings
from triptych.films.genres import vote_weighted_rating
from triptych.sources.delimited import Dialect, normalize_nulls, text_schema
from triptych.sources.versions import VersionedFolder
from triptych.streaming.fixed import materialize_static_side
from triptych.streaming.pace import TriggerConfig


class GenreRatings:
    """Maintains the number of rated records, maximum vote count and vote-weighted rating per genre."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._output = output
        self._table = VersionedFolder(spark, f"{output}/genres")

    def start(
        self,
        ratings_folder: str,
        genres: DataFrame,
        dialect: Dialect = Dialect(),
        pace: TriggerConfig = TriggerConfig(),
    ) -> StreamingQuery:
        """Stream delimited rating files from a folder. ``genres`` has one row per title and genre entry.

        The state is only one row per genre, so the full table is published after every micro-batch.
        """
        reader = pace.reader(self._spark).schema(
            text_schema(DUMPS["title_ratings"].columns)
        )
        raw_ratings = reader.options(**dialect.options()).csv(ratings_folder)
        ratings = typed_ratings(normalize_nulls(raw_ratings, dialect.null_marker))
        genre_stats = (
            ratings.join(
                materialize_static_side(
                    genres.select("tconst", "genre").dropna(), "tconst"
                ),
                "tconst",
            )
            .groupBy("genre")
            .agg(
                count("*").alias("num_films"),
                F.max("numvotes").alias("max_num_votes"),
                vote_weighted_rating().alias("avg_weighted_rating"),
            )
        )
        writer = genre_stats.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self._table.write(batch_df)
        )
        return pace.start(writer, self._output)

    def read(self) -> DataFrame:
        """Return the genre statistics as of the last committed batch."""
        return self._table.read()
