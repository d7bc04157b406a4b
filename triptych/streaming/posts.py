"""Incrementally update daily counts, cadence features and view predictions from incoming Parquet files of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from triptych.posts.cadence import CADENCE_FEATURES, HAS_CHANNEL_AND_DATE, CadenceTable
from triptych.posts.features import (
    LANGUAGE,
    TEXT_FEATURES,
    with_channel_features,
    with_text_features,
    fill_missing_with_zero,
)
from triptych.posts.language import LanguageDetector
from triptych.posts.loading import (
    POST_KEY,
    TRAIN_COLUMNS,
    filter_split,
    normalize_posts,
)
from triptych.posts.model import ViewModel
from triptych.sources.keyed import KeyedTable
from triptych.streaming.pace import TriggerConfig

_CADENCE_INPUT_COLUMNS = (*POST_KEY, "channel_id", "datetime", "date")


def read_post_stream(
    spark: SparkSession, folder: str, split: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream posts from Parquet files, normalized to the schema used by batch jobs."""
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in TRAIN_COLUMNS.items())
    return normalize_posts(pace.reader(spark).schema(schema).parquet(folder), split)


class ChannelDailyPosts:
    """Maintains the post count, count of posts with a link, and total views per channel and calendar day."""

    def __init__(self, spark: SparkSession, output: str, expire: bool = False) -> None:
        self._spark = spark
        self._output = output
        self._days = KeyedTable(
            spark, f"{output}/days", ["channel_id", "post_day"], expire=expire
        )

    def start(
        self, posts_folder: str, pace: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Stream training posts from a folder. Deduplication keeps every id in state, so use the RocksDB store."""
        posts = with_text_features(
            read_post_stream(self._spark, posts_folder, "train", pace).filter(
                HAS_CHANNEL_AND_DATE
            )
        )
        daily_totals = (
            posts.select("id", "channel_id", "date", "post_w_link", "views")
            .dropDuplicates(["id"])
            .groupBy("channel_id", col("date").alias("post_day"))
            .agg(
                count("*").alias("num_posts"),
                F.sum("post_w_link").alias("link_posts"),
                F.sum("views").alias("total_views"),
            )
        )
        # A replayed batch must run in full to rebuild its state. The upsert is idempotent, so it needs no tag.
        writer = daily_totals.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._days.upsert(batch_df)
        )
        return pace.start(writer, self._output)

    def read(self) -> DataFrame:
        """Return the daily totals as of the last committed batch."""
        return self._days.read()


class PostCadence:
    """Maintains cadence features for posts with a channel and date. Late arrivals also update subsequent posts."""

    def __init__(self, spark: SparkSession, output: str, expire: bool = False) -> None:
        self._spark = spark
        self._output = output
        self._table = CadenceTable(spark, f"{output}/cadence", expire=expire)

    def start(
        self, posts_folder: str, pace: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Stream training posts from a folder.

        State is kept in the table, so a channel's history does not have to fit in a single state store entry.
        """
        posts = (
            read_post_stream(self._spark, posts_folder, "train", pace)
            .filter(HAS_CHANNEL_AND_DATE)
            .select(*_CADENCE_INPUT_COLUMNS)
        )
        writer = posts.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table.merge(batch_df, f"batch-{batch_id}")
        )
        return pace.start(writer, self._output)

    def read(self) -> DataFrame:
        """Return the features as of the last committed batch."""
        return self._table.read().select("id", "channel_id", *CADENCE_FEATURES)


class ViewScoring:
    """Scores new posts with a saved model. Late arrivals cause subsequent posts to be rescored."""

    def __init__(self, spark: SparkSession, output: str, expire: bool = False) -> None:
        self._spark = spark
        self._output = output
        self._history = CadenceTable(spark, f"{output}/history", expire=expire)
        self._predictions = KeyedTable(
            spark, f"{output}/predictions", ["id"], expire=expire
        )

    def start(
        self,
        posts_folder: str,
        model_folder: str,
        train_posts: DataFrame,
        channels: DataFrame,
        pace: TriggerConfig = TriggerConfig(),
        detector: LanguageDetector | None = None,
    ) -> StreamingQuery:
        """Stream new posts from a folder. The raw ``train_posts`` seed the history on the first run."""
        model = ViewModel.load(self._spark, model_folder)
        if model.languages and not detector:
            raise ValueError(
                "this model uses the language of a post, so it needs its detector"
            )
        history_columns = (
            *_CADENCE_INPUT_COLUMNS,
            *TEXT_FEATURES,
            *([LANGUAGE] if model.languages else []),
        )

        def merge_into_history(posts: DataFrame, tag: str) -> DataFrame:
            return self._history.merge(
                with_text_features(posts, detector).select(*history_columns), tag
            )

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            # If the job stops between the two writes, retrying with the same tag returns the same rows to score.
            changed_posts = filter_split(
                merge_into_history(batch_df, f"batch-{batch_id}"), "test"
            )
            predictions = model.score(
                fill_missing_with_zero(with_channel_features(changed_posts, channels))
            )
            self._predictions.upsert(
                predictions.select("id", "prediction"), f"batch-{batch_id}"
            )

        merge_into_history(normalize_posts(train_posts, "train"), "train")
        posts = read_post_stream(self._spark, posts_folder, "test", pace)
        return pace.start(posts.writeStream.foreachBatch(score_batch), self._output)

    def read(self) -> DataFrame:
        """Return ``(id, prediction)`` as of the last committed batch. Predictions are on the log scale."""
        return self._predictions.read()
