"""Loads train and test posts into a single DataFrame with a common schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triptych.functions.numeric import log_views
from triptych.sources.orc import read_orc

TEST_COLUMNS = {
    "id": "bigint",
    "channel_id": "bigint",
    "date": "timestamp_ntz",
    "text": "string",
}
TRAIN_COLUMNS = {**TEST_COLUMNS, "views": "bigint"}
CHANNEL_COLUMNS = {
    "channel_id": "bigint",
    "is_private": "boolean",
    "post_count": "bigint",
    "user_count": "bigint",
}

POST_KEY = ("split", "id")
TARGET = "transformed_views"


def normalize_posts(raw_posts: DataFrame, split: str) -> DataFrame:
    """Add the split, posting timestamp, date and log target to raw posts. Only train posts have views."""
    return raw_posts.selectExpr(
        f"'{split}' AS split",
        "id",
        "channel_id",
        "CAST(date AS timestamp_ntz) AS datetime",
        "CAST(date AS date) AS date",
        "text",
        "views" if split == "train" else "CAST(NULL AS bigint) AS views",
    ).withColumn(TARGET, log_views("views"))


def combine_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both splits after applying :func:`normalize_posts`, keeping duplicates."""
    return normalize_posts(train, "train").unionByName(normalize_posts(test, "test"))


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post with its key and ``columns``. Assumes rows with the same split and id are identical."""
    return posts.select(*POST_KEY, *columns).distinct()


def filter_split(posts: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return posts.filter(col("split") == split)


def load_posts(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read the train and test ORC folders and union them with :func:`combine_splits`."""
    return combine_splits(
        read_orc(spark, train_path, TRAIN_COLUMNS),
        read_orc(spark, test_path, TEST_COLUMNS),
    )


@dataclass(frozen=True)
class PostFolders:
    """ORC input folders for the feature and model jobs."""

    train: str
    test: str
    channels: str

    def load(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Load ``(posts, channels)``, with posts from both splits."""
        return load_posts(spark, self.train, self.test), read_orc(
            spark, self.channels, CHANNEL_COLUMNS
        )
