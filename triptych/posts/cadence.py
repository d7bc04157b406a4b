"""Posting cadence features for each post within its channel.

Window functions over individual posts are avoided because the data can be heavily skewed by channel. Instead, posts
are indexed with a range sort, windows run over one row per channel and day, and the daily aggregates are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    least,
    lit,
    max_by,
    trunc,
    try_divide,
    when,
)

from triptych.operators.joins import lookup_join
from triptych.operators.ranking import with_global_index
from triptych.posts.loading import POST_KEY, TARGET, deduplicate_posts
from triptych.sources.keyed import WRITTEN_IN, KeyedTable
from triptych.sources.scratch import materialize, scratch_scope

CADENCE_FEATURES = (
    "days_since_first_post",
    "avg_num_posts_per_day",
    "post_row_number_over_day",
)
HAS_CHANNEL_AND_DATE = "channel_id IS NOT NULL AND date IS NOT NULL"

_DERIVED_COLUMNS = ("first_post_day", "post_number", *CADENCE_FEATURES)
_CHANNEL_DAY = ("channel_id", "date")
# Day number used as the grouping and join key for posts with a null date.
_NULL_DAY_SENTINEL = -(1 << 31)


def with_cadence(
    posts: DataFrame,
    prior_totals: DataFrame | None = None,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Add ``first_post_day``, ``post_number`` and the ``CADENCE_FEATURES`` to deduplicated posts.

    Posts are ordered by time, id and split within each channel; the average includes the current post. Posts without
    a channel or date get nulls. ``prior_totals`` summarizes the history before ``posts`` as
    ``(channel_id, earlier_posts, earlier_first_day)``. ``channels`` must have one row per channel; its columns are
    joined to the daily aggregates to avoid an extra shuffle of the posts.
    """
    indexed = with_global_index(
        posts, ["channel_id", "datetime", "id", "split"], "_position"
    )
    indexed = indexed.selectExpr(
        "*", f"nvl(unix_date(date), {_NULL_DAY_SENTINEL}) AS _day"
    )
    channel_window = Window.partitionBy("channel_id")
    has_date = col("date").isNotNull()
    daily_stats = (
        indexed.filter("channel_id IS NOT NULL")
        .groupBy(*_CHANNEL_DAY, "_day")
        .agg(F.min(when(has_date, col("_position"))).alias("_day_start"))
        .withColumns(
            {
                "first_post_day": F.min("date").over(channel_window),
                "_before_day": col("_day_start")
                - F.min("_day_start").over(channel_window),
            }
        )
    )
    if prior_totals is not None:
        daily_stats = daily_stats.join(prior_totals, "channel_id", "left").withColumns(
            {
                "first_post_day": least("earlier_first_day", "first_post_day"),
                "_before_day": expr("_before_day + coalesce(earlier_posts, 0)"),
            }
        )
    daily_stats = daily_stats.withColumn(
        "first_post_day", when(has_date, col("first_post_day"))
    ).drop("date")
    base_columns = posts.columns
    if channels is not None:
        daily_stats, base_columns = (
            daily_stats.join(channels, "channel_id", "left"),
            base_columns + channels.drop("channel_id").columns,
        )
    enriched = lookup_join(indexed, daily_stats, ["channel_id", "_day"]).selectExpr(
        *(f"`{name}`" for name in base_columns),
        "first_post_day",
        "_before_day + _position - _day_start + 1 AS post_number",
        "datediff(date, first_post_day) AS days_since_first_post",
        "int(_position - _day_start + 1) AS post_row_number_over_day",
    )
    return enriched.selectExpr(
        "*", "post_number / (days_since_first_post + 1) AS avg_num_posts_per_day"
    )


def previous_days_features(posts: DataFrame) -> DataFrame:
    """For each post, compute its channel's post count, posting rate and mean target over all previous days.

    The post's own day is excluded to prevent target leakage.
    """
    deduplicated = deduplicate_posts(posts, *_CHANNEL_DAY, TARGET)
    daily_stats = (
        deduplicated.filter(HAS_CHANNEL_AND_DATE)
        .groupBy(*_CHANNEL_DAY)
        .agg(
            count("*").alias("posts"),
            F.sum(TARGET).alias("total"),
            count(TARGET).alias("targets"),
        )
    )
    prior_window = (
        Window.partitionBy("channel_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_stats.select(
        *_CHANNEL_DAY,
        coalesce(F.sum("posts").over(prior_window), lit(0)).alias("previous_posts"),
        (
            F.sum("posts").over(prior_window)
            / datediff("date", F.min("date").over(prior_window))
        ).alias("previous_posts_per_day"),
        try_divide(
            F.sum("total").over(prior_window), F.sum("targets").over(prior_window)
        ).alias("previous_mean_target"),
    )
    return lookup_join(deduplicated, history, _CHANNEL_DAY).drop(*_CHANNEL_DAY, TARGET)


class CadenceTable(KeyedTable):
    """An incrementally updated table of posts and cadence features that supports out-of-order batches.

    Posts are partitioned by ``month``, and an auxiliary table holds each channel's post count and first post date.
    This lets a merge prune all partitions before the month of the oldest incoming post.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = 16,
        expire: bool = False,
    ) -> None:
        super().__init__(
            spark, f"{folder}/posts", POST_KEY, ["month"], compact_after, expire
        )
        self._totals = KeyedTable(
            spark, f"{folder}/channels", ["channel_id"], (), compact_after, expire
        )

    def merge(self, batch: DataFrame, tag: str = "") -> DataFrame:
        """Upsert a batch of posts and return the inserted or updated rows.

        Only channels in the batch are recomputed, each from the date of its earliest incoming post. Columns other
        than the key, ``channel_id``, ``datetime`` and ``date`` are passed through. The merge is idempotent: posts
        that are already stored have no effect, and reusing a ``tag`` returns the original result.
        """
        version = self._folder.find(tag)
        if version is None:
            with scratch_scope(batch.sparkSession):
                changed = (
                    self._changed_by(batch)
                    if self.exists()
                    else with_cadence(batch.distinct())
                )
                version = self.upsert(
                    changed.withColumn("month", trunc("date", "month")), tag
                )
        return self.changes(version)

    def _changed_by(self, batch: DataFrame) -> DataFrame:
        affected_posts = materialize(self._reopened_by(batch))
        stored_count = count(f"_stored_{CADENCE_FEATURES[0]}").alias("reopened")
        prior_totals = (
            affected_posts.groupBy("channel_id")
            .agg(stored_count)
            .join(self._channel_totals(), "channel_id")
            .selectExpr(
                "channel_id",
                "posts - reopened AS earlier_posts",
                "first_day AS earlier_first_day",
            )
        )
        is_unchanged = " AND ".join(
            f"{name} = _stored_{name}" for name in CADENCE_FEATURES
        )
        return (
            with_cadence(affected_posts, prior_totals)
            .filter(f"({is_unchanged}) IS NOT TRUE")
            .select(*batch.columns, *_DERIVED_COLUMNS)
        )

    def _reopened_by(self, batch: DataFrame) -> DataFrame:
        """Return the incoming posts and the stored posts they may affect, deduplicated, with any stored features."""
        start_dates = materialize(
            batch.filter(HAS_CHANNEL_AND_DATE)
            .groupBy("channel_id")
            .agg(F.min("date").alias("_since"))
        )
        min_date = lit(start_dates.agg(F.min("_since")).first()[0]).cast("date")
        recent_posts = self.read_with_superseded().filter(
            col("month") >= trunc(min_date, "month")
        )
        return (
            lookup_join(
                recent_posts.filter(col("date") >= min_date),
                start_dates,
                "channel_id",
                "inner",
            )
            .filter("date >= _since")
            .unionByName(batch, allowMissingColumns=True)
            .groupBy(*batch.columns)
            .agg(
                *(
                    max_by(name, WRITTEN_IN).alias(f"_stored_{name}")
                    for name in CADENCE_FEATURES
                )
            )
        )

    def _channel_totals(self) -> DataFrame:
        """Return ``posts`` and ``first_day`` per channel, refreshed on read so a failed run cannot leave them stale."""
        latest_version = self._folder.latest()
        changes_by_channel = (
            self.changes(latest_version)
            .filter(HAS_CHANNEL_AND_DATE)
            .groupBy("channel_id")
        )
        totals = changes_by_channel.agg(
            F.max("post_number").alias("posts"),
            F.min("first_post_day").alias("first_day"),
        )
        self._totals.upsert(totals, f"after-{latest_version.number}")
        return self._totals.read()
