"""Data quality checks for the keys and targets that the post features rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count, count_if

from triptych.operators.joins import lookup_join
from triptych.posts.loading import POST_KEY
from triptych.sources.scratch import materialize
from triptych.sources.versions import publish

VALIDATION_RULES = {
    "no_channel": "channel_id IS NULL",
    "no_date": "datetime IS NULL",
    "unknown_channel": "channel_id IS NOT NULL AND listed IS NULL",
    "zero_users": "user_count = 0",
    "bad_views": "split = 'train' AND (views IS NULL OR views < 0)",
    "in_both_splits": "splits > 1",
}


def validate_posts(
    posts: DataFrame, channels: DataFrame, quarantine_path: str
) -> DataFrame:
    """Count rows, distinct posts and violations of each of the ``VALIDATION_RULES`` per split.

    Invalid and duplicate posts are written to ``quarantine_path`` with their text, number of ``copies`` and failure
    ``reasons``, so that they can be repaired from there.
    """
    post_columns = (*POST_KEY, "channel_id", "datetime", "views")
    deduplicated = posts.groupBy(*post_columns).agg(count("*").alias("copies"))
    with_split_counts = deduplicated.withColumn(
        "splits", count("*").over(Window.partitionBy("id"))
    )
    enriched = lookup_join(
        with_split_counts,
        channels.selectExpr("channel_id", "user_count", "true AS listed"),
        "channel_id",
    )

    conditions = {**VALIDATION_RULES, "repeated": "copies > 1"}
    reasons_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    checked = materialize(
        enriched.selectExpr(
            *post_columns, "copies", f"array_compact(array({reasons_sql})) AS reasons"
        )
    )
    invalid_posts = checked.filter("size(reasons) > 0")
    texts = lookup_join(
        posts.select(*POST_KEY, "text"),
        invalid_posts.select(*POST_KEY),
        POST_KEY,
        "left_semi",
    )
    publish(
        invalid_posts.join(
            texts.dropDuplicates(list(POST_KEY)), list(POST_KEY), "left"
        ),
        quarantine_path,
    )
    return checked.groupBy("split").agg(
        F.sum("copies").alias("num_rows"),
        count("*").alias("num_posts"),
        *(
            count_if(array_contains("reasons", name)).alias(name)
            for name in VALIDATION_RULES
        ),
    )
