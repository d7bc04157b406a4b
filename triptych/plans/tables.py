"""Schemas and reader for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "posts_train": "id bigint, channel_id bigint, date timestamp_ntz, text string, views bigint",
    "posts_test": "id bigint, channel_id bigint, date timestamp_ntz, text string",
    "posts_test_views": "id bigint, views bigint",
    "channels": "channel_id bigint, title string, is_private boolean, post_count bigint, user_count bigint",
    "documents": "doc_id bigint, text string, lang string",
    "image_manifest": "sample_id bigint, split string, image string, label bigint",
    "image_files": "image string, content binary",
    "image_embeddings": "vec_id bigint, split string, label bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
