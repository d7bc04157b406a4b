"""Bucketed Parquet catalog tables with statistics, replaced through a fully written staging table."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract
from pyspark.sql.types import StructType

from triptych.sources import files
from triptych.sources.versions import VersionedFolder

DEFAULT_BUCKETS = 4
BUCKET_BYTES = 1 << 30

_CONTENT_PROPERTY = "triptych.content"
_BUCKET_IN_FILE_NAME = r"_(\d+)\.[^/_]*$"


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table."""

    bucket_column: str
    partition_column: str | None = None
    buckets: int = DEFAULT_BUCKETS


@dataclass(frozen=True)
class TableInfo:
    """Table layout and statistics recorded in the catalog."""

    layout: TableLayout
    num_rows: int
    size_in_bytes: int


def estimate_bucket_count(source_bytes: int) -> int:
    """Return the default bucket count, doubled until there is at most 1 GiB of source data per bucket."""
    num_buckets = DEFAULT_BUCKETS
    while num_buckets * BUCKET_BYTES < source_bytes:
        num_buckets *= 2
    return num_buckets


def write_table(
    df: DataFrame,
    name: str,
    folder: str,
    layout: TableLayout,
    content_id: str | None = None,
) -> None:
    """Write ``df`` under ``folder`` as the external table ``name`` and compute its statistics.

    The table is built under a staging name and renamed to ``name`` only when complete. ``content_id`` identifies
    the data and layout: if the latest committed version has that id, a rerun reuses its files and resumes from there.
    """
    spark = df.sparkSession
    content_id = content_id or uuid.uuid4().hex
    target = VersionedFolder(spark, files.qualify_path(spark, folder))
    committed = next(
        (
            version
            for version in target.versions()[-1:]
            if version.tag.startswith(content_id)
        ),
        None,
    )
    if (
        committed
        and _get_table_metadata(spark, name)
        .get("table_properties", {})
        .get(_CONTENT_PROPERTY)
        == committed.path
    ):
        return

    staging_table = f"{name}_staging"
    _unregister_table(spark, staging_table)
    if committed:
        _register_table(spark, staging_table, committed.path, df.schema, layout)
    else:
        tag = f"{content_id}-{target.next_number()}"
        committed = target.add(
            lambda path: _write(df, staging_table, path, layout), tag
        )
    spark.sql(f"ANALYZE TABLE {staging_table} COMPUTE STATISTICS")
    spark.sql(
        f"ALTER TABLE {staging_table} SET TBLPROPERTIES ('{_CONTENT_PROPERTY}' = :path)",
        {"path": committed.path},
    )
    _unregister_table(spark, name)
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def read_table(
    spark: SparkSession, name: str, max_bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Read a table written by :func:`write_table`.

    Spark reads each bucket in a single task. If key skew makes a bucket larger than both ``max_bucket_bytes`` and
    twice the average, the files are read as plain Parquet so that the bucket can be split across tasks.
    """
    df = spark.table(name)
    metadata = _get_table_metadata(spark, name)
    table_bytes = metadata["statistics"]["size_in_bytes"]
    if table_bytes <= max_bucket_bytes:
        return df
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(metadata["location"])
    )
    bucket_sizes = files_df.groupBy(
        regexp_extract("path", _BUCKET_IN_FILE_NAME, 1)
    ).agg(F.sum("length").alias("bytes"))
    if bucket_sizes.agg(F.max("bytes")).first()[0] <= max(
        max_bucket_bytes, 2 * table_bytes / metadata["num_buckets"]
    ):
        return df
    return spark.read.schema(df.schema).parquet(metadata["location"])


def describe_table(spark: SparkSession, name: str) -> TableInfo:
    """Return the layout and statistics of a table written by :func:`write_table`."""
    metadata = _get_table_metadata(spark, name)
    partition_column = next(iter(metadata.get("partition_columns", ())), None)
    layout = TableLayout(
        metadata["bucket_columns"][0], partition_column, metadata["num_buckets"]
    )
    return TableInfo(
        layout,
        metadata["statistics"]["num_rows"],
        metadata["statistics"]["size_in_bytes"],
    )


def _write(df: DataFrame, name: str, path: str, layout: TableLayout) -> None:
    partition_by = [layout.partition_column] if layout.partition_column else []
    with_bucket_id = df.withColumn(
        "_bucket", pmod(F.hash(layout.bucket_column), lit(layout.buckets))
    )
    # Rebalance by bucket to avoid writing one file per task per bucket. Skewed buckets can still be split.
    rebalanced = with_bucket_id.hint("rebalance", *partition_by, "_bucket")
    writer = (
        rebalanced.drop("_bucket")
        .write.partitionBy(*partition_by)
        .bucketBy(layout.buckets, layout.bucket_column)
    )
    writer.sortBy(layout.bucket_column).saveAsTable(name, format="parquet", path=path)


def _register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, layout: TableLayout
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({layout.partition_column})" if layout.partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING PARQUET {partition_clause} "
        f"CLUSTERED BY ({layout.bucket_column}) SORTED BY ({layout.bucket_column}) INTO {layout.buckets} BUCKETS "
        "LOCATION :path",
        {"path": path},
    )
    if layout.partition_column:
        spark.catalog.recoverPartitions(name)


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Raise for a managed table, since dropping it would delete data."""
    metadata = _get_table_metadata(spark, name)
    if not metadata:
        return
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql(f"DROP TABLE {name}")


def _get_table_metadata(spark: SparkSession, name: str) -> dict:
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
