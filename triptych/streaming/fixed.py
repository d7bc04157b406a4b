"""Materialize the static side of a stream-static join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from triptych.sources.catalog import TableLayout, read_table, write_table
from triptych.sources.scratch import new_scratch_path


def materialize_static_side(df: DataFrame, join_key: str) -> DataFrame:
    """Write ``df`` bucketed by ``join_key`` to avoid parsing, transforming and shuffling it in every micro-batch."""
    spark = df.sparkSession
    table_name = f"triptych_fixed_{uuid.uuid4().hex[:12]}"
    layout = TableLayout(join_key, buckets=spark.sparkContext.defaultParallelism)
    write_table(df, table_name, new_scratch_path(spark, "fixed-side"), layout)
    static_df = read_table(spark, table_name)
    # The DataFrame retains the file location and bucket spec, so the catalog entry is no longer needed.
    spark.sql(f"DROP TABLE {table_name}")
    return static_df
