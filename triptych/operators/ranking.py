"""Global row numbering and per-group top-k without shuffling a whole table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from triptych.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def with_global_index(
    df: DataFrame, order_by: Sequence[str], index_col: str = "position"
) -> DataFrame:
    """Add a consecutive 0-based row index in ascending order of ``order_by``, which should be a unique key.

    Rows are range-partitioned on the full sort key, so a skewed leading key is spread across tasks. Each task
    numbers its own partition, and only the partition sizes are collected. A row's rank within a group of leading keys
    is its index minus the group's minimum index.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() & {_ROW_MASK} AS _offset",
        )
    )
    sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    start_offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    global_index = lit(np.array(start_offsets, np.int64))[col("_slice")] + col(
        "_offset"
    )
    return partitioned_df.withColumn(index_col, global_index).drop("_slice", "_offset")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task keeps only its local top ``k`` rows per
    group before the shuffle, so a skewed group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
