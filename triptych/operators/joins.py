"""Union helpers and skew-tolerant joins for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from triptych.sources.scratch import materialize

ROWS_PER_SALT = 2_000_000
MAX_BROADCAST_KEYS = 1_000_000

_KEYS_PER_WORD = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per join key. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is under the session's broadcast threshold. Otherwise hot keys are split across
    tasks by adaptive query execution (AQE) at no extra cost, or by salting if the session cannot optimize skew joins.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df = lookup_df.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    )
    if df.isStreaming or _can_optimize_skew_joins(df.sparkSession):
        return _isolated_shuffle_join(df, lookup_df, join_keys, how)
    return _isolated_shuffle_join(
        *_salt_hot_keys(df, lookup_df, join_keys), [*join_keys, "_salt"], how
    ).drop("_salt")


def prefilter_for_join(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` may be in ``stored_df``, reducing the shuffle of a selective join.

    The keys are broadcast as a Bloom filter with one 64-bit word per row, and must have the same type on both sides.
    Every matching row is kept. The filter size is capped, so the false positive rate grows beyond eight million keys.
    """
    num_words = min(stored_df.count() // _KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
    key_hash = f"xxhash64(`{key}`)"
    word = f"({key_hash} >>> 12) % {num_words}"
    mask = f"(1L << int({key_hash} & 63) | 1L << int({key_hash} >> 6 & 63))"
    bloom_df = stored_df.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_df),
        expr(f"{word} = _word AND ({mask} & ~_bits) = 0"),
        "left_semi",
    )


def cache_for_joins(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Cache ``df`` partitioned by an evenly distributed ``key``, so that repeated joins shuffle only the other side.

    Lineage is preserved, so lost partitions can be recomputed.
    """
    # Spark reuses the partitioning only if the cache is materialized and has more than one partition.
    cached_df = df.repartition(max(num_partitions, 2), key).persist()
    cached_df.count()
    return cached_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _isolated_shuffle_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join without sharing either side's shuffle with another operator.

    AQE cannot split a skewed partition if the join shares its partitioning with an aggregate, window or bucketed scan
    on the same key. A null-safe comparison is partitioned differently from all of those.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def _can_optimize_skew_joins(spark: SparkSession) -> bool:
    """Return whether AQE skew join optimization is enabled and can detect skew.

    With very many shuffle partitions, Spark averages their sizes by default, which hides skew.
    """
    get_conf = spark.conf.get
    enabled = all(
        get_conf(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in ("enabled", "skewJoin.enabled")
    )
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    sizes_are_exact = (
        int(get_conf("spark.sql.shuffle.partitions")) <= compression_threshold
    )
    return enabled and (
        sizes_are_exact
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate the matching ``lookup_df`` rows once per salt value."""
    salt_counts = df.groupBy(*join_keys).agg(
        expr(f"count(*) DIV {ROWS_PER_SALT} + 1 AS _salts")
    )
    hot_keys = materialize(salt_counts.filter("_salts > 1"))
    # A shuffle join would reintroduce the skew, so broadcast the hot keys unless there are too many.
    hot_keys = (
        broadcast(hot_keys) if hot_keys.count() <= MAX_BROADCAST_KEYS else hot_keys
    )
    assign_salt = "pmod(_origin, nvl(_salts, 1))"
    explode_salts = "explode(sequence(0L, nvl(_salts, 1) - 1))"
    return tuple(
        _isolated_shuffle_join(side, hot_keys, join_keys, "left")
        .withColumn("_salt", expr(salt))
        .drop("_salts", "_origin")
        for side, salt in (
            (df.withColumn("_origin", spark_partition_id()), assign_salt),
            (lookup_df, explode_salts),
        )
    )
