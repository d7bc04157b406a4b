"""SparkSession setup and helpers for sizing Spark jobs and running them concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs run hundreds of similar queries, so cache generated code and limit plan tracking overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse freed matrix buffers across batches instead of allocating new pages from the OS.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Every job also accepts the caller's own session."""
    builder = SparkSession.builder.appName("triptych").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the caller's SQL configuration plus overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_conf.get(name) != value:
            # Application-level configs cannot be set on a session and do not need to be copied.
            with suppress(AnalysisException):
                new_session.conf.set(name, value)
    return new_session


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow so that reading it needs no Python task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def task_count(spark: SparkSession, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count that maximizes core utilization with ``min_rows`` to ``max_rows`` rows per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // min_rows)
    return max(1, parallelism, math.ceil(num_rows / max_rows))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan, which may be a single row group, across all cores. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group and tags, so they can be cancelled together."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._spark = spark

    def submit(self, job: Callable[..., Result], /, *args, **kwargs) -> Future[Result]:
        """Schedule ``job`` on a worker thread."""
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order."""
    with JobPool(spark) as pool:
        return list(pool.map(job, items))
