"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from triptych.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
# Per-session stack of the shuffle cleanup values saved by active writes. The first entry is the caller's original.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="triptych-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return the root scratch folder for this Spark application."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/triptych-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the application's scratch folder."""
    return f"{get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized tables are deleted on exit.

    To keep a result, write it elsewhere or pass it to the yielded function, which materializes it in the parent scope.
    """
    materialize_in_parent = partial(_store, _get_tables_folder(spark))
    with temporary_folder(spark, "scope") as folder:
        token = _current_scope.set(folder)
        try:
            yield materialize_in_parent
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, and later joins are planned with the table's actual size instead of an estimate.
    Shuffle files are cleaned up immediately, so a multi-step job needs only enough disk for its largest step.
    """
    return _store(_get_tables_folder(rows.sparkSession), rows)


def materialize_partitioned(
    rows: DataFrame, partition_column: str, options: Mapping[str, str | int | bool]
) -> str:
    """Like :func:`materialize`, but partition by ``partition_column`` and return the table's path."""
    path = f"{_get_tables_folder(rows.sparkSession)}/parts-{uuid.uuid4().hex[:12]}"
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**options).partitionBy(partition_column).parquet(path)
    return path


def _get_tables_folder(spark: SparkSession) -> str:
    return _current_scope.get() or get_application_folder(spark)


def _store(folder: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/table-{uuid.uuid4().hex[:12]}"
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query finishes instead of waiting for garbage collection.

    Concurrent jobs share the session config, so only the last one to finish restores the original value.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            previous_value = _saved_settings[spark].pop()
            if not _saved_settings[spark]:
                del _saved_settings[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
