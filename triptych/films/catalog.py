"""Build curated, bucketed catalog tables from a folder of raw dumps."""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from triptych.films.dumps import DUMPS
from triptych.operators.joins import union_all
from triptych.session import run_concurrently
from triptych.sources import files
from triptych.sources.catalog import (
    DEFAULT_BUCKETS,
    TableLayout,
    describe_table,
    read_table,
    write_table,
)
from triptych.sources.delimited import (
    Dialect,
    normalize_nulls,
    read_delimited,
    text_schema,
)
from triptych.sources.versions import VersionedFolder

# Reports running in parallel threads may request the same table concurrently.
_WRITER_LOCKS = {name: threading.Lock() for name in DUMPS}


@dataclass(frozen=True)
class DelimitedDumps:
    """Dumps stored as delimited files or folders named ``<table>_csv``."""

    folder: str
    dialect: Dialect = Dialect()

    def path(self, name: str) -> str:
        """Return the path to a table's dump."""
        return f"{self.folder}/{name}_csv"

    def read(
        self, spark: SparkSession, name: str, where: Column | str = "true"
    ) -> DataFrame:
        """Read a table's dump with missing fields as nulls. ``where`` filters the raw text and is pushed down."""
        return read_delimited(
            spark, self.path(name), DUMPS[name].columns, self.dialect, where
        )


@dataclass(frozen=True)
class ParquetDumps:
    """Dumps whose raw text has been landed as Parquet, named ``<table>_csv.parquet``."""

    folder: str

    def path(self, name: str) -> str:
        """Return the path to a table's dump."""
        return f"{self.folder}/{name}_csv.parquet"

    def read(
        self, spark: SparkSession, name: str, where: Column | str = "true"
    ) -> DataFrame:
        """Read a table's dump with missing fields as nulls. ``where`` filters the raw text and is pushed down."""
        return normalize_nulls(
            spark.read.schema(text_schema(DUMPS[name].columns))
            .parquet(self.path(name))
            .filter(where)
        )


def open_dumps(spark: SparkSession, folder: str) -> DelimitedDumps | ParquetDumps:
    """Return a Parquet reader if the folder contains any Parquet dumps, otherwise a tab-separated text reader."""
    parquet_dumps = ParquetDumps(folder)
    return (
        parquet_dumps
        if any(files.exists(spark, parquet_dumps.path(name)) for name in DUMPS)
        else DelimitedDumps(folder)
    )


class FilmCatalog:
    """Curated tables for one set of dumps, registered in ``database`` and stored under ``folder``.

    Each table is written on first access and reused until its dump changes. All tables have the same number of
    ``buckets``, so they join without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        dumps: DelimitedDumps | ParquetDumps,
        database: str,
        folder: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._spark = spark
        self._dumps = dumps
        self._database = database
        self._folder = files.qualify_path(spark, folder)
        self._buckets = buckets
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :folder",
            {"folder": self._folder},
        )

    def table(self, name: str) -> DataFrame:
        """Return a curated table, building it first if it is missing or stale."""
        return self._table(name, self._content_id(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Return several curated tables, building them concurrently as needed."""
        return run_concurrently(self._spark, self.table, names)

    def build(self) -> DataFrame:
        """Update all six tables and return each one's row count, bucket column, key count and partition column."""
        return union_all(
            self._summary(name, table)
            for name, table in zip(DUMPS, self.tables(*DUMPS))
        )

    def refresh(self) -> DataFrame:
        """Refresh the stored tables from the dumps, log the added and removed rows, and return their counts.

        Idempotent: a rerun on the same dumps completes any interrupted work and returns the same counts.
        """
        content_ids = dict(
            zip(DUMPS, run_concurrently(self._spark, self._content_id, DUMPS))
        )

        def refresh_table(name: str) -> DataFrame:
            return self._refresh(
                name, content_ids[name], delivery=_hash_source(content_ids)
            )

        return union_all(run_concurrently(self._spark, refresh_table, DUMPS))

    def change_log(self, name: str) -> DataFrame:
        """Return each changed row's count delta (``change``, negative for removals) per ``refresh``, numbered from 1."""
        log = self._log(name)
        return log.read(*log.versions())

    def _table(self, name: str, content_id: str) -> DataFrame:
        spec = DUMPS[name]
        layout = TableLayout(spec.key, spec.partition_column, self._buckets)
        with _WRITER_LOCKS[name]:
            write_table(
                self._curated(name),
                self._full_name(name),
                f"{self._folder}/{name}",
                layout,
                content_id,
            )
            return read_table(self._spark, self._full_name(name))

    def _curated(self, name: str) -> DataFrame:
        return DUMPS[name].curate(self._dumps.read(self._spark, name))

    def _content_id(self, name: str) -> str:
        fingerprint = files.fingerprint(self._spark, self._dumps.path(name))
        return _hash_source(
            (self._dumps, self._buckets, self._curated(name).schema, fingerprint)
        )

    def _log(self, name: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._folder}/change_log/{name}")

    def _refresh(self, name: str, content_id: str, delivery: str) -> DataFrame:
        """Refresh one table. Each log tag starts with the resulting table version, the baseline for the next diff."""
        table_folder = VersionedFolder(self._spark, f"{self._folder}/{name}")
        log = self._log(name)
        empty_df = self._curated(name).limit(0)
        if not log.versions():
            log.write(
                _compute_changelog(empty_df, empty_df, 0),
                f"{table_folder.next_number() - 1}-start",
            )
        baseline_paths = [
            version.path
            for version in table_folder.versions()
            if log.latest().tag.startswith(f"{version.number}-")
        ]
        before = (
            self._spark.read.schema(empty_df.schema).parquet(*baseline_paths)
            if baseline_paths
            else empty_df
        )
        changes = _compute_changelog(
            before,
            self._table(name, content_id).select(empty_df.columns),
            log.latest().number,
        )
        logged_changes = log.read(
            log.write(changes, f"{table_folder.latest().number}-{delivery}")
        )

        rows_after = describe_table(self._spark, self._full_name(name)).num_rows
        return logged_changes.selectExpr(
            f"'{name}' AS table_name",
            f"{rows_after}L - nvl(sum(change), 0) AS rows_before",
            "nvl(sum(greatest(change, 0)), 0) AS rows_added",
            "nvl(sum(greatest(-change, 0)), 0) AS rows_removed",
            f"count(DISTINCT {DUMPS[name].key}) AS changed_keys",
            f"{rows_after}L AS rows_after",
        )

    def _full_name(self, name: str) -> str:
        return f"`{self._database}`.{name}"

    def _summary(self, name: str, table: DataFrame) -> DataFrame:
        info = describe_table(self._spark, self._full_name(name))
        return table.agg(
            lit(name).alias("table_name"),
            lit(info.num_rows).cast("bigint").alias("num_rows"),
            lit(info.layout.bucket_column).alias("bucket_column"),
            count_distinct(info.layout.bucket_column).alias("num_keys"),
            lit(info.layout.partition_column).cast("string").alias("partition_column"),
        )


def _compute_changelog(
    before: DataFrame, after: DataFrame, refresh_number: int
) -> DataFrame:
    deltas = after.withColumn("change", lit(1)).unionByName(
        before.withColumn("change", lit(-1))
    )
    net_changes = deltas.groupBy(after.columns).agg(F.sum("change").alias("change"))
    return net_changes.filter("change != 0").withColumn("refresh", lit(refresh_number))


def _hash_source(source: object) -> str:
    return hashlib.sha256(repr(source).encode()).hexdigest()[:16]
