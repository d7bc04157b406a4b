"""Versioned Parquet folders whose writes are safe to retry after an interruption.

Each write goes to a new subfolder and is committed by a marker file in ``_versions``, so readers never see a
partial write and nothing is overwritten. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triptych.sources import files


@dataclass(frozen=True)
class Version:
    """A committed write. The tag identifies what produced it, such as a micro-batch or an epoch."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """Reads and writes the committed versions of a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._own_paths: set[str] = set()
        self._listed: list[Version] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the commit marker listing within the block. This is safe for the folder's single writer."""
        previous_listing, self._listed = self._listed, self.versions()
        try:
            yield
        finally:
            self._listed = None if previous_listing is None else self._listed

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        if self._listed is not None:
            return list(self._listed)
        markers = (
            name.split("-", 2)
            for name in files.list_names(self.spark, f"{self.folder}/_versions")
        )
        return [
            Version(int(number), unquote(tag), f"{self.folder}/{number}-{token}")
            for number, token, tag in markers
        ]

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return versions[-1]

    def find(self, tag: str) -> Version | None:
        """Return the latest committed version with this tag, if any. An empty tag never matches."""
        return (
            {version.tag: version for version in self.versions()}.get(tag)
            if tag
            else None
        )

    def next_number(self) -> int:
        """Return the next version number."""
        return max((version.number for version in self.versions()), default=0) + 1

    def add(self, write_fn: Callable[[str], None], tag: str = "") -> Version:
        """Write a new version with ``write_fn`` and commit it. If ``tag`` exists, return that version instead."""
        with self.listed_once():
            if existing_version := self.find(tag):
                return existing_version
            number = self.next_number()
            name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
            version = Version(number, tag, f"{self.folder}/{name}")
            write_fn(version.path)
            files.write_bytes(
                self.spark, f"{self.folder}/_versions/{name}-{quote(tag, safe='')}", b""
            )
            self._own_paths.add(version.path)
            self._listed.append(version)
            return version

    def expire(self, versions: Iterable[Version]) -> None:
        """Delete the data files of any ``versions`` written by this instance, keeping their markers and tags."""
        for path in self._own_paths & {version.path for version in versions}:
            fs, hadoop_path = files.resolve_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._own_paths.remove(path)

    def write(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> Version:
        """Write ``df`` as a Parquet version using :meth:`add`."""

        def write_parquet(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            files.write_bytes(
                self.spark, f"{path}/_schema.json", df.schema.json().encode()
            )

        return self.add(write_parquet, tag)

    def read(self, *versions: Version) -> DataFrame:
        """Read the union of the given versions, or the latest version if none are given."""
        paths = [version.path for version in versions or [self.latest()]]
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{paths[-1]}/_schema.json"))
        )
        version_dfs = (self.spark.read.schema(schema).parquet(path) for path in paths)
        return reduce(lambda left, right: left.unionByName(right), version_dfs).to(
            schema.toNullable()
        )


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit ``df`` as the latest version of ``folder`` and read it back."""
    target = VersionedFolder(df.sparkSession, folder)
    return target.read(target.write(df, partition_by=partition_by))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version published to ``folder``."""
    return VersionedFolder(spark, folder).read()


def read_published_or_plain(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published to ``path``, falling back to plain Parquet if it has no versions."""
    folder = VersionedFolder(spark, path)
    return folder.read() if folder.versions() else spark.read.parquet(path)
