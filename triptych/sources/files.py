"""Metadata and small-file operations for any file system in the session's Hadoop configuration."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_MAX_NAME_BYTES = 255
_CHUNK_BYTES = 1 << 18


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def open_in_task(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a result of :func:`qualify_path`.

    Unlike the helpers that need a Spark session, this works on executors.
    """
    return FileSystem.from_uri(
        quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def is_plain_name(name: str | None) -> bool:
    """Return whether ``name`` is a valid single-component file name, which rules out path traversal."""
    return (
        name not in (None, "", ".", "..")
        and not {"/", "\0"} & set(name)
        and len(name.encode()) <= _MAX_NAME_BYTES
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes | memoryview) -> None:
    """Create a small file, failing if the path already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Write local or mounted paths directly, which is much faster than passing bytes to the JVM.
        local_path = Path(fs.makeQualified(hadoop_path).toUri().getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        with local_path.open("xb") as file:
            file.write(content)
        return
    stream = fs.create(hadoop_path, False)
    try:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(bytes(content[offset : offset + _CHUNK_BYTES]))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
