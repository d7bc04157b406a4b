"""Trigger settings and micro-batch size limits for streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

# By default Spark ignores files over a week older than the latest one, which would often skip backfilled files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default a query processes the available files and stops; with ``interval`` it keeps running.

    Each micro-batch reads up to about ``max_bytes``, or ``max_files`` files if set. This also bounds the number of
    rows per key in a batch.
    """

    interval: str | None = None
    max_bytes: int = 8 << 30
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that applies the batch size limit and accepts new files regardless of age."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.max_files:
            return reader.option("maxFilesPerTrigger", self.max_files)
        return reader.option("maxBytesPerTrigger", self.max_bytes)

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start a streaming query with its checkpoint under ``output``."""
        with_trigger = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return with_trigger.option("checkpointLocation", f"{output}/checkpoint").start()
