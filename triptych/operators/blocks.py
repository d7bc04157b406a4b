"""Blocks of vectors that are shuffled and stored once, and then read by every task that needs them.

A search compares each block with many others. Shuffling it to each of those tasks would write one copy per task to
disk, so the tasks read it from the shared scratch directory instead, a few thousand vectors at a time.

Vectors are shuffled and stored in chunks, whose coordinates are encoded together as Parquet. A copy thus takes about
as much disk space as its source table, whereas one row per vector would expand quantized embeddings to full floats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triptych.functions.distances import VectorBlock
from triptych.functions.vectors import to_lists
from triptych.session import task_count
from triptych.sources import files
from triptych.sources.scratch import materialize_partitioned

ROWS_PER_CHUNK = 4_096

_CHUNK_SCHEMA = "block int, ids array<bigint>, labels array<bigint>, cells array<bigint>, coordinates binary"
# One file per chunk bounds reader memory. Chunks are already encoded, so skip dictionary encoding and compression.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}

# Maps a record batch to the vectors to keep and the target block id of each.
BlockPartitioner = Callable[[pa.RecordBatch], tuple[VectorBlock, np.ndarray]]


@dataclass(frozen=True)
class StoredBlocks:
    """Vectors stored in ``count`` blocks, with the same lifetime as a table materialized in the same scope."""

    folder_uri: str
    count: int
    bounds_uri: str | None = None

    def runs(self, block_id: int) -> Iterator[VectorBlock]:
        """Read a block inside a task, in chunks of at most ``ROWS_PER_CHUNK`` vectors with deterministic boundaries."""
        chunks = (
            _deserialize_chunk(table, 0)
            for table in _read_block(self.folder_uri, block_id)
        )
        if self.bounds_uri and (tables := list(_read_block(self.bounds_uri, block_id))):
            bounds_table = pa.concat_tables(tables)
            bounds = pd.Series(
                bounds_table["bound"].to_numpy(), bounds_table["vec_id"].to_numpy()
            )
            chunks = (
                replace(
                    chunk,
                    bounds=bounds.reindex(chunk.ids, fill_value=np.inf).to_numpy(),
                )
                for chunk in chunks
            )
        yield from chunks


def store_by_id(vectors: DataFrame, num_blocks: int) -> StoredBlocks:
    """Hash-partition vectors by id and store them in blocks of roughly equal size."""
    return store_chunks(chunk_by_id(vectors, num_blocks), num_blocks)


def store_chunks(
    chunks: DataFrame, num_blocks: int, sort_buffer_rows: int = ROWS_PER_CHUNK
) -> StoredBlocks:
    """Shuffle chunks into blocks and store them, sorting each group of ``sort_buffer_rows`` vectors by cell."""

    def sort_and_rechunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, buffer in unpack_chunks(batches, sort_buffer_rows):
            order = (
                np.arange(len(buffer))
                if buffer.cells is None
                else np.argsort(buffer.cells[:, 0], kind="stable")
            )
            yield from (
                _serialize_chunk(
                    block_id, buffer[order[start : start + ROWS_PER_CHUNK]]
                )
                for start in range(0, len(buffer), ROWS_PER_CHUNK)
            )

    rechunked = chunks.repartitionById(num_blocks, "block").mapInArrow(
        sort_and_rechunk, _CHUNK_SCHEMA
    )
    return StoredBlocks(
        files.qualify_path(
            rechunked.sparkSession,
            materialize_partitioned(rechunked, "block", _WRITE_OPTIONS),
        ),
        num_blocks,
    )


def with_bounds(blocks: StoredBlocks, bounds: DataFrame) -> StoredBlocks:
    """Attach the ``bound`` of each ``vec_id`` to blocks from :func:`store_by_id`. Missing bounds default to infinity."""
    partitioned = bounds.select(
        "vec_id", "bound", _hash_id_to_block(blocks.count)
    ).repartitionById(blocks.count, "block")
    return replace(
        blocks,
        bounds_uri=files.qualify_path(
            bounds.sparkSession, materialize_partitioned(partitioned, "block", {})
        ),
    )


def chunk_by_id(vectors: DataFrame, num_blocks: int) -> DataFrame:
    """Serialize vectors into chunks, hashed by id into ``num_blocks`` blocks of roughly equal size."""
    assigned = vectors.select(
        "vec_id", "label", "embedding", _hash_id_to_block(num_blocks)
    )
    return to_chunks(
        assigned, lambda batch: (VectorBlock.of(batch), batch["block"].to_numpy())
    )


def to_chunks(vectors: DataFrame, partitioner: BlockPartitioner) -> DataFrame:
    """Serialize each Arrow batch of ``vectors`` into one chunk per target ``block``."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for selected_vectors, block_ids in map(partitioner, batches):
            for block_id, row_indices in (
                pd.Series(block_ids).groupby(block_ids).indices.items()
            ):
                yield _serialize_chunk(block_id, selected_vectors[row_indices])

    return vectors.mapInArrow(serialize_batches, _CHUNK_SCHEMA)


def unpack_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, VectorBlock]]:
    """Merge a block's adjacent chunks inside a task, yielding ``(block_id, vectors)`` of up to ``max_rows`` vectors."""
    deserialized = (
        (chunk_block_id, _deserialize_chunk(batch, i))
        for batch in batches
        for i, chunk_block_id in enumerate(batch["block"].to_pylist())
    )
    for block_id, chunks in groupby(deserialized, itemgetter(0)):
        buffer, capacity = [], max_rows
        for _, remaining in chunks:
            while len(remaining) > capacity:
                merged = _concat_blocks([*buffer, remaining[:capacity]])
                buffer = []
                remaining = remaining[capacity:]
                capacity = max_rows
                yield block_id, merged
            buffer.append(remaining)
            capacity -= len(remaining)
        merged, buffer = _concat_blocks(buffer), []
        yield block_id, merged


def flag_known_vectors(vectors: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return each vector's id, label and embedding, plus ``is_known``: whether its ``vec_id`` is in ``known_ids``."""

    def flag_block(chunks: pa.Table, ids: pa.Table) -> pa.Table:
        flagged_batches = []
        for _, chunk in unpack_chunks(chunks.to_batches(), ROWS_PER_CHUNK):
            is_known = np.isin(chunk.ids, ids["vec_id"].drop_null().to_numpy())
            flagged_batches.append(
                pa.record_batch(
                    [chunk.ids, chunk.labels, to_lists(chunk.vectors), is_known],
                    schema=arrow_schema,
                )
            )
        return pa.Table.from_batches(flagged_batches, arrow_schema)

    element_type = (
        "float"
        if dict(vectors.dtypes)["embedding"] in ("array<float>", "binary")
        else "double"
    )
    schema = StructType.fromDDL(
        f"vec_id bigint, label bigint, embedding array<{element_type}>, is_known boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    num_blocks = task_count(
        vectors.sparkSession, vectors.count(), ROWS_PER_CHUNK, 4 * ROWS_PER_CHUNK
    )
    ids_by_block = known_ids.select("vec_id", _hash_id_to_block(num_blocks)).groupBy(
        "block"
    )
    return (
        chunk_by_id(vectors, num_blocks)
        .groupBy("block")
        .cogroup(ids_by_block)
        .applyInArrow(flag_block, schema)
    )


def _hash_id_to_block(num_blocks: int) -> Column:
    return (
        pmod(xxhash64(col("vec_id").cast("bigint")), lit(num_blocks))
        .cast("int")
        .alias("block")
    )


def _read_block(folder_uri: str, block_id: int) -> Iterator[pa.Table]:
    filesystem, folder = files.open_in_task(folder_uri)
    entries = filesystem.get_file_info(
        FileSelector(f"{folder}/block={block_id}", allow_not_found=True)
    )
    if not entries:
        # An empty block has no partition directory. List the root so a missing store raises instead of looking empty.
        filesystem.get_file_info(FileSelector(folder))
    for path in sorted(entry.path for entry in entries if entry.extension == "parquet"):
        with filesystem.open_input_file(path) as file:
            table = pq.ParquetFile(file, pre_buffer=False).read(use_threads=False)
        yield table


def _serialize_chunk(block_id: int, chunk: VectorBlock) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    # The writer falls back to plain encoding once the dictionary grows too large to save space.
    options = {
        "dictionary_pagesize_limit": chunk.vectors.nbytes // 16,
        "compression": "none",
        "store_schema": False,
    }
    pq.write_table(
        pa.table({"value": chunk.vectors.ravel()}),
        sink,
        write_statistics=False,
        **options,
    )
    list_columns = {
        "ids": chunk.ids,
        "labels": chunk.labels,
        "cells": () if chunk.cells is None else chunk.cells,
    }
    return pa.record_batch(
        {
            "block": pa.array([block_id], pa.int32()),
            **{
                name: to_lists(np.asarray(values, np.int64).reshape(1, -1))
                for name, values in list_columns.items()
            },
            "coordinates": [sink.getvalue().to_pybytes()],
        }
    )


def _deserialize_chunk(
    chunks: pa.Table | pa.RecordBatch, row_index: int
) -> VectorBlock:
    ids, labels, cells = (
        chunks[name][row_index].values.to_numpy().copy()
        for name in ("ids", "labels", "cells")
    )
    parquet_file = pq.ParquetFile(
        pa.BufferReader(chunks["coordinates"][row_index].as_buffer()), pre_buffer=False
    )
    vectors = (
        parquet_file.read(use_threads=False)["value"].to_numpy().reshape(len(ids), -1)
    )
    return VectorBlock(
        ids, labels, vectors, cells.reshape(len(ids), -1) if len(cells) else None
    )


def _concat_blocks(blocks: list[VectorBlock]) -> VectorBlock:
    columns = zip(
        *((block.ids, block.labels, block.vectors, block.cells) for block in blocks)
    )
    return VectorBlock(
        *(None if column[0] is None else np.concatenate(column) for column in columns)
    )
