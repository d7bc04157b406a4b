"""Distributed sum of fixed-size per-partition arrays, such as gradients, without collecting them on one node."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_VALUES_PER_PART = 1 << 15
_PART_SCHEMA = "part int, values binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition of ``df`` and sum the resulting 1-D arrays element-wise.

    Arrays are split into chunks, which are shuffled and summed in parallel. Only the total is collected to the driver.
    """

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches)
        offsets = range(0, len(values), _VALUES_PER_PART)
        yield _to_record_batch(
            {
                chunk_id: values[start : start + _VALUES_PER_PART]
                for chunk_id, start in enumerate(offsets)
            },
            dtype,
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk_id, values in zip(batch["part"].to_pylist(), batch["values"]):
                totals[chunk_id] = np.add(
                    totals.get(chunk_id, 0),
                    np.frombuffer(values.as_buffer(), dtype),
                    dtype=np.float64,
                )
        yield _to_record_batch(totals, dtype)

    chunk_sums = (
        df.mapInArrow(emit_chunks, _PART_SCHEMA)
        .repartition("part")
        .mapInArrow(sum_chunks, _PART_SCHEMA)
    )
    return np.frombuffer(
        b"".join(chunk_sums.toArrow().sort_by("part")["values"].to_pylist()), dtype
    )


def _to_record_batch(chunks: dict[int, np.ndarray], dtype: type) -> pa.RecordBatch:
    values = [chunk.astype(dtype, copy=False).tobytes() for chunk in chunks.values()]
    return pa.record_batch(
        {
            "part": pa.array(list(chunks), pa.int32()),
            "values": pa.array(values, pa.binary()),
        }
    )
