"""Vector expressions, and conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, lit, sqrt, zip_with

ArrowColumn = pa.Array | pa.ChunkedArray


def l2_distance(left: str, right: str, offset: float = 0.0) -> Column:
    """Return the L2 norm of ``left - right + offset`` for two array columns, in double precision."""
    differences = zip_with(left, right, lambda a, b: a.cast("double") - b + offset)
    return sqrt(aggregate(differences, lit(0.0), lambda acc, x: acc + x * x))


def pack_vector(column: str) -> Column:
    """Pack an array column into raw float32 bytes, which are much cheaper to transfer to Python repeatedly."""

    def pack(vectors: pa.Array) -> pa.Array:
        return to_packed(to_matrix(vectors))

    return arrow_udf(pack, "binary")(column)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert an array or :func:`pack_vector` column to a matrix of row vectors, rejecting null and ragged vectors."""
    if len(vectors) == 0:
        return np.empty((0, 0), np.float32)
    is_packed = pa.types.is_binary(vectors.type) or pa.types.is_large_binary(
        vectors.type
    )
    widths = pc.binary_length(vectors) if is_packed else pc.list_value_length(vectors)
    if vectors.null_count or pc.min(widths) != pc.max(widths):
        raise ValueError("vectors must be non-null and all of one width")
    if is_packed:
        values = np.frombuffer(
            b"".join(vectors.to_numpy(zero_copy_only=False)), np.float32
        )
    else:
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary column in :func:`pack_vector` format, with one value per row."""
    return pa.array(
        [row.tobytes() for row in matrix.astype(np.float32, copy=False)], pa.binary()
    )
