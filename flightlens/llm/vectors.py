"""Embedding vectors as whole numbers, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole components stay below this, so that inner products of a thousand of them fit a long.
LARGEST = 1 << 26


def common_length(rows: DataFrame, vector_column: str) -> int:
    """The length that most vectors have, the greater on a tie; 0 without vectors."""
    sizes = rows.where(F.col(vector_column).isNotNull()).groupBy(F.size(vector_column).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def whole_vectors(column: pa.Array, length: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``column`` that hold a usable vector, and those vectors as
    ``floor(scale * component)`` in 64-bit whole numbers.

    A vector is usable when it has ``length`` components, none of them null,
    NaN, infinite or, once scaled, as large as LARGEST.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    if not len(rows) or not length:
        return rows[:0], np.zeros((0, length), np.int64)
    values = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values * scale)
        usable = (np.abs(scaled) < LARGEST).all(1)
    return rows[usable], scaled[usable].astype(np.int64)


def packed(vectors: np.ndarray) -> pa.Array:
    """One binary value per vector, as 32-bit little-endian numbers."""
    flat = np.ascontiguousarray(vectors, "<i4")
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * (4 * flat.shape[1])
    return pa.BinaryArray.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def unpacked(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, length).astype(np.int64)
