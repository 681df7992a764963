"""Embedding columns: which vectors can be compared, and their batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(vector: Column) -> Column:
    """True for a vector that has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def common_length(vectors: DataFrame, column: str) -> int:
    """Number of entries of every vector; 0 without vectors. Vectors of different lengths raise."""
    low, high = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if low != high:
        raise ValueError(f"vectors in {column} have between {low} and {high} entries; they must be equally long")
    return low or 0


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as a column of arrays."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32) if matrix.shape[1] else np.zeros(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel()))
