"""Arrow list columns of vectors as NumPy matrices, for the per-task kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def vector_matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal-length vectors as an ``(n, d)`` float64 matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def uniform_vector_matrix(column: pa.Array) -> np.ndarray | None:
    """The whole column as one matrix when every vector has the same length, else None."""
    widths = pa.compute.min_max(pa.compute.list_value_length(column))
    if widths["min"].as_py() is None or widths["min"] != widths["max"]:
        return None
    return vector_matrix(column)
