"""Moving between Arrow list columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A column of lists of the given length as a matrix with one row per list. Nulls become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
