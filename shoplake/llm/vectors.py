"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All vectors of a list column as rows of doubles, and which of them are whole.

    A vector is whole if neither it nor an entry is null, infinite or NaN. Rows are
    as long as the longest vector; the missing entries of a shorter one are zero.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(column), int(lengths.max(initial=0))))
    starts = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    matrix[np.repeat(np.arange(len(column)), lengths), places] = column.flatten().to_numpy(zero_copy_only=False)  # null becomes NaN
    return matrix, column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(1)
