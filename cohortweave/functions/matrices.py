"""Arrow list column and NumPy matrix helpers for the few operators whose inner loop is a matrix product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists of doubles to the rows of a matrix. Nulls become NaN."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, accurate to about 1e-15 relative to the squared norms."""
    distances = (-2.0 * points) @ other_points.T
    distances += squared_norms(other_points)
    distances += squared_norms(points)[:, None]
    return np.maximum(distances, 0.0, out=distances)


def row_blocks(
    n_rows: int, n_columns: int, cells_per_block: int = 1 << 20
) -> list[slice]:
    """Return row slices that split a matrix of ``n_columns`` columns into blocks of about ``cells_per_block`` cells."""
    rows_per_block = max(cells_per_block // max(n_columns, 1), 16)
    return [
        slice(start, start + rows_per_block)
        for start in range(0, n_rows, rows_per_block)
    ]
