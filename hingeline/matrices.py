"""Helpers for processing an Arrow batch of vectors as a NumPy matrix."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

MatrixFunction = Callable[[np.ndarray], np.ndarray]

# Approximate number of values per row block, chosen to fit in the CPU cache.
VALUES_PER_BLOCK = 2**17


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow lists to matrix rows. The lists must have equal lengths and finite values."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    width = len(values) // max(len(vectors), 1)
    if vectors.null_count or (np.diff(vectors.offsets) != width).any():
        raise ValueError("feature vectors must be present and equally long")
    if not np.isfinite(values).all():
        raise ValueError("feature vectors must not hold null, NaN or infinite values")
    return values.reshape(len(vectors), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def row_products(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, so results do not depend on batching."""
    return (np.ascontiguousarray(rows)[:, None, :] @ np.ascontiguousarray(matrix))[:, 0]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices."""
    sq_distances = np.zeros((len(left), len(right)))
    with np.errstate(over="ignore"):
        for x, z in zip(left.T, right.T):
            sq_distances += np.square(np.subtract.outer(x, z))
    return sq_distances


def with_ones(matrix: np.ndarray) -> np.ndarray:
    """Append a column of ones for the model's bias term."""
    return np.concatenate([matrix.T, np.ones((1, len(matrix)))]).T


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def chain(functions: Sequence[MatrixFunction]) -> MatrixFunction:
    """Compose the functions, applying them from left to right."""
    return lambda matrix: reduce(lambda acc, func: func(acc), functions, matrix)
