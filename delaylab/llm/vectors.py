"""Utilities for embeddings stored as Spark columns or NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

# Sized so that a batch of row pairs fits in the CPU cache.
_PAIRS_PER_BATCH = 1024


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null, non-zero and contains only finite values."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def to_padded_matrices(
    *columns: pa.Array | pa.ChunkedArray, width: int = 0
) -> list[np.ndarray]:
    """Convert each vector column to a float64 matrix, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(width, *(int(sizes.max(initial=0)) for sizes in lengths))
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def _rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale rows to near unit magnitude and return them with their L2 norms.

    The scale factors are powers of two to avoid losing precision.
    """
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow."""
    scaled, norms = _rescale_rows(matrix)
    return scaled / norms[:, None]


def paired_cosines(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of ``left[i[n]]`` and ``right[j[n]]`` for each ``n``."""
    (left, left_norms), (right, right_norms) = _rescale_rows(left), _rescale_rows(right)
    return paired_dots(left, i, right, j) / (left_norms[i] * right_norms[j])


def paired_dots(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[i[n]]`` and ``right[j[n]]`` for each ``n``."""
    dots = np.empty(len(i), left.dtype)
    for start in range(0, len(i), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        dots[batch] = np.einsum(
            "nd,nd->n", left.take(i[batch], axis=0), right.take(j[batch], axis=0)
        )
    return dots
