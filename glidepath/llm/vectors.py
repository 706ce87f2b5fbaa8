"""Helpers for Spark vector columns and their NumPy matrix representations."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.llm.batches import Ragged


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `width`."""
    rows = Ragged.from_list(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(rows), width), rows.values.dtype)
    matrix[np.arange(width) < rows.lengths()[:, None]] = rows.values
    return matrix


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow. Zero rows stay zero."""
    doubles = matrix.astype(np.float64)
    max_abs = np.abs(doubles).max(axis=1, keepdims=True)
    scaled = doubles / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
