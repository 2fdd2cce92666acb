"""Embedding helpers. Operators work on double-precision vectors, zero-padded to the longest embedding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of pairwise dot products that a task holds in memory at once.
MAX_PRODUCTS = 2**19


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is not null, empty or all zeros, and that all of its components are finite."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows are rescaled first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def block_slices(num_rows: int, num_other_rows: int) -> list[slice]:
    """Split ``num_rows`` rows into blocks small enough to multiply with ``num_other_rows`` rows at once."""
    block_size = max(1, MAX_PRODUCTS // max(1, num_other_rows))
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]
