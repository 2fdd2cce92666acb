"""NumPy and Arrow helpers for executor-side code. Ragged arrays are stored as flat values plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 2 * 2**20
# Odd multiplier for rolling hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices_by_size(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Batch strings or lists into slices of about ``target_size`` bytes or elements, without splitting any value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    return run_slices(np.cumsum(lengths.to_numpy()) // target_size)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any of ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``values``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    )


def group_indices(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each distinct value, in ascending order of value."""
    order = np.argsort(values, kind="stable")
    return (order[run] for run in run_slices(values[order]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``texts`` into a byte array and offsets, treating nulls as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``texts`` into a code point array and offsets, treating nulls as empty."""
    concatenated = str(flatten_bytes(texts)[0], "utf-8")
    lengths = pc.utf8_length(texts.cast(pa.large_string())).fill_null(0).to_numpy()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        lengths
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as an Arrow binary array split at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (``left``, ``right``) pair using vectorized union-find.

    ``roots`` maps each element to the smallest member of its set and is updated in place.
    """
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
