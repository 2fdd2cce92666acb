"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. The rotation is pseudo-random: three
rounds of random sign flips and a fast Hadamard transform. A bucket id concatenates several hashes. The last hash may
use only a subset of the axes, which lets the bucket count scale with the row count.
"""

from typing import NamedTuple

import numpy as np

_ROUNDS = 3


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size = len(matrix)
    result = np.array(matrix, order="C")
    for level in range(size.bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        upper, lower = halves[:, 0], halves[:, 1]
        difference = upper - lower
        upper += lower
        lower[:] = difference
    return result * result.dtype.type(size**-0.5)


class HashTables(NamedTuple):
    """LSH table parameters: ``signs`` has shape (table, hash, round, axis), and ``axes`` is the axis count per hash."""

    signs: np.ndarray
    axes: list[int]

    @classmethod
    def draw(cls, dimensions: int, tables: int, bits: int, seed: int) -> "HashTables":
        """Generate random tables with 2^``bits`` buckets each, or with one full hash if that gives more buckets."""
        bits_per_hash = (dimensions - 1).bit_length() + 1
        n_full_hashes, extra_bits = divmod(max(bits, bits_per_hash), bits_per_hash)
        axes = [
            2 ** (n_bits - 1)
            for n_bits in [bits_per_hash] * n_full_hashes + [extra_bits]
            if n_bits
        ]
        shape = tables, len(axes), _ROUNDS, axes[0]
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def buckets_per_table(self) -> int:
        return int(np.prod([2 * n_axes for n_axes in self.axes]))

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets for each vector and table, starting with the vector's own bucket.

        Bucket ids are unique across tables.
        """
        padded = np.zeros((self.axes[0], len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [
                self._probe_table(padded, table, n_probes)
                for table in range(len(self.signs))
            ],
            axis=1,
        )

    def _probe_table(
        self, column_vectors: np.ndarray, table: int, k: int
    ) -> np.ndarray:
        n_vectors = column_vectors.shape[1]
        buckets = np.full((n_vectors, 1), table)
        scores = np.zeros((n_vectors, 1), np.float32)
        for signs, n_axes in zip(self.signs[table], self.axes):
            rotated = column_vectors
            for round_signs in signs:
                rotated = hadamard(rotated * round_signs[:, None])
            axis_scores = np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
            combined = (scores[:, :, None] + axis_scores[:, None, :]).reshape(
                n_vectors, -1
            )
            top_k = (
                combined.argmax(axis=1)[:, None]
                if k == 1
                else np.argsort(-combined, stable=True)[:, :k]
            )
            prefix_idx, axis = np.divmod(top_k, 2 * n_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_idx, axis=1) * (2 * n_axes) + axis
            )
            scores = np.take_along_axis(combined, top_k, axis=1)
        return buckets
