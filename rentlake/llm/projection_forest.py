"""A forest of random-projection spill trees over unit vectors.

Each tree level has a random direction, and each node splits its vectors by their projection onto it. Vectors within the
spill margin of a split go to both children. A node's id is its path from the root, read as a binary number. The forest
is small and fixed, so any task can determine which leaves two vectors share.
"""

from typing import NamedTuple

import numpy as np

from rentlake.llm.arrays import group_indices
from rentlake.llm.vectors import normalize_rows

MIN_TREES = 4
# Spill margin on each side of a split, as a fraction of the distance between two vectors at the similarity threshold.
SPILL = 0.35
_MIN_SAMPLE_PER_NODE = 32
# Candidate split offsets from a node's median, in multiples of the spill margin, nearest first.
_SPLIT_CANDIDATES = np.array([0, 1, -1, 2, -2, 3, -3, 5, -5, 8, -8])


class Tree(NamedTuple):
    """A spill tree whose split thresholds (``cuts``) are indexed by level and node.

    Nodes deeper than ``fitted_depth`` look up their threshold by the id of their ancestor at that depth.
    """

    directions: np.ndarray
    cuts: np.ndarray
    fitted_depth: int
    spill: float

    def heights(self, unit_vectors: np.ndarray) -> np.ndarray:
        return self.directions @ unit_vectors.T

    def route(
        self, projections: np.ndarray, levels: range, start_node: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors from ``start_node`` through ``levels``, returning parallel arrays of vector index and node."""
        vector_indices = np.arange(projections.shape[1])
        return self._descend(
            projections, vector_indices, vector_indices, levels, start_node
        )

    def first_shared_leaf(
        self, projections: np.ndarray, indices_a: np.ndarray, indices_b: np.ndarray
    ) -> np.ndarray:
        """Return the smallest leaf id shared by each pair of vectors, or -1 if there is none."""
        pairs, leaves = self._descend(
            projections, indices_a, indices_b, range(len(self.cuts)), 0
        )
        min_leaves = np.full(len(indices_a), -1)
        min_leaves[pairs] = leaves
        np.minimum.at(min_leaves, pairs, leaves)
        return min_leaves

    def _descend(
        self,
        projections: np.ndarray,
        indices_a: np.ndarray,
        indices_b: np.ndarray,
        levels: range,
        start_node: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.arange(len(indices_a))
        nodes = np.full(len(indices_a), start_node)
        for level in levels:
            proj_a = projections[level, indices_a[pairs]]
            proj_b = projections[level, indices_b[pairs]]
            split = self.cuts[level, nodes >> max(0, level - self.fitted_depth)]
            left = np.maximum(proj_a, proj_b) <= split + self.spill
            right = np.minimum(proj_a, proj_b) > split - self.spill
            pairs = np.append(pairs[left], pairs[right])
            nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
        return pairs, nodes


def build_forest(
    sample: np.ndarray, depth: int, threshold: float, recall: float, seed: int
) -> list[Tree]:
    """Build enough trees for two vectors at cosine ``threshold`` to share a leaf with probability ``recall``.

    Each tree's miss rate is estimated by pairing every unit vector in ``sample`` with a synthetic neighbour at the
    corresponding distance.
    """
    rng = np.random.default_rng(seed)
    distance = np.sqrt(2 - 2 * threshold)
    forest = []
    miss_rate = 1.0
    indices = np.arange(len(sample))
    while len(forest) < MIN_TREES or miss_rate > 1 - recall:
        tree = _build_tree(sample, depth, max(SPILL * distance, 1e-6), rng)
        neighbors = sample + distance * normalize_rows(rng.normal(size=sample.shape))
        shared_leaves = tree.first_shared_leaf(
            tree.heights(np.vstack([sample, neighbors])), indices, indices + len(sample)
        )
        miss_rate *= ((shared_leaves < 0).sum() + 1) / (len(sample) + 2)
        forest.append(tree)
    return forest


def _build_tree(
    sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
) -> Tree:
    fitted_depth = min(
        depth, max(1, len(sample) // _MIN_SAMPLE_PER_NODE).bit_length() - 1
    )
    tree = Tree(
        rng.normal(size=(depth, sample.shape[1])),
        np.zeros((depth, 2**fitted_depth)),
        fitted_depth,
        spill,
    )
    nodes = np.zeros(len(sample), np.int64)
    for level, projections in enumerate(tree.heights(sample)):
        for members in group_indices(nodes):
            tree.cuts[level, nodes[members[0]]] = _find_best_split(
                np.sort(projections[members]), spill
            )
        if level < fitted_depth:
            nodes = 2 * nodes + (projections > tree.cuts[level, nodes])
    return tree


def _find_best_split(projections: np.ndarray, spill: float) -> float:
    """Return the split threshold that minimises the number of candidate pairs.

    The median itself may fall inside a dense cluster, which would spill the whole cluster into both children.
    """
    splits = np.median(projections) + spill * (_SPLIT_CANDIDATES + 0.1)
    n_left = np.searchsorted(projections, splits + spill)
    n_right = len(projections) - np.searchsorted(projections, splits - spill)
    return splits[np.argmin(n_left**2 + n_right**2)]
