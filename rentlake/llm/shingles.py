"""Word shingling and exact Jaccard similarity between the shingle sets within a single task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rentlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_slices,
    run_start_mask,
)

_COLUMNS_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles in ascending order, and the size of each set.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than ``width`` words yields a
    single shingle of all its words. A text that is null or has no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary())
    word_ids = words.indices.to_numpy()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0).take(word_ids)
    counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])

    offsets = lengths_to_offsets(np.maximum(counts, width))
    padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], counts)] = word_hashes.take(
        word_ids[is_word]
    )
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]
        rolling_hashes *= HASH_MULTIPLIER

    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = rolling_hashes[concat_ranges(offsets[:-1], counts)]
    text_indices = parent_indices(counts)
    for text_slice in run_slices(text_indices):
        shingles[text_slice].sort()
    is_first = run_start_mask(shingles, text_indices)
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def find_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, is_query: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each query set with all other sets.

    Return both set indices and the Jaccard similarity for each overlapping pair at or above ``threshold``.
    """
    query_indices = np.flatnonzero(is_query)
    intersection = _intersection_sizes(shingles, sizes, query_indices)
    intersection[np.arange(len(query_indices)), query_indices] = 0
    union = sizes[query_indices, None] + sizes - intersection
    rows, cols = np.nonzero(
        (intersection * threshold.denominator >= union * threshold.numerator)
        & (intersection > 0)
    )
    return query_indices[rows], cols, intersection[rows, cols] / union[rows, cols]


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Count the shingles each query set shares with every other set, using a product of incidence matrices.

    Shingles that occur in exactly the same sets, such as those of a copied passage, collapse into one weighted column.
    """
    order = np.argsort(shingles)
    set_indices = parent_indices(sizes)[order]
    run_starts = np.flatnonzero(run_start_mask(shingles[order]))
    counts = np.diff(run_starts, append=len(order))
    set_hashes = np.fromiter(
        (xxh3_64_intdigest(b"", seed) for seed in range(len(sizes))), np.uint64
    )
    membership_hashes = np.add.reduceat(set_hashes[set_indices], run_starts)[counts > 1]
    _, unique_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    run_starts = run_starts[counts > 1][unique_indices]
    counts = counts[counts > 1][unique_indices]

    intersection = np.zeros((len(query_indices), len(sizes)))
    for start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch = slice(start, start + _COLUMNS_PER_BATCH)
        incidence = np.zeros((len(sizes), len(weights[batch])))
        incidence[
            set_indices[concat_ranges(run_starts[batch], counts[batch])],
            parent_indices(counts[batch]),
        ] = 1
        intersection += (incidence[query_indices] * weights[batch]) @ incidence.T
    return intersection.astype(np.int64)
