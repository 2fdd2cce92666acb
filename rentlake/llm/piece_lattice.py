"""Vectorised Viterbi segmentation of words into SentencePiece pieces.

Words of equal length are batched into a matrix. The lattice is built by looking up the hash of every substring in the
sorted piece keys. At each position, the highest-scoring path is selected among the pieces that end there, and its last
piece is stored as a backpointer.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum is meaningless.
However, BPE produces the unique path in which every adjacent pair, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). A BPE transition therefore scores 0 if this holds and negative infinity otherwise.
For both model types, the best path matches the SentencePiece output.
"""

import numpy as np
import pyarrow as pa

from rentlake.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_code_points,
    group_indices,
    lengths_to_offsets,
)
from rentlake.llm.piece_model import KEY_PREFIX_BITS, PieceModel

_NO_PIECE = -1
_CHARACTERS_PER_BATCH = 2**17
# Longer words are too rare to batch by exact length. They are padded, and backtracking starts at their actual ends.
_LONG_WORD_LENGTH = 16
_FEW_WORDS, _REMEMBERED_STEPS = 8, 4096


def segment_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated piece ids of ``words`` and the number of ids per word. Words must be non-empty."""
    code_points, offsets = flatten_code_points(words)
    lengths = np.diff(offsets)
    piece_by_end = np.empty(len(code_points), np.int32)
    padded_lengths = np.where(
        lengths <= _LONG_WORD_LENGTH,
        lengths,
        2 ** np.ceil(np.log2(lengths)).astype(np.int64),
    )
    for length_group in group_indices(padded_lengths):
        batch_size = max(1, _CHARACTERS_PER_BATCH // padded_lengths[length_group[0]])
        for batch in np.split(
            length_group, range(batch_size, len(length_group), batch_size)
        ):
            char_idx = np.arange(lengths[batch].max())[:, None]
            positions = offsets[batch] + char_idx
            in_word = char_idx < lengths[batch]
            paths = _find_best_paths(
                model,
                _build_lattice(model, code_points.take(positions, mode="clip")),
                lengths[batch],
            )
            piece_by_end[positions[in_word]] = paths[in_word]

    unknown_chars = code_points[piece_by_end == model.unknown]
    counts = (piece_by_end != _NO_PIECE).astype(np.int64)
    counts[piece_by_end == model.unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], unknown_chars, "right"
    )
    ids = np.repeat(piece_by_end, counts)
    ids[ids == model.unknown] = model.byte_pieces[
        np.frombuffer(str(unknown_chars, "utf-32-le").encode(), np.uint8)
    ]
    return ids, np.diff(lengths_to_offsets(counts)[offsets])


def _build_lattice(model: PieceModel, characters: np.ndarray) -> np.ndarray:
    """Return each substring's piece id, indexed by (end, length, word). ``characters`` is (position, word)."""
    length, num_words = characters.shape
    max_piece_length = min(length, model.lengths.max())
    lattice = np.full(
        (length + 1, max_piece_length + 2, num_words), _NO_PIECE, np.int32
    )
    hashes = np.zeros(characters.shape, np.uint64)
    for size in range(1, max_piece_length + 1):
        hashes = (
            hashes[: length - size + 1] + characters[size - 1 :] + np.uint64(1)
        ) * HASH_MULTIPLIER
        candidates = np.flatnonzero(
            model.has_key_prefix.take(
                (hashes >> np.uint64(64 - KEY_PREFIX_BITS)).view(np.int64)
            )
        )
        lookup_keys = hashes.take(candidates)
        slots = np.minimum(
            np.searchsorted(model.keys, lookup_keys), len(model.keys) - 1
        )
        is_match = model.keys[slots] == lookup_keys
        pieces = np.full(
            hashes.size, model.unknown if size == 1 else _NO_PIECE, np.int32
        )
        pieces[candidates[is_match]] = model.key_pieces[slots[is_match]]
        lattice[size:, size] = pieces.reshape(hashes.shape)
    return lattice


def _find_best_paths(
    model: PieceModel, lattice: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the piece ending at each (position, word) on the word's best path, or ``_NO_PIECE`` if there is none.

    Very long words usually repeat one pattern, so their Viterbi steps repeat too. Steps are memoised for small batches.
    """
    max_piece_length = lattice.shape[1] - 2
    words = np.arange(len(ends))
    best_scores = np.zeros((len(lattice), len(words)))
    backpointers = np.zeros(best_scores.shape, np.int64)
    step_cache = {}
    for end in range(1, len(lattice)):
        min_start = max(0, end - max_piece_length)
        cache_key = None
        relative_scores = best_scores[min_start:end] - best_scores[end - 1]
        prev_pieces = backpointers[min_start:end]
        if len(words) <= _FEW_WORDS and min_start:
            cache_key = (
                lattice[end].tobytes(),
                relative_scores.tobytes(),
                prev_pieces.tobytes(),
            )
        if cache_key is None or len(step_cache) > _REMEMBERED_STEPS:
            step_cache.clear()
        if cache_key not in step_cache:
            step_cache[cache_key] = _viterbi_step(
                model, lattice, end, relative_scores, prev_pieces
            )
        score_delta, backpointers[end] = step_cache[cache_key]
        best_scores[end] = best_scores[end - 1] + score_delta

    path = np.full(best_scores.shape, _NO_PIECE, np.int32)
    while len(words):
        path[ends, words] = pieces = backpointers[ends, words]
        ends = ends - model.lengths[pieces]
        words, ends = words[ends > 0], ends[ends > 0]
    return path[1:]


def _viterbi_step(
    model: PieceModel,
    lattice: np.ndarray,
    end: int,
    relative_scores: np.ndarray,
    prev_pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best score and last piece at ``end``, given the score and last piece at each possible start."""
    min_start = end - len(relative_scores)
    words = np.arange(relative_scores.shape[1])
    pieces = lattice[end, len(relative_scores) : 0 : -1]
    path_scores = relative_scores + model.scores.take(pieces)
    if model.merges is not None:
        start_offset = int(min_start == 0)
        start, word = np.nonzero(pieces[start_offset:] != _NO_PIECE)
        start += start_offset
        is_invalid = _merges_across_boundary(
            model,
            lattice,
            word,
            min_start + start,
            prev_pieces[start, word],
            pieces[start, word],
        )
        path_scores[start[is_invalid], word[is_invalid]] = -np.inf
    best_starts = path_scores.argmax(axis=0)
    return path_scores[best_starts, words], pieces[best_starts, words]


def _merges_across_boundary(
    model: PieceModel,
    lattice: np.ndarray,
    word: np.ndarray,
    boundary: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Check whether BPE would merge across ``boundary`` before both the ``left`` and ``right`` pieces are complete.

    Their merges are undone in reverse order. At each step, the two parts next to the boundary must not form a piece
    that ranks before the merge that consumed one of them. Merges of equal rank are applied left to right.
    """
    rank, left_part, right_part = model.merges
    _, num_sizes, num_words = lattice.shape
    crosses_boundary, pairs, rank_limit = (
        np.zeros(len(word), bool),
        np.arange(len(word)),
        rank[_NO_PIECE],
    )
    base_idx = boundary * (num_sizes * num_words) + word
    while len(pairs):
        right_length = model.lengths.take(right)
        size = model.lengths.take(left) + right_length
        would_merge = (
            rank.take(
                lattice.take(
                    base_idx
                    + (right_length * num_sizes + np.minimum(size, num_sizes - 1))
                    * num_words
                )
            )
            < rank_limit
        )
        crosses_boundary[pairs] = would_merge
        pending = np.flatnonzero(~would_merge & (size > 2))
        pairs, base_idx, left, right = (
            array.take(pending) for array in (pairs, base_idx, left, right)
        )
        left_rank = rank.take(left)
        right_rank = rank.take(right)
        rank_limit = np.maximum(left_rank, right_rank + 1)
        undo_left = left_rank > right_rank
        left = np.where(undo_left, right_part.take(left), left)
        right = np.where(undo_left, right, left_part.take(right))
    return crosses_boundary
