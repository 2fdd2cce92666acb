"""A word-level tokenization cache, so that a task encodes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

MAX_CACHE_BYTES = 32 * 2**20


class WordCache:
    """Caches the results of ``encode_words``, which returns the concatenated token ids and the token count per word.

    The cache is cleared whenever it exceeds MAX_CACHE_BYTES.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_words = encode_words
        self._clear()

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each text in the byte buffer ``data``. Tokens must not span a word boundary."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self._clear()
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary).take(words.indices.to_numpy())
        starts = self._offsets.take(cache_indices)
        token_counts = self._offsets[1:].take(cache_indices) - starts
        return to_list_array(
            self._ids[concat_ranges(starts, token_counts)],
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses.

        The many cached words are probed against the few in this batch, which keeps the hash table small.
        """
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(new_words := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            token_ids, token_counts = self._encode_words(
                new_words.cast(pa.large_string())
            )
            self._offsets = np.append(
                self._offsets, len(self._ids) + np.cumsum(token_counts)
            )
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = np.append(self._ids, token_ids.astype(np.int32))
        return cache_indices

    def _clear(self) -> None:
        self._words = pa.chunked_array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
