"""Text encoding with a Hugging Face ``tokenizers`` JSON file."""

import json
import string
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rentlake.llm.arrays import flatten_bytes, slices_by_size
from rentlake.llm.word_cache import WordCache

# Keep batches small: the tokenizers library uses on the order of a hundred bytes per output token.
_BYTES_PER_BATCH = 2**16


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as token id lists without adding special tokens, truncating or padding.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is encoded once and cached. Other
    tokenizers receive whole texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordCache(partial(_encode_words, tokenizer))
    boundaries = _word_boundary_table(json.loads(tokenizer_json))

    def encode(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = boundaries.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return cache.encode(data, offsets, is_word_start)

    return encode


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [], []
    for batch in slices_by_size(words, _BYTES_PER_BATCH):
        batch_ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                words[batch].to_pylist(), add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
        counts.extend(map(len, batch_ids))
    return np.concatenate(ids), np.array(counts)


def _word_boundary_table(config: dict) -> np.ndarray:
    """Build a 256x256 lookup table marking the byte pairs that the tokenizer is guaranteed to split."""
    boundaries = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or is_context_sensitive
    ):
        return boundaries

    letters = list(string.ascii_letters.encode())
    boundaries[np.ix_(letters, np.setdiff1d(np.arange(128), letters))] = True
    whitespace_end_bytes = [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
    boundaries[np.setdiff1d(np.arange(256), whitespace_end_bytes), ord(" ")] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            boundaries[pair] = False
    return boundaries
