"""Unicode script lookup and tokenisation of text into words, defined as runs of letters in the same script."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    run_start_mask,
)

# The Unicode blocks of each script. Japanese mixes kana and Han within words, so they are treated as one script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x3FFFE),
    ],
}
# Script ids: 0 for non-word characters, 1 for letters outside these ranges, then the scripts above in order.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
# Unicode has no letters at or above this code point.
_TABLE_SIZE = 0x40000


class Words(NamedTuple):
    """The words of a batch of texts in reading order, with a vocabulary of the distinct lower-cased words."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    characters: np.ndarray
    lengths: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray


class Alphabet(NamedTuple):
    """Script id, lower-case form and letter flag, indexed by code point. Combining marks also have a script."""

    script: np.ndarray
    lower: np.ndarray
    is_letter: np.ndarray

    def words(self, texts: pa.Array) -> Words:
        """Tokenise ``texts`` into dictionary-encoded words.

        ``offsets`` delimits the words of each text. For each word, ``starts`` and ``ends`` give its span in the text
        and ``entries`` its vocabulary index. For each vocabulary entry, ``lengths`` gives its number of code points in
        ``characters``, ``letters`` its letter count (excluding combining marks) and ``scripts`` its script id.
        """
        code_points, text_offsets = flatten_code_points(texts)
        scripts = self.script.take(code_points, mode="clip")
        is_boundary = np.append(run_start_mask(scripts), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]

        encoded = to_binary_array(
            self.lower.take(code_points[scripts > 0]), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        data, byte_offsets = flatten_bytes(encoded.dictionary)
        characters = data.view(np.uint32)
        char_offsets = byte_offsets // 4
        letter_counts = np.diff(
            lengths_to_offsets(self.is_letter[characters])[char_offsets]
        )
        word_offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
        vocabulary = (
            characters,
            np.diff(char_offsets),
            letter_counts,
            self.script[characters[char_offsets[:-1]]],
        )
        return Words(
            word_offsets,
            starts - text_starts,
            ends - text_starts,
            encoded.indices.to_numpy(),
            *vocabulary
        )


@cache
def unicode_alphabet() -> Alphabet:
    characters = [chr(code_point) for code_point in range(_TABLE_SIZE)]
    categories = np.array([unicodedata.category(char)[0] for char in characters])
    script = np.ones(_TABLE_SIZE, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            script[first : last + 1] = script_id
    script[~np.isin(categories, ["L", "M"])] = 0
    return Alphabet(
        script,
        np.array([ord(char.lower()[0]) for char in characters], np.uint32),
        categories == "L",
    )
