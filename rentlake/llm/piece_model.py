"""Array representation of a SentencePiece vocabulary. The sentencepiece library is used only to load the model."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rentlake.llm.arrays import HASH_MULTIPLIER

SPACE_MARK = "▁"
# SentencePiece's decoded text for an unknown id, and its unknown-character penalty relative to the lowest piece score.
UNKNOWN_TEXT, UNKNOWN_PENALTY = " ⁇ ", 10.0
KEY_PREFIX_BITS = 20


class Merges(NamedTuple):
    """The merge rank and the left and right parts of each BPE piece. Single characters have rank -1."""

    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray


class PieceModel(NamedTuple):
    """SentencePiece lookup tables. Arrays indexed by piece id end with a sentinel entry for id -1 (no piece)."""

    keys: np.ndarray
    key_pieces: np.ndarray
    has_key_prefix: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    merges: Merges | None
    joins_bytes: np.ndarray
    byte_pieces: np.ndarray
    surfaces: pa.Array
    unknown: int
    adds_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model that loses nothing: it has byte fallback, and keeps characters and white space."""
    processor = SentencePieceProcessor(model_file=path)
    vocab_size = processor.get_piece_size()
    unk_id = processor.unk_id()
    byte_pieces = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    probe = "A  ﬁ\n"
    normalized = processor.normalize(probe).replace(SPACE_MARK, " ")
    if unk_id in byte_pieces or normalized not in (probe, f" {probe}"):
        raise ValueError(
            f"{path} normalises text or lacks byte fallback, so its ids could not be decoded exactly."
        )

    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [
        piece
        for piece in range(vocab_size)
        if not any(check(piece) for check in special_checks)
    ]
    pieces = {
        processor.id_to_piece(piece).replace(SPACE_MARK, " "): piece
        for piece in normal_ids
    }
    surfaces = _surface_forms(pieces, byte_pieces, unk_id, vocab_size)
    lengths = np.ones(vocab_size + 1, np.int64)
    lengths[normal_ids] = [len(text) for text in pieces]
    scores = np.array([*map(processor.get_score, range(vocab_size)), -np.inf])
    scores[unk_id] = scores[normal_ids].min() - UNKNOWN_PENALTY
    merges = None
    if _is_bpe(processor):
        merges, pieces = _trace_merges(pieces, scores)
        scores[:-1] = 0

    keys = np.array([_piece_key(text) for text in pieces], np.uint64)
    order = np.argsort(keys)
    has_key_prefix = np.zeros(2**KEY_PREFIX_BITS, bool)
    has_key_prefix[keys >> np.uint64(64 - KEY_PREFIX_BITS)] = True
    joins_bytes = np.zeros(2**16, bool)
    joins_bytes[
        [
            first << 8 | second
            for text in pieces
            for first, second in pairwise(text.encode())
        ]
    ] = True
    index = (
        keys[order],
        np.array(list(pieces.values()), np.int32)[order],
        has_key_prefix,
    )
    return PieceModel(
        *index,
        scores,
        lengths,
        merges,
        joins_bytes,
        byte_pieces,
        surfaces,
        unk_id,
        normalized != probe,
    )


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The library does not expose the model type, but only unigram supports n-best encoding."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _piece_key(text: str) -> int:
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * int(HASH_MULTIPLIER) % 2**64
    return key


def _surface_forms(
    pieces: dict[str, int], byte_pieces: np.ndarray, unk_id: int, vocab_size: int
) -> pa.Array:
    """Return the decoded bytes for each piece id. Control pieces decode to empty bytes."""
    surfaces = {piece: text.encode() for text, piece in pieces.items()} | {
        unk_id: UNKNOWN_TEXT.encode()
    }
    surfaces |= {
        piece: bytes([byte]) for byte, piece in enumerate(byte_pieces.tolist())
    }
    return pa.array(
        [surfaces.get(piece, b"") for piece in range(vocab_size)], pa.large_binary()
    )


def _trace_merges(
    pieces: dict[str, int], scores: np.ndarray
) -> tuple[Merges, dict[str, int]]:
    """Run BPE on each piece's characters and return the merge table and the reachable pieces."""
    rank = np.unique(-scores, return_inverse=True)[1]
    ranks = {text: int(rank[piece]) for text, piece in pieces.items()}
    merges = Merges(rank, np.arange(len(scores)), np.arange(len(scores)))
    reachable = {}
    for text, piece in pieces.items():
        parts = list(text)
        while len(parts) > 2:
            candidates = [
                (ranks[pair], i)
                for i, pair in enumerate(map("".join, pairwise(parts)))
                if pair in ranks
            ]
            if not candidates:
                break
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) <= 2 and all(part in pieces for part in parts):
            reachable[text] = piece
            merges.left[piece], merges.right[piece] = (
                pieces[parts[0]],
                pieces[parts[-1]],
            )
    rank[:-1][merges.left[:-1] == np.arange(len(rank) - 1)] = -1
    return merges, reachable
