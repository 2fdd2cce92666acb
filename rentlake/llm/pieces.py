"""Encode documents to SentencePiece ids and decode them. Rows are processed independently, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from rentlake.llm.columns import valid_utf8_text, with_computed_columns
from rentlake.llm.piece_lattice import segment_words
from rentlake.llm.piece_model import PieceModel
from rentlake.llm.word_cache import WordCache


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each full ``text`` into ``ids`` and add a ``round_trip`` flag for whether they decode back to it.

    The ids match the sentencepiece library, with one exception: the library treats U+2581 as a space, which is lossy,
    whereas this encoder uses byte fallback for it. Ties between unigram paths are broken in favour of the longer last
    piece.

    Null and empty texts produce no ids. The result depends only on the text, so null document ids and duplicate rows
    are allowed. Empty input gives empty output.
    """
    cache = WordCache(partial(segment_words, model))

    def encode(texts: pa.Array) -> list[pa.Array]:
        texts = texts.cast(pa.string()).fill_null("")
        ids = encode_texts(model, cache, texts)
        return [ids, pc.equal(decode_ids(model, ids), texts)]

    return with_computed_columns(
        documents, valid_utf8_text(), encode, "ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column of ``encoded`` into a ``text`` column.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return with_computed_columns(
        encoded, F.col("ids"), lambda ids: [decode_ids(model, ids)], "text string"
    )


def encode_texts(model: PieceModel, cache: WordCache, texts: pa.Array) -> pa.Array:
    """Split ``texts`` into words and encode them using ``cache``.

    Texts are split between any two characters that no piece spans: before spaces, but also at line ends and digits.
    """
    if model.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    data, offsets = flatten_bytes(texts)
    starts_word = data & 0xC0 != 0x80
    starts_word[1:] &= ~model.joins_bytes.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    return cache.encode(data, offsets, starts_word)


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(model.unknown).to_numpy()
    valid_ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    data, offsets = flatten_bytes(model.surfaces.take(valid_ids))
    decoded = to_binary_array(
        data,
        offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    if model.adds_space:
        decoded = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
    try:
        return decoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in decoded.to_pylist()], pa.string()
        )
