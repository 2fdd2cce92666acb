"""Tests for SentencePiece tokenization, compared with the sentencepiece library on synthetic texts."""

import random
import struct
from functools import partial
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rentlake.llm import word_cache
from rentlake.llm.piece_lattice import segment_words
from rentlake.llm.piece_model import load_piece_model
from rentlake.llm.pieces import decode_pieces, encode_pieces, encode_texts
from rentlake.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    table,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def make_encoder(model):
    cache = WordCache(partial(segment_words, model))
    return lambda texts: encode_texts(model, cache, pa.array(texts)).to_pylist()


def write_unigram_model(path, scores, byte_fallback=True):
    """Write a unigram model with the given piece scores as a manually encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    fallback = [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *fallback,
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    trainer = bytes([0x18, 1, 0x98, 2, byte_fallback])
    normalizer = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    path.write_bytes(
        b"".join([*pieces, encode_field(2, trainer), encode_field(3, normalizer)])
    )
    return str(path)


def test_encoding_matches_sentencepiece_and_round_trips(spark, model, library):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 400_000)]
    ] + [(1, "twice")] * 2
    encoded = encode_pieces(
        with_clashing_columns(table(spark, rows)), model
    ).withColumnRenamed("text", "original")
    decoded = decode_pieces(encoded, model).collect()
    assert len(decoded) == len(rows)
    for row in decoded:
        assert (
            row.round_trip
            and row.text == (row.original or "")
            and row.ids == library.encode(row.text)
        )
    assert_clashing_columns_survive(decoded)


def test_bpe_merges_match_sentencepiece_on_concatenated_pieces(
    model, library, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 100_000)
    rng = random.Random(2)
    encode = make_encoder(model)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.get_piece_size())
    ]
    for pool in (pieces, pieces[:500], list("ae -=*.t\n"), pieces):
        texts = ["".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(1500)]
        assert encode(texts) == library.encode(texts)
    runs = [character * length for character in " -a=" for length in range(70)]
    assert encode(runs) == library.encode(runs)
    long_texts = ["a" * 100_001, " " * 20_003, "".join(rng.choices("acgt", k=3000))]
    assert encode(long_texts) == library.encode(long_texts)


def test_unigram_segmentation_score_matches_sentencepiece(tmp_path):
    rng = random.Random(3)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    pieces = [*"abé▁", "▁a", "▁ab", *rng.sample(ngrams, 50)]
    path = write_unigram_model(
        tmp_path / "unigram.model",
        {text: -rng.randint(64, 600) / 64 for text in pieces},
    )
    texts = [
        "".join(rng.choices("aabbé ?😀", k=rng.randint(0, 30))) for _ in range(500)
    ]
    library = SentencePieceProcessor(model_file=path)
    for text, ids in zip(texts, make_encoder(load_piece_model(path))(texts)):
        assert library.decode(ids) == text
        assert sum(map(library.get_score, ids)) == sum(
            map(library.get_score, library.encode(text))
        )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_piece_model(
            write_unigram_model(
                tmp_path / "lossy.model", {"a": -1}, byte_fallback=False
            )
        )


def test_encoding_handles_whitespace_marker_and_invalid_utf8(spark, model):
    documents = spark.sql("SELECT explode(array('a▁b ▁', string(X'61FF'))) AS text")
    decoded = decode_pieces(encode_pieces(documents, model), model)
    assert rows_of(decoded, "text", "round_trip") == [
        ("a▁b ▁", True),
        ("a\ufffd", True),
    ]


def test_decoding_handles_null_control_and_invalid_ids(spark, model, library):
    (word_id,), invalid_byte_id = library.encode("word"), library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -5, 10**6],
        [invalid_byte_id],
    ]
    decoded = decode_pieces(
        table(spark, enumerate(id_lists), "n int, ids array<int>"), model
    )
    assert [text for _, text in rows_of(decoded, "n", "text")] == [
        "",
        "",
        "word",
        "word ⁇  ⁇  ⁇ ",
        "\ufffd",
    ]
    assert encode_pieces(table(spark, []), model).collect() == []
