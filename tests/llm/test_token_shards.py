"""Tests for token shards, validated against the tokenizers library on synthetic text."""

import random
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rentlake.llm import token_shards
from rentlake.llm.bpe import make_text_encoder
from rentlake.llm.jobs import export_tokens
from rentlake.llm.seekable import SeekableReader
from rentlake.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import rows_of, settings

END = 2


def encode_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, rng.randint(1, 300)) for _ in range(100)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
    ]
    return [*enumerate(texts, -5), (500, "twice"), (500, "twice"), (None, "no id")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens")
    documents_df = with_clashing_columns(table(spark, rows))
    write_token_shards(
        documents_df,
        folder.as_uri(),
        tokenizer_file("byte_bpe_50k.json"),
        END,
        shard_bytes=200_000,
    )
    return folder


def list_shards(folder):
    return sorted((folder / "shards").iterdir())


def test_round_trip_preserves_document_order_and_offsets(spark, rows, folder):
    doc_ids, texts = zip(*rows)
    sequences = [[*ids, END] for ids in encode_token_ids(texts)]
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    actual = rows_of(
        read_token_shards(spark, str(folder)), "start", "doc_id", "n_tokens", "ids"
    )
    assert len(list_shards(folder)) > 2 and actual == list(
        zip(offsets, doc_ids, map(len, sequences), sequences)
    )


def test_standard_zstd_decompressor_reads_concatenated_shards(rows, folder):
    compressed = b"".join(shard.read_bytes() for shard in list_shards(folder))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in encode_token_ids(t for _, t in rows) for token in [*ids, END]
    ]


def test_reads_only_requested_frames_and_detects_corruption(
    spark, rows, folder, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    corrupted = bytearray(list_shards(copy_dir)[0].read_bytes())
    corrupted[20] ^= 1
    list_shards(copy_dir)[0].write_bytes(corrupted)
    (copy_dir / "shards/00000000-of-a-lost-task.zst").write_bytes(
        b"half a file, made up for the test"
    )

    selected_df = read_token_shards(spark, str(copy_dir), doc_ids=[-4, 90, 12345])
    assert rows_of(selected_df) == rows_of(
        read_token_shards(spark, str(folder)).filter("doc_id IN (-4, 90)")
    )
    with pytest.raises(PythonException, match="damaged in frame 0"):
        read_token_shards(spark, str(copy_dir), doc_ids=[-5]).collect()


@pytest.mark.parametrize("part", [slice(3), slice(-1), slice(1, None)])
def test_rejects_truncated_shard(folder, part):
    with pytest.raises(OSError, match="damaged"):
        SeekableReader(
            pa.BufferReader(list_shards(folder)[0].read_bytes()[part]), "shard"
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(2)
    fragments = [
        *"ast'1 . \n\t\x1c\x85\u00a0\u2009\u3000àЖ😀",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    with open(tokenizer_file(name), encoding="utf-8") as file:
        assert make_text_encoder(file.read())(
            pa.array(texts)
        ).to_pylist() == encode_token_ids(texts, name)


def test_writer_handles_large_token_ids_and_empty_input_and_rejects_overwrite(
    spark, tmp_path
):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    for name, rows in {"wide": [(1, None)], "empty": []}.items():
        write_token_shards(
            table(spark, rows), f"{tmp_path}/{name}", tokenizer_path, end_id=70_000
        )
        assert rows_of(read_token_shards(spark, f"{tmp_path}/{name}")) == [
            (1, 0, 1, [70_000])
        ] * len(rows)
    with pytest.raises(FileExistsError):
        write_token_shards(table(spark, []), f"{tmp_path}/wide", tokenizer_path, END)


def test_limits_arrow_batch_size_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    write_shard = token_shards._write_shard
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def check_size(batch):
        if batch.nbytes > 5 * 2**20:
            raise MemoryError(f"A batch has {batch.nbytes} bytes.")
        return batch

    monkeypatch.setattr(
        token_shards,
        "_write_shard",
        lambda *args: write_shard(*args[:-1], map(check_size, args[-1])),
    )
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    documents_df = spark.range(120).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    with settings(spark, {config_key: "64m"}):
        write_token_shards(
            documents_df, str(tmp_path), tokenizer_file("byte_bpe_50k.json"), END
        )
        assert spark.conf.get(config_key) == "64m"
    assert read_token_shards(spark, str(tmp_path)).count() == 120


def test_export_reads_ids_and_computes_checksums_in_one_python_operator(
    spark, tmp_path, capsys
):
    texts = ["one text", None, "and another"]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = export_tokens(spark, str(tmp_path))
    report_df.explain()
    assert re.findall(r"MapIn\w+|\w+EvalPython", capsys.readouterr().out) == [
        "MapInArrow"
    ]
    expected = [
        zlib.crc32(np.array([*ids, END], "<u4")) for ids in encode_token_ids(texts)
    ]
    assert rows_of(report_df, "doc_id", "ids_crc32") == list(enumerate(expected))
