"""Store a tokenized corpus as shards that give a trainer random access to individual documents.

    <folder>/shards/*.zst    seekable Zstandard files: one frame of little-endian ids per document, then the doc_ids
    <folder>/manifest        a Parquet table with one row per shard, written last

Each task attempt writes to a unique file name, and the manifest lists only the files from attempts that Spark
committed. A lost executor therefore leaves at most an orphan file that is never read.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rentlake.llm.arrays import (
    SLICE_SIZE,
    to_list_array,
    lengths_to_offsets,
    run_slices,
    slices_by_size,
)
from rentlake.llm.bpe import make_text_encoder
from rentlake.llm.columns import valid_utf8_text
from rentlake.llm.seekable import SeekableReader, SeekableWriter
from rentlake.sources.files import Folder

SHARD_BYTES = 64 * 2**20
_MIN_SHARD_BYTES = 2**20

_SHARD = "file string, n_documents long, n_tokens long, id_bytes long, min_doc_id long, max_doc_id long"
_PLACE = "doc_id long, start long, n_tokens long"
# Record layout of a shard's document index, which has one entry per frame and is read with SeekableReader.note().
_CONTENTS = np.dtype([("doc_id", "<i8"), ("has_no_id", "?"), ("n_tokens", "<u4")])

type _Compute = Callable[[pa.Array], Sequence[pa.Array]]


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text, or less if that improves parallelism. Token ids take two bytes if
    the vocabulary fits, otherwise four. Executors access the folder through PyArrow, so any URI it supports works.

    Null text is treated as empty. Rows with a null ``doc_id`` sort last, ties are broken by a hash of the text, and
    duplicate rows are kept. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if Folder(spark, folder).exists("manifest"):
        raise FileExistsError(f"{folder} holds a tokenized corpus already.")
    definition = Path(tokenizer_file).read_text("utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 4
    )

    (total_bytes,) = documents.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + _CONTENTS.itemsize))
    ).first()
    num_shards = max(
        1,
        ceil(total_bytes / shard_bytes),
        min(spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    texts = documents.select(
        F.col("doc_id").cast("long"),
        valid_utf8_text().alias("text"),
        F.xxhash64("text").alias("tie"),
    )
    sorted_texts = texts.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = sorted_texts.mapInArrow(
        partial(_write_shard, folder, definition, end_id, id_bytes), _SHARD
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    staging_dir = f"draft-{uuid.uuid4().hex}"
    with _arrow_batch_size(spark, 2 * SLICE_SIZE):
        manifest.withColumn("start", start_offset).write.parquet(
            f"{folder}/{staging_dir}"
        )
    Folder(spark, folder).publish(staging_dir, "manifest")


def read_token_shards(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    compute: _Compute = lambda ids: [ids],
    schema: str = "ids array<int>",
) -> DataFrame:
    """Read each document's ``doc_id``, ``ids``, ``n_tokens`` and ``start``, its token offset within the corpus.

    If ``doc_ids`` is given, shards are pruned by their id range and only the matching frames are decompressed. A frame
    with a checksum mismatch fails the read.

    If ``compute`` is given, it maps each batch of token id lists to the columns in ``schema``, which replace ``ids``.
    It runs in the reader process, whereas a UDF on the result would need a second Python worker per task.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "file")
    output_schema = StructType.fromDDL(f"{_PLACE}, {schema}")
    return partitioned.mapInArrow(
        partial(_read_shards, folder, wanted, compute, output_schema.names),
        output_schema,
    )


@contextmanager
def _arrow_batch_size(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``size`` bytes. The JVM and Python each hold several copies of a batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, size)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def _resolve_shard_folder(folder: str) -> tuple[FileSystem, str]:
    if ":/" in folder and not folder.startswith("file:"):
        return FileSystem.from_uri(f"{folder}/shards")
    return LocalFileSystem(), os.path.normpath(f"{folder.removeprefix('file:')}/shards")


def _write_shard(
    folder: str,
    definition: str,
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = make_text_encoder(definition)
    index_chunks = []
    file_system, path = _resolve_shard_folder(folder)
    file_system.create_dir(path)
    file_name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.zst"
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=SLICE_SIZE
    ) as sink:
        writer = SeekableWriter(sink)
        for rows in (
            batch[chunk]
            for batch in chain([first_batch], batches)
            for chunk in slices_by_size(batch["text"])
        ):
            token_lists = encode(rows["text"])
            offsets = token_lists.offsets.to_numpy()
            token_ids = np.insert(
                token_lists.values.to_numpy(), offsets[1:], end_id
            ).astype(f"<u{id_bytes}")
            for start, end in pairwise((offsets + np.arange(len(offsets))).tolist()):
                writer.add(token_ids[start:end].tobytes())
            fields = (
                rows["doc_id"].fill_null(0),
                rows["doc_id"].is_null(),
                np.diff(offsets) + 1,
            )
            index_chunks.append(np.rec.fromarrays(fields, _CONTENTS))
        doc_index = np.concatenate(index_chunks)
        writer.finish(doc_index.tobytes())

    min_doc_id, max_doc_id = (
        pc.min_max(pa.array(doc_index["doc_id"], mask=doc_index["has_no_id"]))
        .as_py()
        .values()
    )
    stats = {
        "n_documents": len(doc_index),
        "n_tokens": int(doc_index["n_tokens"].sum()),
        "id_bytes": id_bytes,
    }
    stats |= {"min_doc_id": min_doc_id, "max_doc_id": max_doc_id}
    yield pa.record_batch(
        {"file": [file_name]}
        | {field: pa.array([value], pa.int64()) for field, value in stats.items()}
    )


def _read_shards(
    folder: str,
    wanted: np.ndarray | None,
    compute: _Compute,
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_shard_folder(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        min_doc_id = shard["min_doc_id"]
        max_doc_id = shard["max_doc_id"]
        if wanted is None or (
            min_doc_id is not None
            and ((min_doc_id <= wanted) & (wanted <= max_doc_id)).any()
        ):
            with file_system.open_input_file(f"{path}/{shard['file']}") as source:
                for *doc_metadata, token_ids in _read_documents(
                    SeekableReader(source, shard["file"]), shard, wanted
                ):
                    yield pa.record_batch([*doc_metadata, *compute(token_ids)], names)


def _read_documents(
    reader: SeekableReader, shard: dict, wanted: np.ndarray | None
) -> Iterator[tuple]:
    doc_index = np.frombuffer(reader.note(), _CONTENTS)
    token_counts = doc_index["n_tokens"].astype(np.int64)
    start_offsets = shard["start"] + lengths_to_offsets(token_counts)
    frames = np.arange(len(doc_index))
    if wanted is not None:
        frames = frames[np.isin(doc_index["doc_id"], wanted) & ~doc_index["has_no_id"]]
    for chunk in run_slices(np.cumsum(token_counts[frames]) // SLICE_SIZE):
        selected = frames[chunk]
        token_ids = np.frombuffer(
            b"".join(map(reader.frame, selected.tolist())), f"<u{shard['id_bytes']}"
        ).astype(np.int32)
        doc_ids = pa.array(
            doc_index["doc_id"][selected], mask=doc_index["has_no_id"][selected]
        )
        yield doc_ids, start_offsets[selected], token_counts[selected], to_list_array(
            token_ids, lengths_to_offsets(token_counts[selected])
        )
