"""Jobs that run each operator with its production settings on a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
variable.
"""

import os
import zlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.embedding_dedup import embedding_groups
from rentlake.llm.jaccard import near_duplicate_groups
from rentlake.llm.language import identify_languages, train_language_model
from rentlake.llm.line_dedup import drop_repeated_lines
from rentlake.llm.mixing import plan_mix
from rentlake.llm.neighbors import nearest_neighbors
from rentlake.llm.piece_model import PieceModel, load_piece_model
from rentlake.llm.pieces import encode_pieces
from rentlake.llm.pii import pseudonymize_pii
from rentlake.llm.quality import score_quality, train_quality_model
from rentlake.llm.token_shards import read_token_shards, write_token_shards
from rentlake.session import new_shared_path

# The training mix targets 1.5x the corpus word count, with at most two epochs over any source.
MIX_BUDGET, MAX_REPEATS = 1.5, 2.0


def score_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train a quality model on the labels outside the holdout set and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def mix_documents(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, cyclic_weights(documents), MIX_BUDGET, MAX_REPEATS, seed)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def group_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings into connected components and flag the one to keep in each."""
    groups = embedding_groups(read_table(spark, data_dir, "embeddings"), threshold)
    return groups.select("vec_id", "n_links", "component_id", "kept")


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Replace the PII in each document's text with surrogate values."""
    pseudonymized = pseudonymize_pii(read_table(spark, data_dir, "documents"), secret)
    return pseudonymized.select("doc_id", "text", "n_replaced", "kinds")


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbors of each one whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        load_default_piece_model(tokenizer_dir),
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def group_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Jaccard similarity of five-word shingles."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=threshold
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as token shards, then read the shards back to return each document's location and checksum.

    If ``folder`` is not set, the shards go to a temporary path that lasts for the lifetime of the application.
    """
    folder = folder or new_shared_path(spark, "tokens")
    tokenizer = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    write_token_shards(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id
    )
    return read_token_shards(spark, folder, compute=_checksums, schema="ids_crc32 long")


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, training on the documents outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line sequences that occur earlier in the corpus from each document's text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_removed"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from training. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def cyclic_weights(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, in code point order with nulls last."""
    weight_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(weights)), weight_idx))
    )


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return load_piece_model(_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"))


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _checksums(lists: pa.Array) -> list[pa.Array]:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian unsigned 32-bit integers."""
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = lists.offsets.to_numpy()
    return [
        pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(offsets - offsets[0])
            ],
            pa.int64(),
        )
    ]


JOBS = (
    label_languages,
    score_documents,
    pseudonymize_documents,
    deduplicate_lines,
    group_documents,
    group_embeddings,
    search_embeddings,
    mix_documents,
    encode_documents,
    export_tokens,
)
