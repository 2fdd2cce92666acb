"""Document quality scoring with a byte-level convolutional network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from rentlake.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, fit_network
from rentlake.llm.columns import with_computed_columns

TRAINING_CHUNKS_PER_TEXT = 16


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier on the ``text`` of ``documents``, using ``labels`` (``doc_id``, ``quality``).

    The network is fitted on at most ``max_examples`` documents, sampled by a hash of their id. Long documents are
    reduced to TRAINING_CHUNKS_PER_TEXT evenly spaced chunks, so each example takes at most 8 KB.

    Null ids and labels are ignored, conflicting labels are averaged, and duplicate examples are dropped.
    With no training examples, the network scores every text 0.5.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = F.broadcast(
        matched_labels.orderBy(sample_hash, "doc_id").limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    )
    chunked = with_computed_columns(
        examples, F.col("text"), _sample_training_chunks, "chunks binary"
    ).drop("text")
    sample = (
        chunked.orderBy(sample_hash, "doc_id", "chunks").limit(max_examples).toArrow()
    )

    data, offsets = flatten_bytes(sample["chunks"].combine_chunks())
    chunks = data.view(np.uint16).reshape(-1, CHUNK_BYTES)
    return fit_network(
        chunks,
        np.diff(offsets) // (2 * CHUNK_BYTES),
        sample["label"].to_numpy(),
        steps,
        seed,
    )


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the probability of label 1, predicted from the full ``text``.

    Rows are scored independently and without a shuffle, so ids may be null or duplicated. Null text is scored as an
    empty string, and empty input produces empty output.
    """
    return with_computed_columns(
        documents,
        F.col("text"),
        lambda texts: [pa.array(model.probabilities(texts))],
        "score double",
    )


def _sample_training_chunks(texts: pa.Array) -> list[pa.Array]:
    chunks, counts = chunk_texts(texts)
    sample_sizes = np.minimum(counts, TRAINING_CHUNKS_PER_TEXT)
    text_indices = parent_indices(sample_sizes)
    chunk_indices = (
        concat_ranges(0, sample_sizes)
        * (counts - 1)[text_indices]
        // np.maximum(1, sample_sizes - 1)[text_indices]
    )
    return [
        to_binary_array(
            chunks[lengths_to_offsets(counts)[text_indices] + chunk_indices].ravel(),
            lengths_to_offsets(sample_sizes) * CHUNK_BYTES,
        )
    ]
