"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output and the corpus table directory. All stages except the last
preserve their input columns, including any extra ones. All columns are nullable, and empty input produces empty
output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.columns import WORD_PATTERN
from rentlake.llm.jaccard import drop_near_duplicates
from rentlake.llm.jobs import (
    MAX_REPEATS,
    MIX_BUDGET,
    cyclic_weights,
    is_held_out,
    load_default_piece_model,
    read_table,
)
from rentlake.llm.language import filter_by_language_score, train_language_model
from rentlake.llm.line_dedup import drop_repeated_lines
from rentlake.llm.mixing import mix_sources
from rentlake.llm.pieces import encode_pieces
from rentlake.llm.staging import materialize_once
from rentlake.session import build_session, new_shared_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their letters in a single known language.

    The model is trained on the ``documents`` table in ``sf_dir``, which must contain language labels. Documents with
    null text or no letters are dropped.
    """
    model = train_language_model(
        read_table(spark, sf_dir, "documents").filter(~is_held_out())
    )
    return filter_by_language_score(docs, model, min_score=0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents that lose all their words.

    ``n_chars`` is recomputed. Texts that were already null or empty are kept, and duplicate rows get the same result.
    """
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    filtered_df = deduped_df.filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(
        *(
            updates.get(name, F.col("original")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates or duplicate rows. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    Upsampled copies keep their ``doc_id``. Null is treated as a separate source, and sources with no words are dropped.
    """
    return mix_sources(docs, cyclic_weights(docs), MIX_BUDGET, MAX_REPEATS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the original text.

    Null or empty text produces no ids.
    """
    encoded_df = encode_pieces(docs, load_default_piece_model())
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage's output as Parquet.

    Checkpoints are stored in ``folder``. Rerunning with the same folder resumes after the last completed stage, so use
    a new one if the documents have changed. If no folder is given, checkpoints last until the application exits.
    """
    return spark.read.parquet(
        run_stages(spark, sf_dir, folder or new_shared_path(spark, "pipeline"))
    )


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> str:
    """Run any stages not yet checkpointed in ``folder`` and return the final output path."""
    path = f"{sf_dir.rstrip('/')}/documents.parquet"
    for name, stage in STAGES:
        compute = partial(stage, spark, spark.read.parquet(path), sf_dir)
        path = materialize_once(spark, f"{folder.rstrip('/')}/{name}", path, compute)
    return path


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids, and print where these lie."
    )
    parser.add_argument("source", help="the folder of the corpus tables")
    parser.add_argument(
        "folder",
        help="where the stages' results are kept; name it again to resume a stopped run",
    )
    options = parser.parse_args(argv)
    print(run_stages(build_session(), options.source, options.folder))


if __name__ == "__main__":
    main()
