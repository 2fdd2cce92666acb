"""Helpers for reading the listing stream and applying each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rentlake.schemas import LISTING_ROWS
from rentlake.session import scratch_scope
from rentlake.sources.feed import normalize_field_names, add_camel_case_fields
from rentlake.sources.tables import Table


def read_listing_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream listings from Parquet files anywhere under ``input_dir``, with snake_case or camelCase field names."""
    reader = spark.readStream.schema(add_camel_case_fields(LISTING_ROWS)).option(
        "recursiveFileLookup", True
    )
    rate_limited_reader = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
    return normalize_field_names(rate_limited_reader.parquet(input_dir))


def for_each_batch(
    stream: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that checkpoints inside the directory of ``table``, keeping the two in sync.

    A batch's intermediate tables are cleaned up when it ends.
    """

    def process_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            process_batch(batch, batch_id)

    return stream.writeStream.foreachBatch(process_and_clean_up).option(
        "checkpointLocation", f"{table.path}/_stream"
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return True if this batch has not yet been committed to ``table``."""
    return table.progress().get("batch", -1) < batch_id


def batch_progress(batch_id: int) -> dict:
    """Return the progress metadata that a write stores to mark its batch as committed."""
    return {"batch": batch_id}


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
