"""Helpers for adding an operator's output columns to a DataFrame with an arbitrary schema.

An input column with the same name as an output column is replaced. All other columns pass through unchanged.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.functions.fingerprints import fingerprint
from rentlake.llm.arrays import SLICE_SIZE, slices_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8("text")


def row_key(df: DataFrame, *column_names: str) -> Column:
    """Return a null-safe 128-bit fingerprint of the given columns."""
    return fingerprint(df.select(*column_names).schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``compute`` to ``input_col`` one slice at a time."""
    output_schema = StructType.fromDDL(schema)
    output_names = output_schema.names

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices_by_size(batch, slice_size):
                yield pa.StructArray.from_arrays(
                    compute(batch[batch_slice]), output_names
                )

    passthrough = [
        "`{}`".format(name.replace("`", "``"))
        for name in df.columns
        if name.lower() not in output_names
    ]
    # Filters are not pushed down through a generator, so filtering on an output column cannot evaluate the UDF twice.
    return df.select(*passthrough, F.inline(F.array(compute_udf(input_col))))


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select the join ``key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def salt_columns(id_col: str) -> list[Column]:
    """Return the columns used to salt hot keys in the output of :func:`pack_rows`.

    The row id may be null or duplicated, so the partition id is included too. A retried task reads the same input
    split, so each row's salt is stable across attempts.
    """
    return [F.col("row")[id_col], F.spark_partition_id()]


def unpack_rows(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` in their original order and add the ``outputs``."""
    original = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    retained = {
        name: column
        for name, column in original.items()
        if name in outputs or name.lower() not in outputs
    }
    return df.select(
        *(column.alias(name) for name, column in {**retained, **outputs}.items())
    )
