"""Helpers for unioning DataFrames and adding small sets of literal rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by column position, keeping the column names of the first."""
    if len(first.columns) != len(second.columns):
        raise ValueError(
            f"Cannot stack {len(second.columns)} columns under {len(first.columns)}."
        )
    return first.union(second)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def with_placeholder_rows(df: DataFrame, **columns: Sequence[str | int]) -> DataFrame:
    """Append one placeholder row per position in the given value lists, with null in all other columns.

    This ensures that grouping by the given columns returns every expected group, including empty ones.
    """
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            F.arrays_zip(
                *(F.lit(list(values)).alias(name) for name, values in columns.items())
            )
        )
    )
    return union_by_name([df, placeholders])
