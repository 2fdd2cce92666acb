"""Intermediate tables in shared storage, with size-based join selection and global row numbering."""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from rentlake.operators.joins import salted_join
from rentlake.operators.lineage import materialize
from rentlake.session import scratch_scope
from rentlake.sources.tables import ManifestLog

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a join's hash table, excluding the column values.
_ENTRY_BYTES = 32
# monotonically_increasing_id() stores the partition id in the high bits and the row number in this many low bits.
_ROW_BITS = 33


class StagedTable:
    """A DataFrame materialized once to a table that survives executor loss."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize(rows)

    @property
    def count(self) -> int:
        return self._measures.n_rows

    @property
    def is_small(self) -> bool:
        return self._measures.n_bytes <= MAX_BROADCAST_BYTES

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: Sequence[Column | str],
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Join ``rows`` to this table's ``columns``. Broadcast the table if it is small, else use a salted join."""
        table = self.rows.selectExpr(*columns)
        if self.is_small:
            return rows.join(F.broadcast(table), list(on), how)
        return salted_join(rows, table, on, how, spread_by)

    @cached_property
    def _measures(self) -> Row:
        row_bytes = _ENTRY_BYTES + sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in self.rows.schema
        )
        return self.rows.agg(
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum(row_bytes)).alias("n_bytes"),
        ).first()


def materialize_once(
    spark: SparkSession, folder: str, source: str, compute: Callable[[], DataFrame]
) -> str:
    """Write the result of ``compute`` for the table at ``source`` as Parquet under ``folder``, and return its path.

    A result completed by an earlier run is reused; if it came from a different source, ``ValueError`` is raised. Each
    attempt writes to its own subfolder, and its intermediate tables are deleted as soon as it ends.
    """
    manifests = ManifestLog(spark, folder)
    if not manifests.current():
        attempt_dir = f"rows-{uuid.uuid4().hex}"
        with scratch_scope(spark):
            compute().write.parquet(f"{folder}/{attempt_dir}")
        manifests.publish({}, rows=attempt_dir, source=source)
    manifest = manifests.current()
    if manifest["source"] != source:
        raise ValueError(
            f"{folder} holds the result for {manifest['source']}, not for {source}."
        )
    return f"{folder}/{manifest['rows']}"


def with_increasing_ids(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Add an id column ``name`` that increases in ``order``, with gaps. Materializing keeps the ids stable."""
    return materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )


def with_global_index(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, a contiguous zero-based row index in the given ``order``.

    This is a two-level prefix sum: over the rows in each range partition of a distributed sort, then over the partition
    counts. Partitions stay balanced no matter how many rows share the leading sort columns.
    """
    partitioned = with_increasing_ids(rows, "place", *order).withColumn(
        "range", F.shiftright("place", _ROW_BITS)
    )
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = StagedTable(
        partitioned.groupBy("range").count().select("range", offset.alias("before"))
    )
    index = F.col("before") + F.col("place") % 2**_ROW_BITS
    return (
        offsets.join_to(partitioned, ["range"], "inner", ["place"])
        .withColumn("place", index)
        .drop("range", "before")
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return 16 + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(kind, StructType):
        return 16 + sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        overhead = F.lit(24).cast("long")
        total = F.aggregate(
            value,
            overhead,
            lambda acc, item: acc + _estimate_size_bytes(item, kind.elementType),
        )
        return F.coalesce(total, overhead)
    return F.lit(8).cast("long")
