"""DataFrame materialization and caching that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rentlake.session import new_shared_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read it back.

    This truncates the lineage, allows downstream column pruning, and gives Spark an accurate size for join planning.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "intermediate")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
