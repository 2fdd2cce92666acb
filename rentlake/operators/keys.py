"""Key-based row selection: top-N, deduplication and filtering for new or updated records."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.joins import (
    hot_keys_from_counts,
    bloom_prefilter,
    salted_join,
    reset_partitioning,
)
from rentlake.operators.lineage import materialize

# Spark estimates broadcast size from the compressed files, but the in-memory hash table is many times larger.
MAX_BROADCAST_KEYS = 100_000


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark runs a filter on ``row_number`` as a group limit on both sides of the shuffle (for limits up to 1,000), so
    each task shuffles at most ``limit`` rows per key regardless of skew, and unused columns are still pruned.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values."""
    return top_n_per_key(df, key, [F.asc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def latest_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return top_n_per_key(df, key, [F.desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def max_rows_per_key(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    row_key: Sequence[str],
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with the maximum ``column`` value for their key, dropping rows with a null key or value.

    Ties are unbounded, so this uses an aggregate and a join salted by ``row_key`` instead of a window. If there are
    too many keys to broadcast, rows that cannot match the maximum are filtered out before the shuffle.
    If Spark cannot prune ``df`` to ``key`` and ``column`` on its own, pass that projection as ``narrow``.
    """
    narrow = df if narrow is None else narrow
    key_stats = materialize(
        narrow.groupBy(*key).agg(
            F.max(column).alias("_highest"), F.count("*").alias("count")
        )
    )
    max_values = key_stats.drop("count").dropna(subset="_highest")
    hot_hashes = hot_keys_from_counts(key_stats, key)
    key_count = key_stats.count()
    # Duplicates compress so well that one task may read them all, and a broadcast join would not redistribute them.
    if hot_hashes or key_count > MAX_BROADCAST_KEYS:
        df = bloom_prefilter(
            df,
            max_values.withColumnRenamed("_highest", column),
            [*key, column],
            key_count,
        )
        max_values = max_values.hint("merge")
    joined = salted_join(df, max_values, key, "inner", row_key, hot_hashes)
    # With plain equality, Spark would push a null check below the join and compute a derived column twice.
    return joined.filter(F.col(column).eqNullSafe(F.col("_highest"))).select(
        *df.columns
    )


def count_duplicates(
    df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count in ``copies``.

    Null equals null and NaN equals NaN, including in nested fields. Counts are partially aggregated before the shuffle.
    """
    return df.groupBy(*columns).agg(*aggregates, F.count("*").alias("copies"))


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, key: str, row_key: Sequence[str]
) -> DataFrame:
    """Return rows with a non-null ``key`` that is not in ``existing_df``. Either side may contain duplicate keys."""
    existing_keys = reset_partitioning(existing_df.select(key).dropna().distinct())
    return salted_join(
        df.dropna(subset=key), existing_keys, [key], "left_anti", row_key
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other``. ``df`` is not shuffled if Spark can broadcast the distinct keys."""
    return df.join(other.select(*key).distinct(), list(key), "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other``, using null-safe equality. ``other`` should have few rows per key."""
    other_keys = other.select(*(F.col(name).alias(f"_taken_{name}") for name in key))
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_taken_{name}")) for name in key)
    )
    return df.join(other_keys, join_condition, "left_anti")


def filter_newer_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows that have a new key or higher ``order_by`` values than the existing row for their key.

    Both sides must have one row per key. The existing row is included as ``displaced``, which is null for a new key.
    """
    joined = df.join(
        existing_df.select(*key, F.struct(*existing_df.columns).alias("displaced")),
        list(key),
        "left",
    )
    existing_sort_key = F.struct(
        *(F.col("displaced")[name].alias(name) for name in order_by)
    )
    return joined.filter(
        F.col("displaced").isNull() | (F.struct(*order_by) > existing_sort_key)
    )
