"""Skew-tolerant joins for when the large side may have hot keys.

Spark broadcasts the other side if it is small enough. Otherwise all rows for a key are shuffled to one task, which is
mitigated in two ways. Adaptive query execution (AQE) splits oversized partitions, and the few keys that account for a
large fraction of the rows are salted up front, so that they do not depend on the AQE thresholds.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both 1 / MAX_HOT_KEYS of the total and MIN_HOT_ROWS.
MAX_HOT_KEYS = 100
MIN_HOT_ROWS = 5000
NUM_SALTS = 1024
SKETCHES_PER_MERGE = 1000

MAX_BROADCAST_BYTES = 16 * 2**20

# Each Bloom filter block is a row of 64-bit words. A key sets one bit in every word of its block.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_BLOCK_BYTES = 16 + 8 * _WORDS_PER_BLOCK


def reset_partitioning(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame that was just aggregated by the join key, so the join does not reuse its partitioning.

    AQE only splits a skewed join if each side has its own shuffle, which the aggregated side would otherwise skip.
    """
    return aggregated_df.hint("rebalance")


def hot_keys(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, detected in one pass with fixed-size sketches. Null keys can also be hot.

    Per-task sketches are merged in groups because a very large table produces too many for a single task.
    """
    group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("group")
    hashes = rows.select(F.xxhash64(*key).alias("hash")).select("hash", group)
    sketch = F.expr(f"approx_top_k(hash, {MAX_HOT_KEYS}, {20 * MAX_HOT_KEYS})")
    counts, total = Counter(), 0
    for _, top_keys, row_count in (
        hashes.groupBy("group").agg(sketch, F.count("*")).collect()
    ):
        counts.update(dict(top_keys))
        total += row_count
    return [
        key_hash
        for key_hash, count in counts.items()
        if count > max(total / MAX_HOT_KEYS, MIN_HOT_ROWS)
    ]


def hot_keys_from_counts(
    counts: DataFrame, key: Sequence[str], min_rows: int = MIN_HOT_ROWS
) -> list[int]:
    """Return hot key hashes like :func:`hot_keys`, using a materialized table with a ``count`` per key."""
    candidates = counts.filter(F.col("count") > min_rows).orderBy(F.desc("count"))
    top_keys = candidates.select(F.xxhash64(*key), "count").take(MAX_HOT_KEYS)
    (total,) = counts.agg(F.sum("count")).first() if top_keys else (0,)
    return [key_hash for key_hash, count in top_keys if count > total / MAX_HOT_KEYS]


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[Column | str],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run an inner, left, left semi or left anti join, salting hot keys to spread their ``rows`` across tasks.

    The salt is a hash of the ``spread_by`` columns, which must distinguish rows within a key. Matching rows of ``other``
    are replicated per salt. ``hot`` is an optional precomputed :func:`hot_keys` result; it does not affect the output.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted.")
    _require_same_types(rows, other, on)
    hot = hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(other, list(on), how)
    is_hot = F.xxhash64(*on).isin(hot)
    default_salt = _salt(on)
    salted = rows.withColumn(
        "_salt", F.when(is_hot, _salt(spread_by)).otherwise(default_salt)
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))).otherwise(
        F.array(default_salt)
    )
    replicated = other.withColumn("_salt", F.explode(salts))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Broadcast-join a dimension table if its measured size allows, otherwise fall back to :func:`salted_join`."""
    (size_bytes,) = dimension.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(dimension), list(on), how)
    return salted_join(rows, dimension, on, how, spread_by)


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, on: Sequence[str], key_count: int
) -> DataFrame:
    """Filter ``rows`` without shuffling them, using a Bloom filter of the roughly ``key_count`` keys in ``other``.

    The filter is broadcast and capped at MAX_BROADCAST_BYTES. The false positive rate is below 1% for up to five
    million keys and rises beyond that. There are no false negatives.
    """
    _require_same_types(rows, other, on)
    num_blocks = max(
        1, min(key_count // _KEYS_PER_BLOCK, MAX_BROADCAST_BYTES // _BLOCK_BYTES)
    )
    key_hash = F.xxhash64(*on).alias("_hash")
    block = F.shiftright(F.shiftrightunsigned("_hash", 32) * num_blocks, 32)
    masks = {
        f"_word_{n}": F.expr(f"shiftleft(1L, int((_hash >> {6 * n}) & 63))")
        for n in range(_WORDS_PER_BLOCK)
    }
    words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
    bloom = other.select(key_hash).groupBy(block.alias("_block")).agg(*words)
    bit_checks = [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    # A semi join would be pushed below the key projection, recomputing a derived key for every word.
    filtered = rows.select("*", key_hash).join(
        F.broadcast(bloom), [block == F.col("_block"), *bit_checks]
    )
    return filtered.drop("_hash", *bloom.columns)


def _require_same_types(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> None:
    if rows.select(*on).dtypes != other.select(*on).dtypes:
        raise ValueError(
            f"Both sides must have the same types in {list(on)}, or equal keys would hash differently."
        )


def _salt(columns: Sequence[Column | str]) -> Column:
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))
