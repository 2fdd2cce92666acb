"""Deterministic sampling and splitting based on a hash of the row key and a seed.

Unlike ``rand`` and ``randomSplit``, the results do not depend on input order or partitioning, so they are also stable
across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.keys import top_n_per_key

DEFAULT_SEED = 42

_RESOLUTION = 2**32


def uniform(key: str, seed: int, namespace: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Values in different namespaces are independent."""
    return (
        F.pmod(F.xxhash64(F.lit(f"{namespace}:{seed}"), key), F.lit(_RESOLUTION))
        / _RESOLUTION
    )


def train_test_split(key: str, train_fraction: float, seed: int) -> Column:
    """Assign each key to 'train' with probability ``train_fraction``, otherwise to 'test'."""
    return F.when(uniform(key, seed, "split") < train_fraction, "train").otherwise(
        "test"
    )


def fold_number(key: str, num_folds: int, seed: int) -> Column:
    """Assign each key a 0-based fold index, uniformly distributed over ``num_folds`` folds."""
    return (uniform(key, seed, "fold") * num_folds).cast("int")


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per stratum without replacement, numbered by ``slot``.

    ``weight`` is the number of input rows that each sampled row represents.
    """
    sampled = top_n_per_key(
        df, [stratum], [uniform(key, seed, "sample"), F.col(key)], size, "slot"
    )
    weights = df.groupBy(stratum).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return sampled.join(weights, stratum)
