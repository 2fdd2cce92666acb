"""Exact medians for groups that are too large to fit in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.operators.joins import join_dimension
from rentlake.operators.lineage import materialize


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute each key's ``count`` and exact ``median`` in two passes. ``df`` must be materialized and have no nulls.

    Spark's ``median`` holds all distinct values of a group in one task's memory. Instead, this uses a quantile sketch
    to find lower and upper bounds on the median. Clamping ``value_col`` to them preserves the median, while all but
    about ``6 / accuracy`` of the values become one of the two bounds and are aggregated before the shuffle.
    """
    values = df.select(*key, F.col(value_col).alias("value"))
    # The sketch's rank error is at most 1 / accuracy, so this margin guarantees that the bounds contain the median.
    margin = min(0.5, 3 / accuracy)
    bounds = F.percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = materialize(
        values.groupBy(*key).agg(bounds.alias("bracket"), F.count("*").alias("count"))
    )

    clamped = F.least(F.greatest("value", F.col("bracket")[0]), F.col("bracket")[1])
    value_counts = (
        join_dimension(values, bounds_df, key, "inner", spread_by=["value"])
        .groupBy(F.struct(*key, "count").alias("group"), clamped.alias("value"))
        .agg(F.count("*").alias("tally"))
    )
    ranked = value_counts.withColumn(
        "rank", F.sum("tally").over(Window.partitionBy("group").orderBy("value"))
    )
    lower = F.min(F.when(2 * F.col("rank") >= F.col("group.count"), F.col("value")))
    upper = F.min(F.when(2 * F.col("rank") > F.col("group.count"), F.col("value")))
    return (
        ranked.groupBy("group")
        .agg((lower / 2 + upper / 2).alias("median"))
        .select("group.*", "median")
    )
