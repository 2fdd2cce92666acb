"""Find strings at edit distance 1 without pairwise comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns are built in chunks of this many positions, so the rest of a long string is hashed only once per chunk.
_CHUNK_LENGTH = 64


def one_edit_patterns(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return (``node``, ``value``) rows where distinct strings share a value if and only if they are one edit apart.

    Each value is the 128-bit hash of a pattern with one wildcard, such as 'ra?al'. The pattern matches strings with
    any character at that position ('raval', 'rabal') and the string that omits it ('raal').
    """
    size = F.col("size")
    start = F.col("start")
    filled = F.col("filled")
    chunks = (
        df.select(
            F.col(node_col).alias("node"),
            F.col(text_col).alias("text"),
            F.explode(F.lit([0, 1])).alias("filled"),
        )
        .withColumn("size", F.length("text") + 1 - filled)
        .filter(size > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(_CHUNK_LENGTH)))
        )
        .withColumn("width", F.least(size - start, F.lit(_CHUNK_LENGTH)))
    )
    inner_length = F.col("width") - 1 + filled
    positions = chunks.select(
        "node",
        "filled",
        "width",
        _digest(
            F.left("text", start), F.substr("text", start + inner_length + 1)
        ).alias("outside"),
        F.substr("text", start + 1, inner_length).alias("inside"),
    ).withColumn("open", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    prefix = F.left("inside", "open")
    suffix = F.substr("inside", F.col("open") + filled + 1)
    return positions.select(
        "node", F.unhex(_digest(F.concat("outside", prefix), suffix)).alias("value")
    )


def _digest(prefix: Column, suffix: Column) -> Column:
    return F.md5(F.concat_ws(":", F.length(prefix), prefix, suffix))
