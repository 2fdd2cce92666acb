"""Tiled pairwise comparison within groups, keeping task size bounded regardless of group size.

Members are rows of (``group``, ``key``, ``is_home``, ``load``). Each home member is compared with every guest
(non-home) member of its group and, for some operators, with every other home member. Guest pairs need no comparison.
``load`` is the fraction of a task's memory that a member uses. Oversized groups are hash-partitioned into chunks with a
load of about 1, and each pair of chunks to compare forms a tile. Every required pair of members is covered by exactly
one tile that compares their chunks.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.staging import StagedTable


def assign_chunks(members: DataFrame) -> DataFrame:
    """Add each member's ``chunk`` id and its group's ``home_chunks`` and ``guest_chunks`` counts.

    Groups with nothing to compare are dropped. Home chunks are numbered before guest chunks, and a group that fits in
    one task is assigned entirely to chunk 0.
    """
    is_home = F.col("is_home")
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(F.when(is_home, F.col("load")).otherwise(0))).alias("home_chunks"),
        F.ceil(F.sum(F.when(~is_home, F.col("load")).otherwise(0))).alias(
            "guest_chunks"
        ),
    )
    eligible_groups = StagedTable(
        group_sizes.filter("members > 1 AND home_chunks > 0").drop("members")
    )
    member_hash = F.xxhash64("group", "key")
    chunk = (
        F.when(_fits_one_task(), 0)
        .when(is_home, F.pmod(member_hash, "home_chunks"))
        .otherwise(F.col("home_chunks") + F.pmod(member_hash, "guest_chunks"))
    )
    return eligible_groups.join_to(members, ["group"], "inner", ["key"]).withColumn(
        "chunk", chunk
    )


def compare_tiles(
    chunks: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    homes_meet: bool = True,
) -> DataFrame:
    """Apply ``compare`` to the rows of each tile. ``low`` and ``high`` hold its two chunk ids, which may be equal."""
    home_chunks = F.col("home_chunks")
    last_chunk = F.col("home_chunks") + F.col("guest_chunks") - 1
    first_chunk = F.lit(0) if homes_meet else home_chunks
    partner_chunks = (
        F.when(_fits_one_task(), F.array("chunk"))
        .when(~F.col("is_home"), F.sequence(F.lit(0), home_chunks - 1))
        .when(first_chunk <= last_chunk, F.sequence(first_chunk, last_chunk))
    )
    tile_keys = {
        "low": F.least("chunk", "partner"),
        "high": F.greatest("chunk", "partner"),
    }
    replicated = chunks.withColumn("partner", F.explode(partner_chunks)).withColumns(
        tile_keys
    )
    tiles = replicated.drop("partner", "load", "home_chunks", "guest_chunks").groupBy(
        "group", "low", "high"
    )
    return tiles.applyInArrow(lambda tile: compare(tile), schema)


def _fits_one_task() -> Column:
    return F.greatest("home_chunks", "guest_chunks") <= 1
