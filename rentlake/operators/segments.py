"""Exact edit-distance join between two large sets of names, implemented with equi-joins.

If a name is split into k + 1 segments, k edits cannot modify all of them, so every name within distance k contains at
least one segment unchanged at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Segments can
therefore serve as blocking keys: names are only compared within *blocks* that share a segment.

Names often share whole words, so a block such as 'carrer de' would still approach a cross join. However, removing the
shared segment from two similar names leaves remainders that are just as similar, so oversized blocks are split again
on the remainders. Any k + 1 segments are valid; they are chosen so that each covers some of the positions where the
block's names differ, because a segment common to all of them would multiply rows without reducing the block size.
Each name ends up with only a few candidates per block, and a letter parity filter prunes most of those before any
edit distance is computed.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.fingerprints import letter_parity_mask
from rentlake.operators.joins import hot_keys, join_dimension, salted_join
from rentlake.operators.lineage import materialize
from rentlake.operators.stacking import union_by_name
from rentlake.session import run_concurrently

MAX_BLOCK_SIZE = 48

# Number of names sampled from an oversized block to find the positions where they differ.
_SAMPLE_SIZE = 8


def edit_distance_join(
    names: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    max_block_size: int = MAX_BLOCK_SIZE,
    once: bool = False,
) -> DataFrame:
    """Return the distinct (``name``, ``candidate``, ``distance``) matches within ``max_distance``.

    The inputs must have a ``name`` and a ``candidate`` column, respectively. ``max_block_size`` trades comparisons for
    additional splits and does not affect the result. For a self-join, set ``once`` to compare each pair in one
    direction only: ``name`` is the longer string or, for equal lengths, the one that sorts last.
    """
    probes, entries, hot_blocks = assign_blocks(
        names, candidates, max_distance, max_block_size, once
    )
    prefilter = (
        F.expr("bit_count(name_letters ^ candidate_letters)") <= 2 * max_distance
    )
    if once:
        prefilter &= F.expr("surplus > 0 OR name >= candidate")
    distance = F.when(
        prefilter, F.levenshtein("name", "candidate", max_distance)
    ).alias("distance")
    # Force a sort-merge join: Spark's size estimate ignores the row explosion from splitting, so it might broadcast.
    pairs = salted_join(
        probes, entries.hint("merge"), ["block"], "inner", ["name"], hot_blocks
    )
    return (
        pairs.select("name", "candidate", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def assign_blocks(
    names: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    max_block_size: int = MAX_BLOCK_SIZE,
    once: bool = False,
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the names and the candidates, each with one row per ``block`` in which they must be compared.

    The third return value lists the hot blocks, which contain a large share of the names.
    """
    init_tasks = partial(_assign_initial_block, names, "name"), partial(
        _assign_initial_block, candidates, "candidate"
    )
    probes, entries = run_concurrently(names.sparkSession, init_tasks)
    length_diff = F.explode(
        F.sequence(F.lit(0 if once else -max_distance), F.lit(max_distance))
    )
    probes = probes.withColumn("surplus", length_diff).filter("length(rest) >= surplus")
    probes = _segment_probes(
        probes.withColumn(
            "cuts", _even_split_points("length(rest) - surplus", max_distance)
        ),
        max_distance,
    )
    entries = _segment_entries(
        entries.withColumn("cuts", _even_split_points("length(rest)", max_distance)),
        max_distance,
    )

    finalized_entries = []
    while True:
        split_points = _refine_split_points(entries, max_distance, max_block_size)
        tasks = (
            partial(materialize, entries),
            partial(materialize, split_points),
            partial(hot_keys, probes, ["block"]),
        )
        entries, split_points, hot_blocks = run_concurrently(names.sparkSession, tasks)
        if split_points.coalesce(1).isEmpty():
            return (
                probes,
                union_by_name([*finalized_entries, entries]).select(
                    "block", "candidate", "candidate_letters"
                ),
                hot_blocks,
            )
        probes = _segment_probes(
            salted_join(probes, split_points, ["block"], "left", ["name"], hot_blocks),
            max_distance,
        )
        entries = join_dimension(
            entries, split_points, ["block"], "left", ["candidate"]
        )
        finalized_entries.append(entries.filter("cuts IS NULL"))
        entries = _segment_entries(entries.dropna(subset="cuts"), max_distance)


def split_into_segments(name: str, max_distance: int) -> list[str]:
    """Split ``name`` into segments such that any string within ``max_distance`` contains at least one of them."""
    bounds = [len(name) * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [name[start:end] for start, end in pairwise(bounds)]


def _assign_initial_block(texts: DataFrame, column: str) -> DataFrame:
    distinct_df = texts.select(column).dropna().distinct()
    fingerprinted_df = materialize(
        distinct_df.withColumn(f"{column}_letters", letter_parity_mask(column))
    )
    return fingerprinted_df.selectExpr("*", "0L AS block", f"{column} AS rest")


def _even_split_points(length_sql: str, max_distance: int) -> Column:
    return F.array(
        *(
            F.expr(f"int(({length_sql}) * {i} DIV {max_distance + 1})")
            for i in range(max_distance + 2)
        )
    )


def _refine_split_points(
    entries: DataFrame, max_distance: int, max_block_size: int
) -> DataFrame:
    """Compute split points (``cuts``) that spread each oversized block's varying positions over k + 1 segments.

    Positions where only a single outlier differs are used only if there are too few others. A block whose names differ
    in at most k positions is not split, since it consists mostly of true matches.
    """
    sample_exprs = (
        F.min_by("rest", F.xxhash64(F.lit(seed), "block", "rest"))
        for seed in range(_SAMPLE_SIZE)
    )
    blocks = entries.groupBy("block").agg(
        F.count("*").alias("size"), F.array(*sample_exprs).alias("sample")
    )
    oversized_blocks = blocks.filter(F.col("size") > max_block_size).selectExpr(
        "*", "length(sample[0]) AS length"
    )

    letters_sql = "transform(sample, rest -> substr(rest, place + 1, 1))"
    change_count_sql = f"size(filter(letters, (letter, at) -> letter != letters[(at + 1) % {_SAMPLE_SIZE}]))"
    changes_by_position_sql = f"transform(transform(sequence(0, length), place -> {letters_sql}), letters -> {change_count_sql})"
    preferred_sql, fallback_sql = (
        f"filter(sequence(0, length), place -> changes[place] > {threshold})"
        for threshold in (2, 0)
    )
    changes_df = oversized_blocks.withColumn(
        "changes", F.expr(f"explode(array({changes_by_position_sql}))")
    )
    positions_df = changes_df.withColumn(
        "places",
        F.expr(
            f"IF(size({preferred_sql}) > {max_distance}, {preferred_sql}, {fallback_sql})"
        ),
    )
    inner_points = (
        F.expr(f"places[size(places) * {i} DIV {max_distance + 1}]")
        for i in range(1, max_distance + 1)
    )
    split_points = F.array(F.lit(0), *inner_points, "length").alias("cuts")
    return positions_df.filter(F.size("places") > max_distance).select(
        "block", split_points
    )


def _segment_entries(entries: DataFrame, max_distance: int) -> DataFrame:
    """Explode each candidate into one row per segment defined by its ``cuts``."""
    return _assign_segment_block(
        entries.withColumn("segment", _segment_numbers(max_distance)), F.lit(0)
    )


def _segment_probes(probes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each name that has ``cuts`` into one row per position where a candidate's segment could occur.

    The candidate is ``surplus`` characters shorter than the name. At least one unchanged segment has no more edits
    before it than segments before it, and likewise after it, which bounds its shift from both ends.
    """
    segment = F.col("segment")
    length_diff = F.col("surplus")
    segments_after = max_distance - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - segments_after),
        F.least(segment, length_diff + segments_after),
    )
    segments_df = probes.withColumn("segment", _segment_numbers(max_distance))
    shifted_df = segments_df.withColumn(
        "shift", F.explode_outer(F.when(F.isnotnull("cuts"), shifts))
    )
    return _assign_segment_block(shifted_df, F.col("shift"))


def _segment_numbers(max_distance: int) -> Column:
    """Explode rows that have ``cuts`` into segment numbers 0 to k. Other rows yield a single null."""
    return F.explode_outer(
        F.when(F.isnotnull("cuts"), F.sequence(F.lit(0), F.lit(max_distance)))
    )


def _assign_segment_block(df: DataFrame, shift: Column) -> DataFrame:
    """Assign each row that has a ``segment`` to that segment's ``block`` and remove the segment from ``rest``.

    Block keys are hashes; a collision only causes extra comparisons.
    """
    start, end = (F.get("cuts", F.col("segment") + offset) + shift for offset in (0, 1))
    is_unsplit = F.col("segment").isNull()
    block_key = F.xxhash64(
        "block", "cuts", "segment", F.substr("rest", start + 1, end - start)
    )
    updated_columns = {
        "block": F.when(is_unsplit, F.col("block")).otherwise(block_key),
        "rest": F.when(is_unsplit, F.col("rest")).otherwise(
            F.overlay("rest", F.lit(""), start + 1, end - start)
        ),
    }
    return (
        df.filter(is_unsplit | ((start >= 0) & (end <= F.length("rest"))))
        .withColumns(updated_columns)
        .drop("cuts")
    )
