"""Mixing the sources of a corpus to target weights, by systematic sampling. Only built-in functions are used."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.columns import (
    WORD_PATTERN,
    pack_rows,
    row_key,
    salt_columns,
    unpack_rows,
)
from rentlake.llm.staging import StagedTable, with_global_index
from rentlake.operators.lineage import materialize

_RESULT_COLUMNS = ("size", "source_size", "target", "copies")
# Offsets are multiples of a power of two, so that adding one to a whole number never rounds.
_OFFSET_STEPS = 2**12


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with their ``size`` in words, their ``source_size`` and ``target``, and the ``copies`` to take.

    The sources share ``budget`` times all words by their ``weights``, a frame of (``source``, ``weight``). No target
    is above ``max_repeats`` times its source's size; the excess is shared among the others, again by weight.

    Every document expects target / source size copies. These are summed along the source, one random offset is added,
    and a document is taken once for each whole number that its part of the sum crosses. So it gets its expectation
    rounded down or up. The sum runs in order of size, which keeps a source within its largest document of the target.

    A null text has size 0, and null is a source like any other. A source without a positive weight, or without words,
    gets no copies. A repeated row is drawn anew each time, so a source meets its target however many it holds. The
    result depends on the rows and the ``seed`` only. An empty table gives an empty one.
    """
    planned = _build_mix_plan(documents, weights, budget, max_repeats, seed)
    return unpack_rows(planned, {name: F.col(name) for name in _RESULT_COLUMNS})


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``documents``, unchanged, as often as :func:`plan_mix` takes it."""
    planned = _build_mix_plan(documents, weights, budget, max_repeats, seed)
    return unpack_rows(
        planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ),
        {},
    )


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_repeats < 0:
        raise ValueError("The budget and the repeats of a mix cannot be negative.")
    key = row_key(documents, "doc_id", "source", "text")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    queue = _with_row_index(
        documents.select(key.alias("key"), _source_join_key(), size.alias("size")),
        "source",
        "size",
        "key",
    )

    sources = queue.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    targets = StagedTable(_with_targets(sources, weights, budget, max_repeats))
    drawn = targets.join_to(queue, ["source"], "inner", ["place"]).withColumn(
        "copies", _copy_count(max_repeats, seed)
    )
    repeated = StagedTable(
        queue.groupBy("key").count().filter("count > 1").select("key")
    )
    return _join_draws(
        pack_rows(documents, key),
        drawn.selectExpr("key", "place AS turn", *_RESULT_COLUMNS),
        repeated,
    )


def _with_row_index(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in this ``order``. Ties get a number first, or they would be sorted by one task."""
    return with_global_index(
        materialize(rows.withColumn("tie", F.monotonically_increasing_id())),
        *order,
        "tie"
    ).drop("tie")


def _join_draws(rows: DataFrame, draws: DataFrame, repeated: StagedTable) -> DataFrame:
    """Each of the ``rows`` with one of the ``draws`` of its ``key``, of which there are just as many.

    The rows and the draws of the ``repeated`` keys are each lined up by key, and then meet by their place in that line.
    """
    if not repeated.count:
        return rows.join(draws, "key")
    sides = "left_anti", "left_semi"
    single, several = (
        repeated.join_to(rows, ["key"], how, salt_columns("doc_id")) for how in sides
    )
    own, shared = (repeated.join_to(draws, ["key"], how, ["turn"]) for how in sides)
    # Rows of one key may differ in further columns. Their digest keeps the order from depending on the files.
    lined_up = _with_row_index(
        several.withColumn("digest", F.xxhash64(F.to_json("row"))), "key", "digest"
    ).drop("digest")
    met = lined_up.join(
        with_global_index(shared, "key", "turn").drop("key"), "place"
    ).drop("place")
    return single.join(own, "key").unionByName(met)


def _source_join_key() -> Column:
    """The source as a text that is never null, so that it can be joined by."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).alias("source")


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Each target is min(limit, level x weight), at the level where they add up to the budget.

    Sources reach their limits in the order of limit / weight. Supposing that just the first n do gives a level that is
    never too high, and is right for the right n. So the level is the largest of these, and no iteration is needed.
    """
    positive = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    limit = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    by_room = Window.orderBy((limit / weight).asc_nulls_last(), "source")
    everything = Window.partitionBy()
    spent = F.zeroifnull(
        F.sum(limit).over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    )
    weight_before = F.zeroifnull(
        F.sum(weight).over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    )
    left = F.sum("source_size").over(everything) * float(budget) - spent
    level = F.when(
        weight.isNotNull(),
        F.try_divide(left, F.sum(weight).over(everything) - weight_before),
    )
    levels = sources.join(positive, "source", "left").withColumn("level", level)
    target = F.least(limit, F.zeroifnull(weight * F.max("level").over(everything)))
    return levels.select("source", "source_size", "first_place", target.alias("target"))


def _copy_count(max_repeats: float, seed: int) -> Column:
    """All documents of a source expect the same, so the prefix sum is a product and no rounding error builds up."""
    expected = F.zeroifnull(F.try_divide("target", "source_size"))
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    before = F.col("place") - F.col("first_place")
    crossed = F.floor(offset + (before + 1) * expected) - F.floor(
        offset + before * expected
    )
    return F.least(crossed, F.lit(ceil(max_repeats)))
