"""A generalised suffix array with longest common prefix (LCP) lengths, using only Spark built-in functions.

Suffixes are sorted by prefix doubling. At level k, each suffix has an order-preserving rank (``name``) for its first
2^k symbols. The next level pairs each rank with the one 2^k positions ahead and ranks the distinct pairs. A sequence is
finished once its length is at most 2^k, so later iterations process only the long sequences.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.staging import StagedTable, with_increasing_ids, with_global_index
from rentlake.operators.joins import hot_keys_from_counts, salted_join
from rentlake.operators.lineage import materialize

# Rank for positions past the end of a sequence. It sorts before all other ranks.
_END_SENTINEL = -1
# Number of suffix array blocks per shuffle partition. Windows over the array cover at most one block.
_BLOCKS_PER_PARTITION = 16


class SuffixArray:
    """A suffix array over ``symbols``, a materialized DataFrame with one ``symbol`` per ``sequence`` and ``position``.

    Symbols and positions must be non-negative, and each row must include the ``length`` of its sequence.
    """

    def __init__(self, symbols: DataFrame):
        count, max_length = symbols.agg(
            F.count("*"), F.zeroifnull(F.max("length"))
        ).first()
        n_partitions = int(
            symbols.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._block_size = 1 + count // (n_partitions * _BLOCKS_PER_PARTITION)
        # For each level starting at 1: the lookup table from rank to (head, tail), and the ranks that are hot keys.
        self._levels: list[tuple[DataFrame, list[int]]] = []
        sorted_suffixes = with_global_index(
            self._named(symbols, max_length), "names", "sequence", "position"
        )
        self._neighbors = materialize(self._beside_predecessor(sorted_suffixes))

    def entries(self, max_lcp: int) -> DataFrame:
        """Return each suffix with its index (``place``) and its ``lcp`` with its predecessor, capped at ``max_lcp``.

        Adjacent suffixes whose ranks first differ at level k share at least 2^(k-1) and fewer than 2^k symbols. The
        exact length is found by decomposing both ranks level by level: if the heads are equal, add their length and
        continue with the tails; otherwise continue with the heads.
        """
        max_level = min(len(self._levels), (max_lcp - 1).bit_length())
        needs_refinement = F.coalesce(
            F.col("level").between(2, max_level), F.lit(False)
        )
        lower_bound = F.coalesce(F.expr("int(shiftleft(1L, level) DIV 2)"), "shorter")
        resolved = self._neighbors.filter(~needs_refinement).withColumn(
            "lcp", lower_bound
        )
        pending = self._neighbors.filter(needs_refinement).withColumn("lcp", F.lit(0))
        active = resolved.limit(0)
        for level in range(max_level if max_level > 1 else 0, 0, -1):
            pair_ranks, hot_keys = self._levels[level - 1]
            active = active.unionByName(pending.filter(F.col("level") == level))
            for side in ("own", "other"):
                aliases = [
                    f"name AS {side}",
                    f"head AS {side}_head",
                    f"tail AS {side}_tail",
                ]
                active = salted_join(
                    active,
                    pair_ranks.selectExpr(*aliases),
                    [side],
                    "left",
                    ["place"],
                    hot_keys,
                )
            updates = {
                side: F.expr(f"IF(own_head = other_head, {side}_tail, {side}_head)")
                for side in ("own", "other")
            }
            updates["lcp"] = F.expr(
                f"lcp + IF(own_head = other_head, {2 ** (level - 1)}, 0)"
            )
            active = active.withColumns(updates).select(*pending.columns)
        lcp = F.least("lcp", F.lit(max_lcp)).alias("lcp")
        return resolved.unionByName(active).select("sequence", "position", "place", lcp)

    def intervals(self, min_lcp: int) -> DataFrame:
        """Assign each suffix to its LCP ``interval``: the run of suffixes that share their first ``min_lcp`` symbols.

        An interval is identified by its start index. It may span many blocks, so the last interval start in each block
        is carried forward to the following blocks.
        """
        block = F.expr(f"place DIV {self._block_size}")
        interval_start = F.max(F.when(F.col("lcp") < min_lcp, F.col("place"))).over(
            Window.partitionBy("block").orderBy("place")
        )
        local_intervals = materialize(
            self.entries(min_lcp)
            .withColumn("block", block)
            .withColumn("interval", interval_start)
        )
        last_starts = local_intervals.groupBy("block").agg(
            F.max("interval").alias("last")
        )
        preceding_blocks = Window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carried_starts = StagedTable(
            last_starts.select(
                "block", F.max("last").over(preceding_blocks).alias("handed")
            )
        )
        joined = carried_starts.join_to(local_intervals, ["block"], "inner", ["place"])
        return joined.selectExpr(
            "sequence", "position", "coalesce(`interval`, handed) AS `interval`"
        )

    def _named(self, symbols: DataFrame, max_length: int) -> DataFrame:
        """Return each suffix with its ranks at all levels (``names``). Sorting by these arrays sorts the suffixes."""
        active = symbols.select(
            "sequence", "position", "length", F.array("symbol").alias("names")
        )
        finished = active.limit(0)
        for level in range(max(0, max_length - 1).bit_length()):
            finished = finished.unionByName(active.filter(F.col("length") <= 2**level))
            head_rank = F.col("names")[level]
            tail_rank = F.lead(head_rank, 2**level, _END_SENTINEL).over(
                Window.partitionBy("sequence").orderBy("position")
            )
            paired = materialize(
                active.filter(F.col("length") > 2**level).withColumns(
                    {"head": head_rank, "tail": tail_rank}
                )
            )
            pair_counts = with_increasing_ids(
                paired.groupBy("head", "tail").count(), "name", "head", "tail"
            )
            pair_ranks = pair_counts.drop("count")
            hot_keys = hot_keys_from_counts(pair_counts, ["head", "tail"])
            ranked = salted_join(
                paired,
                pair_ranks,
                ["head", "tail"],
                "inner",
                ["sequence", "position"],
                hot_keys,
            )
            active = ranked.withColumn(
                "names", F.array_append("names", F.col("name"))
            ).drop("head", "tail", "name")
            self._levels.append(
                (pair_ranks, hot_keys and hot_keys_from_counts(pair_counts, ["name"]))
            )
        return materialize(finished.unionByName(active))

    def _beside_predecessor(self, sorted_suffixes: DataFrame) -> DataFrame:
        """Find the first ``level`` at which each suffix's rank (``own``) differs from its predecessor's (``other``).

        If there is none, the LCP is the length of the ``shorter`` suffix. The last suffix of each block is replicated
        into the next block, so that the first suffix there has a predecessor.
        """
        size = self._block_size
        replicated = sorted_suffixes.withColumn(
            "block",
            F.expr(f"explode(sequence(place DIV {size}, (place + 1) DIV {size}))"),
        )
        suffix = F.struct("names", F.expr("length - position AS remaining"))
        with_previous = replicated.withColumn(
            "before", F.lag(suffix).over(Window.partitionBy("block").orderBy("place"))
        )
        first_mismatch = "nullif(array_position(zip_with(names, before.names, (own, other) -> own != other), true), 0) - 1"
        level = F.expr(f"int(IF(place = 0, 0, {first_mismatch}))")
        with_level = with_previous.filter(f"block = place DIV {size}").withColumn(
            "level", level
        )
        rank_exprs = "get(names, level) AS own", "get(before.names, level) AS other"
        min_length_expr = "least(length - position, before.remaining) AS shorter"
        return with_level.selectExpr(
            "sequence", "position", "place", "level", *rank_exprs, min_length_expr
        )
