"""Fuzzy matching of free-text names to lookup table ids by edit distance."""

import json
from collections.abc import Callable
from functools import cached_property
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rentlake.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_dimension,
    salted_join,
    reset_partitioning,
)
from rentlake.operators.lineage import materialize
from rentlake.operators.segments import edit_distance_join, split_into_segments

# A lookup counts as small if its entry count and the length of every name and id are within these limits.
MAX_SMALL_LOOKUP_ENTRIES = 256
MAX_SMALL_TEXT_LENGTH = 100
# Maximum number of spellings whose precomputed matches are broadcast. Each must fit within an equal share of the
# broadcast size limit.
MAX_COMMON_SPELLINGS = 50_000

_ENTRIES_PER_SLICE = 4096
_INITIAL_CANDIDATES = 16
_ROWS_PER_DETAIL = 4

type Keep = Literal["best", "all"]


class NameLookup:
    """A lookup table of names with unique ids. Names are used as stored; ``normalize`` converts inputs to that form.

    Levenshtein distance counts insertions, deletions and substitutions of code points, and null never matches. The
    lookup size is checked once to choose between two strategies that return the same result:

    * A small lookup is inlined in the query plan and matched map-side. The input is not shuffled, so skew and the
      number of distinct spellings do not matter.
    * A large lookup is joined to the distinct names with :func:`~rentlake.operators.segments.edit_distance_join`.
    """

    def __init__(
        self,
        table: DataFrame,
        id_column: str,
        name: Column | str,
        normalize: Callable[[Column], Column] = lambda spelling: spelling,
        small_entries: int = MAX_SMALL_LOOKUP_ENTRIES,
    ):
        self.entries = (
            table.select(id_column, name)
            .toDF("id", "candidate")
            .filter("candidate IS NOT NULL")
        )
        self._normalize = normalize
        self._small_entries = small_entries

    @property
    def is_small(self) -> bool:
        return self._inlined is not None

    def match(
        self,
        df: DataFrame,
        spelling: Column | str,
        max_distance: int,
        prefix: str,
        keep: Keep = "best",
        seen_in: DataFrame | None = None,
    ) -> DataFrame:
        """Fuzzy-match ``spelling`` against the lookup, adding ``<prefix>_id`` and ``<prefix>_distance`` to ``df``.

        ``keep="all"`` returns one row per entry within ``max_distance``; ``"best"`` returns only the nearest of them,
        breaking ties by lowest id. Unmatched rows are kept with nulls.

        ``seen_in`` only affects performance. It is a table that is cheap to scan and has spellings like those in ``df``.
        Matches for its frequent spellings are precomputed and broadcast, so only rare ones are matched row by row.
        """
        if keep not in ("best", "all"):
            raise ValueError(f"keep must be 'best' or 'all', not {keep!r}.")
        input_df = _with_spelling(df, spelling, prefix)
        name = self._normalize(F.col("_spelling"))
        if seen_in is None or not self.is_small:
            return self._match_names(
                input_df.withColumn("_name", name).drop("_spelling"),
                max_distance,
                prefix,
                keep,
            )

        matches = self._matches_in_row(max_distance, keep)
        spellings = (
            seen_in.select(spelling)
            .toDF("_spelling")
            .filter(f"octet_length(_spelling) <= {MAX_SMALL_TEXT_LENGTH}")
        )
        repeated = spellings.groupBy("_spelling").count().filter("count > 1")
        precomputed = repeated.withColumn("_name", name).withColumn("_answer", matches)
        most_frequent = (
            precomputed.orderBy(F.desc("count"))
            .limit(MAX_COMMON_SPELLINGS)
            .select("_spelling", "_answer")
        )
        match_cache = most_frequent.filter(
            _row_bytes() <= MAX_BROADCAST_BYTES // MAX_COMMON_SPELLINGS
        )
        joined = input_df.join(F.broadcast(match_cache), "_spelling", "left")
        normalized = joined.withColumn("_name", F.when(F.isnull("_answer"), name))
        return _with_matches(normalized, F.coalesce("_answer", matches), prefix).drop(
            "_spelling", "_answer"
        )

    def nearest(self, df: DataFrame, name: str, prefix: str) -> DataFrame:
        """Add the id and distance of the entry nearest to the already normalized ``name``, with no distance limit.

        Intended for deduplicated names. The best distance so far is an upper bound for later comparisons and prunes
        entries whose length differs by more. For a large lookup, a small sample provides the initial bound. Entries
        are then bucketed by length, and each name is compared only with the buckets within its bound.
        """
        input_df = _with_spelling(df, name, prefix).withColumnRenamed(
            "_spelling", "_name"
        )
        if self.is_small:
            return _with_matches(
                input_df, F.array(_nearest_entry(self._literal(max_distance=0))), prefix
            )

        input_df = materialize(input_df)
        entries = self.entries.withColumn("length", F.length("candidate"))
        count, min_length, max_length = entries.agg(
            F.count("*"), F.min("length"), F.max("length")
        ).first()
        entry = F.struct("id", "candidate", "length")
        id_hash = F.xxhash64("id")
        num_slices = ceil(count / _ENTRIES_PER_SLICE)
        grouped = entries.groupBy(
            "length", F.pmod(id_hash, F.lit(num_slices)).alias("slice")
        )
        buckets = materialize(grouped.agg(F.collect_list(entry).alias("entries")))
        sample = (
            entries.orderBy(F.col("length") > MAX_SMALL_TEXT_LENGTH, id_hash)
            .limit(_INITIAL_CANDIDATES)
            .agg(F.collect_list(entry))
        )
        names = (
            input_df.select("_name")
            .dropna()
            .distinct()
            .withColumn("entries", sample.scalar())
        )
        initial_matches = materialize(
            names.select("_name", _nearest_entry(F.col("entries")).alias("guess"))
        )

        length = F.length("_name")
        bound = F.col("guess.distance")
        lengths = F.sequence(
            F.greatest(length - bound, F.lit(min_length)),
            F.least(length + bound, F.lit(max_length)),
        )
        slice_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_slices - 1)))
        probes = initial_matches.withColumn("length", F.explode(lengths)).withColumn(
            "slice", slice_ids
        )
        candidates = join_dimension(
            probes, buckets, ["length", "slice"], "inner", ["_name"]
        )
        nearest = candidates.groupBy("_name").agg(
            F.min(_nearest_entry(F.col("entries"), F.col("guess"))).alias("_nearest")
        )
        joined = input_df.join(reset_partitioning(nearest), "_name", "left")
        return _with_matches(joined, F.array("_nearest"), prefix).drop("_nearest")

    def collisions(self, max_distance: int) -> DataFrame:
        """Return each pair of distinct entries within ``max_distance`` once, as (``id``, ``other_id``, ``distance``)."""
        if self.is_small:
            pairs = self._match_names(
                self.entries.toDF("id", "_name"), max_distance, "other", "all"
            )
            return pairs.filter("id < other_id").selectExpr(
                "id", "other_id", "other_distance AS distance"
            )
        other_entries = self.entries.toDF("other_id", "name")
        name_pairs = materialize(
            edit_distance_join(other_entries, self.entries, max_distance, once=True)
        )
        pairs_with_id = materialize(
            join_dimension(self.entries, name_pairs, ["candidate"], "inner", ["id"])
        )
        pairs = join_dimension(
            other_entries, pairs_with_id, ["name"], "inner", ["other_id"]
        )
        unique_pairs = pairs.filter("name != candidate OR id < other_id")
        return unique_pairs.selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "distance",
        )

    def attach(
        self,
        df: DataFrame,
        details: DataFrame,
        on: str,
        made_of: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join ``details`` (at most one row per entry), broadcasting it if the lookup and its rows are small.

        Rows with arrays can be arbitrarily large. In that case, pass their source table as ``made_of`` so that its row
        sizes can be checked. Each detail row must be built from only a few source rows.
        """
        max_bytes = MAX_BROADCAST_BYTES // MAX_SMALL_LOOKUP_ENTRIES // _ROWS_PER_DETAIL
        is_small = self.is_small and (
            made_of is None
            or made_of.filter(_row_bytes() > max_bytes).coalesce(1).isEmpty()
        )
        return df.join(
            F.broadcast(details) if is_small else reset_partitioning(details),
            on,
            "left",
        )

    @cached_property
    def _inlined(self) -> list[Row] | None:
        """The entries if the lookup is small, else ``None``. The small lookup limits cap what the driver collects."""
        entry_expr = f"IF(greatest(length(candidate), length(string(id))) <= {MAX_SMALL_TEXT_LENGTH}, struct(id, candidate), NULL)"
        entries = [
            entry
            for (entry,) in self.entries.selectExpr(entry_expr).take(
                self._small_entries + 1
            )
        ]
        return (
            sorted(entries)
            if len(entries) <= self._small_entries and None not in entries
            else None
        )

    def _literal(self, max_distance: int) -> Column:
        """Build an array literal of a small lookup's entries, each with the ``length`` and ``segments`` of its name."""
        entries = [
            {
                "id": key,
                "candidate": name,
                "length": len(name),
                "segments": split_into_segments(name, max_distance),
            }
            for key, name in self._inlined
        ]
        (_, id_type), _ = self.entries.dtypes
        schema = f"array<struct<id: {id_type}, candidate: string, length: int, segments: array<string>>>"
        return F.from_json(F.lit(json.dumps(entries)), schema)

    def _match_names(
        self, df: DataFrame, max_distance: int, prefix: str, keep: Keep
    ) -> DataFrame:
        if self.is_small:
            return _with_matches(df, self._matches_in_row(max_distance, keep), prefix)
        matches = self._matches_by_join(df, max_distance, keep).toDF(
            "_name", f"{prefix}_distance", f"{prefix}_id"
        )
        return join_dimension(
            df, matches, ["_name"], "left", spread_by=df.columns
        ).drop("_name")

    def _matches_in_row(self, max_distance: int, keep: Keep) -> Column:
        """Return (distance, id) matches for ``_name``. An entry can only match if one of its segments is in the name."""
        name = F.col("_name")

        def is_candidate(entry: Column) -> Column:
            has_similar_length = F.abs(entry["length"] - F.length(name)) <= max_distance
            return has_similar_length & F.exists(
                entry["segments"], lambda segment: name.contains(segment)
            )

        candidates = F.filter(self._literal(max_distance), is_candidate)
        scored = F.transform(candidates, lambda entry: _score(entry, max_distance))
        matches = F.filter(scored, lambda match: match["distance"] >= 0)
        return matches if keep == "all" else F.array(F.array_min(matches))

    def _matches_by_join(
        self, df: DataFrame, max_distance: int, keep: Keep
    ) -> DataFrame:
        pairs = edit_distance_join(
            df.selectExpr("_name AS name"), self.entries, max_distance
        )
        if keep == "all":
            matches = salted_join(self.entries, pairs, ["candidate"], "inner", ["id"])
            return materialize(matches.select("name", "distance", "id"))
        min_ids = reset_partitioning(
            self.entries.groupBy("candidate").agg(F.min("id").alias("id"))
        )
        best = F.min(F.struct("distance", "id")).alias("best")
        return materialize(
            pairs.join(min_ids, "candidate")
            .groupBy("name")
            .agg(best)
            .select("name", "best.*")
        )


def _with_spelling(df: DataFrame, spelling: Column | str, prefix: str) -> DataFrame:
    if conflicts := {f"{prefix}_id", f"{prefix}_distance"} & set(df.columns):
        raise ValueError(
            f"The rows already have {sorted(conflicts)}; rename or drop before matching."
        )
    return df.withColumn(
        "_spelling", F.col(spelling) if isinstance(spelling, str) else spelling
    )


def _with_matches(df: DataFrame, matches: Column, prefix: str) -> DataFrame:
    """Expand ``matches`` with a generator so it is evaluated once. Filter pushdown would duplicate a plain column."""
    return df.select(
        "*", F.inline_outer(matches).alias(f"{prefix}_distance", f"{prefix}_id")
    ).drop("_name")


def _row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*")))


def _score(entry: Column, max_distance: Column | int) -> Column:
    distance = F.call_function(
        "levenshtein", F.col("_name"), entry["candidate"], F.lit(max_distance)
    )
    return F.struct(distance.alias("distance"), entry["id"].alias("id"))


def _nearest_entry(entries: Column, initial_match: Column | None = None) -> Column:
    """Return the minimum (distance, id) for ``_name`` across ``entries`` and the optional ``initial_match``."""
    length = F.length("_name")
    first = F.get(entries, 0)

    def update_best(best: Column, entry: Column) -> Column:
        matches = F.filter(
            F.array(best, _score(entry, best["distance"])),
            lambda match: match["distance"] >= 0,
        )
        return F.when(
            F.abs(entry["length"] - length) > best["distance"], best
        ).otherwise(F.array_min(matches))

    initial_value = (
        _score(first, F.greatest(length, first["length"]))
        if initial_match is None
        else initial_match
    )
    return F.when(
        F.isnotnull("_name") & first.isNotNull(),
        F.aggregate(entries, initial_value, update_best),
    )
