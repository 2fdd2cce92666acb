"""Exact Jaccard similarity join on the word shingles of documents, implemented as a metric-space join.

Pivots partition the shingle sets into Voronoi regions, and sets near a boundary are replicated across it (see
``voronoi``). Each region is then joined independently. Oversized regions are recursively repartitioned with finer
pivots until they stop shrinking.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import union_sets
from rentlake.llm.columns import pack_rows, salt_columns, unpack_rows
from rentlake.llm.duplicates import (
    dedup_priority,
    find_group_representatives,
    find_component_roots,
)
from rentlake.llm.shingles import shingle_sets, find_similar_sets
from rentlake.llm.staging import StagedTable
from rentlake.llm.tiles import assign_chunks, compare_tiles
from rentlake.llm.voronoi import Marking, explode_regions, assign_regions
from rentlake.operators.joins import hot_keys_from_counts, salted_join
from rentlake.operators.lineage import materialize

# A region is oversized if its home (non-replicated) sets fill more than this many chunks.
MAX_HOME_CHUNKS = 8
# Limits on the leader texts that seed the initial pivots, since they are collected and sent to every task.
MAX_LEADERS, MAX_LEADER_BYTES = 1000, 2**20
_SHINGLES_PER_DOCUMENT = 500
# Repartitioning has stalled if more than this fraction of the members remain in oversized regions.
_STALLED = 0.8
_MEMBER = "group", "key", "is_home", "load", "text"


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, task_size: int = 1000
) -> DataFrame:
    """Add ``n_shingles`` (the shingle set size) and ``component_id`` (the group's smallest id) to ``documents``.

    A document's shingles are the distinct ``width``-word sequences in its full ``text``, with A to Z lowercased. A
    shorter text is a single shingle. Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and each connected component is a group. Groups are exact, barring collisions in the 64-bit text and
    shingle hashes. Each task compares about ``task_size`` documents with as many others, or fewer if they are long.

    A text that is null or has no words has an empty set and is never linked. Every row is treated as a separate
    document and returned, including duplicate ids and duplicate rows. A group whose ids are all null has a null
    component id. Empty input returns an empty DataFrame.
    """
    contents, counts = _RegionJoin(width, Fraction(str(threshold)), task_size).contents(
        documents
    )
    hot_keys = hot_keys_from_counts(counts, ["key"], min_rows=task_size)
    joined = salted_join(
        pack_rows(documents, _text_key()),
        contents,
        ["key"],
        "inner",
        salt_columns("doc_id"),
        hot_keys,
    )
    component_id = F.when(F.col("size") > 0, F.col("senior.id")).otherwise(
        F.col("row.doc_id")
    )
    return unpack_rows(
        joined, {"n_shingles": F.col("size"), "component_id": component_id}
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, task_size: int = 1000
) -> DataFrame:
    """Deduplicate each :func:`near_duplicate_groups` group to one unchanged row with the smallest ``doc_id``."""
    contents, _ = _RegionJoin(width, Fraction(str(threshold)), task_size).contents(
        documents
    )
    duplicate_keys = StagedTable(
        contents.filter("size > 0 AND has_company").select("key", "senior")
    )
    joined = duplicate_keys.join_to(
        pack_rows(documents, _text_key()), ["key"], "left", salt_columns("doc_id")
    )
    representatives = joined.filter(
        "key = senior.key AND row.doc_id <=> senior.id"
    ).dropDuplicates(["key"])
    return unpack_rows(joined.filter("senior IS NULL").unionByName(representatives), {})


def similar_texts(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, task_size: int = 1000
) -> DataFrame:
    """Return (``doc_id``, ``other_id``, ``jaccard``) for all distinct texts linked by :func:`near_duplicate_groups`.

    Each text is identified by its smallest id, and each pair appears once with the smaller id first. Exact duplicates
    are not listed, but n near duplicates can produce up to n^2 / 2 rows, which grouping avoids.
    """
    return _RegionJoin(
        width, Fraction(str(threshold)), task_size, every_pair=True
    ).pairs(documents)


@dataclass(frozen=True)
class _RegionJoin:
    width: int
    threshold: Fraction
    task_size: int
    every_pair: bool = False

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
        ):
            raise ValueError(
                "The width must be positive, and the threshold in (0, 1] with at most six decimals."
            )

    def contents(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames with one row per distinct text ``key``.

        The first has the shingle set ``size``, the group representative (``senior``) and a duplicate flag
        (``has_company``). The second has the text's row ``count``.
        """
        distinct_df, links = self._texts_and_links(documents)
        grouped = distinct_df.join(
            find_group_representatives(distinct_df, links), "key", "left"
        )
        representative = "coalesce(group_senior, senior)"
        has_duplicates = "count > 1 OR group_senior IS NOT NULL"
        return (
            grouped.selectExpr(
                "key",
                "size",
                f"{representative} AS senior",
                f"{has_duplicates} AS has_company",
            ),
            distinct_df,
        )

    def pairs(self, documents: DataFrame) -> DataFrame:
        distinct_df, links = self._texts_and_links(documents)
        with_left_id = links.distinct().join(
            distinct_df.selectExpr("key", "senior AS own"), "key"
        )
        joined = with_left_id.join(
            distinct_df.selectExpr("key AS other", "senior"), "other"
        )
        return joined.selectExpr(
            "least(own, senior).id AS doc_id",
            "greatest(own, senior).id AS other_id",
            "jaccard",
        )

    def _texts_and_links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        texts = documents.select(_text_key().alias("key"), "text", "doc_id")
        index = materialize(_index(texts))
        assigned = self._place(texts, index, skip_bits=1)
        distinct_df = index.groupBy("key").agg(
            F.min(dedup_priority("doc_id")).alias("senior"), F.count("*").alias("count")
        )
        return materialize(
            distinct_df.join(assigned.select("key", "size"), "key")
        ), self._links(texts, assigned, None)

    def _place(self, texts: DataFrame, index: DataFrame, skip_bits: int) -> DataFrame:
        """Assign texts to regions. Leaders are sampled by row so that large duplicate groups get one."""
        candidates = index.filter(F.col("bytes") <= MAX_LEADER_BYTES // 4)
        sample = (
            candidates.orderBy(F.xxhash64("doc_id", "key")).limit(MAX_LEADERS).toArrow()
        )
        leader_keys = sample["key"].to_numpy()[
            np.cumsum(sample["bytes"].to_numpy()) <= MAX_LEADER_BYTES
        ]
        is_leader = F.expr(
            f"key IN ({', '.join(f'{key}L' for key in leader_keys) or 'NULL'})"
        )
        leaders = (
            texts.filter(is_leader)
            .select("key", "text")
            .distinct()
            .toArrow()
            .sort_by("key")
        )
        (text_bytes,) = index.agg(F.zeroifnull(F.sum("bytes"))).first()
        marking = Marking.for_corpus(self.width, skip_bits, text_bytes)
        return materialize(
            assign_regions(
                texts.select("key", "text"), leaders, marking, self.threshold
            )
        )

    def _links(
        self, texts: DataFrame, assigned: DataFrame, prev_oversized_count: int | None
    ) -> DataFrame:
        """Return links (``key``, ``other``) with the same connected components as the full similarity graph."""
        load = (
            F.greatest(F.lit(1), F.col("size") / _SHINGLES_PER_DOCUMENT)
            / self.task_size
        )
        chunks = StagedTable(
            assign_chunks(
                explode_regions(assigned).withColumn("load", load).drop("size")
            )
        )
        members = (
            chunks.join_to(texts, ["key"], "inner", ["doc_id"])
            .drop("doc_id")
            .distinct()
        )
        is_oversized = F.col("home_chunks") > MAX_HOME_CHUNKS
        oversized_count = chunks.rows.filter(is_oversized).count()
        if not oversized_count:
            return self._compare(members)

        members = materialize(members)
        links = self._compare(members.filter(~is_oversized))
        oversized = members.filter(is_oversized)
        if (
            prev_oversized_count is not None
            and oversized_count > _STALLED * prev_oversized_count
        ):
            return links.union(
                self._compare(oversized)
                if self.every_pair
                else self._links_in_dense_regions(oversized)
            )
        pending = materialize(
            oversized.selectExpr("key", "text", "key AS doc_id").distinct()
        )
        return links.union(
            self._links(
                pending,
                self._place(pending, _index(pending), skip_bits=0),
                oversized_count,
            )
        )

    def _links_in_dense_regions(self, members: DataFrame) -> DataFrame:
        """Find links in regions that pivots cannot split any further.

        Such a region is mostly one group of near duplicates, so few pairs need comparing. All sets are first compared
        with a sample. The largest resulting component is the region's core, and only pairs with at least one set
        outside the core remain to be compared.
        """
        members = members.select(*_MEMBER)
        task_counts = StagedTable(
            members.groupBy("group").agg(F.ceil(F.sum("load")).alias("tasks"))
        )
        first_pass = task_counts.join_to(members, ["group"], "inner", ["key"])
        first_pass = first_pass.withColumn(
            "is_home", F.pmod(F.hash("key"), "tasks") == 0
        ).drop("tasks")
        sample_links = materialize(self._compare(assign_chunks(first_pass)))

        with_root = find_component_roots(sample_links).join_to(
            members, ["key"], "left", ["group"]
        )
        with_root = with_root.withColumn("root", F.coalesce("root", "key"))
        core_root = F.max(F.struct("count", "root")).root.alias("core")
        cores = StagedTable(
            with_root.groupBy("group", "root").count().groupBy("group").agg(core_root)
        )
        second_pass = cores.join_to(with_root, ["group"], "inner", ["key"]).withColumn(
            "is_home", F.expr("root != core")
        )
        return sample_links.union(
            self._compare(assign_chunks(second_pass.select(*_MEMBER)))
        )

    def _compare(self, chunks: DataFrame) -> DataFrame:
        compare = partial(
            _pair_tile if self.every_pair else _link_tile, self.width, self.threshold
        )
        return compare_tiles(
            chunks,
            compare,
            "key long, other long" + ", jaccard double" * self.every_pair,
        )


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _index(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key", "doc_id", F.zeroifnull(F.octet_length("text")).alias("bytes")
    )


def _link_tile(width: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Link each text to the smallest key in its connected component within this tile."""
    keys, left, right, _ = _find_similar_in_tile(width, threshold, tile)
    roots = np.arange(len(keys))
    union_sets(roots, left, right)
    is_linked = keys != keys[roots]
    return pa.table({"key": keys[is_linked], "other": keys[roots[is_linked]]})


def _pair_tile(width: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    keys, *endpoints, similarity = _find_similar_in_tile(width, threshold, tile)
    return pa.table(
        {
            "key": keys[np.maximum(*endpoints)],
            "other": keys[np.minimum(*endpoints)],
            "jaccard": similarity,
        }
    )


def _find_similar_in_tile(
    width: int, threshold: Fraction, tile: pa.Table
) -> tuple[np.ndarray, ...]:
    tile = tile.sort_by("key")
    shingles = shingle_sets(tile["text"].combine_chunks(), width)
    return tile["key"].to_numpy(), *find_similar_sets(
        *shingles, tile["is_home"].to_numpy(), threshold
    )
