"""Approximate nearest neighbour search by inner product, using cross-polytope locality-sensitive hashing (LSH).

Each vector is shuffled to its bucket in every hash table, and each query to the buckets it probes. Candidates are
scored exactly within each bucket, and the per-bucket top-k results are merged per query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.llm.arrays import SLICE_SIZE, to_list_array, concat_ranges, slices_by_size
from rentlake.llm.columns import with_computed_columns
from rentlake.llm.cross_polytope import HashTables
from rentlake.llm.staging import StagedTable
from rentlake.llm.tiles import assign_chunks, compare_tiles
from rentlake.llm.vectors import (
    as_matrix,
    block_slices,
    is_valid_embedding,
    normalize_rows,
)
from rentlake.operators.keys import top_n_per_key
from rentlake.operators.lineage import materialize

_NEIGHBORS_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbors(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    bucket_size: int = 512,
    task_size: int = 2048,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner product of the
    vectors, without normalisation. Ties are broken by the smaller id, and a query never matches its own id.

    The probe count is tuned automatically. Exact neighbours are computed by brute force for ``sample_size`` queries,
    and all queries probe enough buckets in each of the ``tables`` to reach the target ``recall`` on that sample.
    Queries with fewer than ``k`` results fall back to probing a whole table. Buckets hold about ``bucket_size``
    vectors. Those with more than ``task_size`` vectors or queries are split across tasks without dropping candidates.

    Rows with a null id are ignored, as are vectors that are null, zero or have a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and the recall in (0, 1].")
    valid_queries = materialize(_prepare_embeddings(queries))
    # Identical vectors tie, so only the first k + 1 duplicates can appear in any query's top k.
    indexed = materialize(
        top_n_per_key(
            _prepare_embeddings(embeddings),
            ["embedding"],
            [F.asc("key")],
            k + 1,
            "copy",
        ).drop("copy")
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (valid_queries, indexed)
    ]
    (query_count, query_dimensions), (vector_count, dimensions) = shapes
    if not (query_count and vector_count):
        return _merge_top_k(
            valid_queries.selectExpr(
                "key AS query_id", "key AS vec_id", "0D AS score"
            ).limit(0),
            k,
        )

    dimensions = max(dimensions, query_dimensions)
    index = HashTables.draw(
        dimensions, tables, (vector_count // bucket_size).bit_length(), seed
    )
    sample = (
        valid_queries.orderBy(F.xxhash64(F.lit(seed), "key"))
        .limit(sample_size)
        .toArrow()
        .sort_by("key")
    )
    num_probes = _probes_for_recall(index, sample, indexed, dimensions, k, recall)
    entries = _assign_buckets(indexed, index, dimensions, 1)

    def search(probes: DataFrame) -> DataFrame:
        members = probes.withColumn("is_home", F.lit(True)).unionByName(
            entries.withColumn("is_home", F.lit(False))
        )
        chunks = assign_chunks(members.withColumn("load", F.lit(1 / task_size)))
        return _merge_top_k(
            compare_tiles(
                chunks,
                partial(_search_tile, dimensions, k),
                _NEIGHBORS_SCHEMA,
                homes_meet=False,
            ),
            k,
        )

    results = StagedTable(
        search(_assign_buckets(valid_queries, index, dimensions, num_probes))
    )
    if results.count == k * query_count:
        return results.rows
    complete_ids = results.rows.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = valid_queries.join(
        complete_ids.toDF("key"), "key", "left_anti"
    )
    fallback_probes = incomplete_queries.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(index.buckets_per_table - 1)))
    )
    return results.rows.join(complete_ids, "query_id", "left_semi").unionByName(
        search(fallback_probes)
    )


def _prepare_embeddings(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(is_valid_embedding() & F.isnotnull("vec_id"))
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("key")).agg(
        F.min("embedding").alias("embedding")
    )


def _assign_buckets(
    df: DataFrame, index: HashTables, dimensions: int, num_probes: int
) -> DataFrame:
    """Explode each row into its ``num_probes`` nearest buckets per table, with the bucket id in ``group``."""

    def compute_buckets(embeddings: pa.Array) -> list[pa.Array]:
        buckets = index.probes(
            normalize_rows(as_matrix(embeddings, dimensions)), num_probes
        )
        return [
            to_list_array(
                buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
            )
        ]

    bucketed = with_computed_columns(
        df,
        F.col("embedding"),
        compute_buckets,
        "buckets array<long>",
        1 + SLICE_SIZE // (8 * num_probes),
    )
    return materialize(bucketed).select(
        "key", "embedding", F.explode("buckets").alias("group")
    )


def _probes_for_recall(
    index: HashTables,
    sample: pa.Table,
    indexed: DataFrame,
    dimensions: int,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches the target ``recall`` on the ``sample`` queries."""
    ids = sample["key"].to_numpy()
    matrix = as_matrix(sample["embedding"], dimensions)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part]
            for batch in batches
            for part in slices_by_size(batch["embedding"])
        ):
            yield _top_k_candidates(
                ids,
                matrix,
                rows["key"].to_numpy(),
                as_matrix(rows["embedding"], dimensions),
                k,
            )

    ground_truth = _merge_top_k(
        indexed.mapInArrow(brute_force, _NEIGHBORS_SCHEMA), k
    ).selectExpr("query_id", "vec_id AS key")
    neighbors = indexed.join(F.broadcast(ground_truth), "key").toArrow()
    if not len(neighbors):
        return 1
    neighbor_buckets = index.probes(
        normalize_rows(as_matrix(neighbors["embedding"], dimensions)), 1
    )
    query_idx = np.searchsorted(ids, neighbors["query_id"].to_numpy())
    max_probes = 16
    while True:
        probes_needed = np.full(len(neighbors), max_probes + 1)
        for block in block_slices(len(ids), max_probes * dimensions):
            in_block = (block.start <= query_idx) & (query_idx < block.stop)
            hits = (
                index.probes(normalize_rows(matrix[block]), max_probes)[
                    query_idx[in_block] - block.start
                ]
                == neighbor_buckets[in_block]
            ).any(axis=1)
            probes_needed[in_block] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, max_probes + 1
            )
        num_probes = int(np.quantile(probes_needed, recall, method="higher"))
        if num_probes <= max_probes:
            return num_probes
        max_probes *= 4


def _search_tile(dimensions: int, k: int, tile: pa.Table) -> pa.Table:
    keys = tile["key"].to_numpy()
    is_query = tile["is_home"].to_numpy()
    matrix = as_matrix(tile["embedding"], dimensions)
    return pa.Table.from_batches(
        [
            _top_k_candidates(
                keys[is_query], matrix[is_query], keys[~is_query], matrix[~is_query], k
            )
        ]
    )


def _top_k_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the top ``k`` candidates for each query.

    Rounding in a matrix product depends on row position, so the product is only used to shortlist candidates within a
    tolerance. Scores are then recomputed pairwise, so identical vectors tie exactly whichever task scores them.
    """
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    for block in block_slices(len(query_ids) if len(ids) else 0, len(ids)):
        query_block = queries[block]
        not_self = query_ids[block, None] != ids
        products = np.where(not_self, query_block @ candidates.T, -np.inf)
        kth = max(0, len(ids) - k)
        tolerance = 1e-12 * np.abs(query_block).sum(axis=1) * np.abs(candidates).max()
        rows, columns = np.nonzero(
            not_self
            & (products >= (np.partition(products, kth)[:, kth] - tolerance)[:, None])
        )
        scores = np.empty(len(rows))
        for part in block_slices(len(rows), 8 * queries.shape[1]):
            scores[part] = (query_block[rows[part]] * candidates[columns[part]]).sum(
                axis=1
            )
        top_k = np.lexsort((ids[columns], -scores, rows))[
            concat_ranges(0, np.bincount(rows)) < k
        ]
        results.append(
            (query_ids[block][rows[top_k]], ids[columns[top_k]], scores[top_k])
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge candidates into a top ``k`` per query, deduplicated across tables. Tasks shuffle only their top ranks."""
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(score_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
