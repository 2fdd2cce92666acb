"""Near-duplicate detection for embeddings using a random projection forest.

The upper levels of each tree partition the vectors across tasks, and the lower levels are evaluated within each task.
Vectors are compared within leaves. A pair can share many leaves but is counted only in the first, so tasks return
counts and spanning links rather than all pairs, and a cluster of n vectors produces n rows.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.arrays import (
    to_list_array,
    group_indices,
    lengths_to_offsets,
    union_sets,
)
from rentlake.llm.columns import (
    pack_rows,
    salt_columns,
    unpack_rows,
    with_computed_columns,
)
from rentlake.llm.duplicates import dedup_priority, find_group_representatives
from rentlake.llm.projection_forest import Tree, build_forest
from rentlake.llm.tiles import assign_chunks, compare_tiles
from rentlake.llm.vectors import (
    as_matrix,
    block_slices,
    is_valid_embedding,
    normalize_rows,
)
from rentlake.operators.joins import salted_join
from rentlake.operators.lineage import materialize

_LINKS_SCHEMA = "key long, other long, n_links long"


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    leaf_size: int = 64,
    task_size: int = 4096,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate ``embeddings``, adding the columns ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a leaf and the cosine similarity of their ``embedding``, in double precision, is
    at least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. The component id is the smallest ``vec_id`` in the connected component, and rows with that
    id are marked as kept.

    Tree splits are fitted on ``sample_size`` vectors and applied to all vectors. Leaves hold about ``leaf_size``
    vectors before spill across splits. A subtree with over ``task_size`` vectors is spread across tasks without
    skipping any comparisons.

    A vector that is null, zero or has a null or non-finite element is never linked. Identical vectors, including those
    of duplicate rows, are all linked. A row with a null id is linked as usual but never kept. Empty input returns an
    empty DataFrame.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    key = F.when(is_valid_embedding(), F.xxhash64("embedding"))
    valid_df = embeddings.select("vec_id", "embedding", key.alias("key")).filter(
        "key IS NOT NULL"
    )
    agg_exprs = F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    distinct_df = materialize(
        valid_df.groupBy("key").agg(
            *agg_exprs, F.min(dedup_priority("vec_id")).alias("senior")
        )
    )
    count, dimensions = distinct_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()

    links = distinct_df.selectExpr("key", "key AS other", "0L AS n_links").limit(0)
    if count > 1:
        sample = (
            distinct_df.orderBy(F.xxhash64(F.lit(seed), "key"))
            .limit(sample_size)
            .select("embedding")
            .toArrow()
        )
        depth, shuffled_depth = (
            ((count - 1) // size).bit_length()
            for size in (leaf_size, max(1, task_size // 4))
        )
        forest = build_forest(
            normalize_rows(as_matrix(sample["embedding"], dimensions)),
            depth,
            threshold,
            recall,
            seed,
        )
        links = materialize(
            _links(
                distinct_df, forest, min(depth, shuffled_depth), threshold, task_size
            )
        )

    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("partners"))
    key_stats = distinct_df.drop("embedding").join(link_counts, "key", "left")
    key_stats = key_stats.join(
        find_group_representatives(distinct_df, links), "key", "left"
    )
    joined = salted_join(
        pack_rows(embeddings, key), key_stats, ["key"], "left", salt_columns("vec_id")
    )
    component_id = F.coalesce("group_senior.id", "senior.id", "row.vec_id")
    n_links = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")
    is_kept = F.coalesce(F.col("row.vec_id") == component_id, F.lit(False))
    return unpack_rows(
        joined, {"n_links": n_links, "component_id": component_id, "kept": is_kept}
    )


def _links(
    df: DataFrame,
    forest: list[Tree],
    shuffled_depth: int,
    threshold: float,
    task_size: int,
) -> DataFrame:
    assigned = with_computed_columns(
        df,
        F.col("embedding"),
        partial(_assign_subtrees, forest, shuffled_depth),
        "at array<long>",
    )
    members = assigned.select(
        "key", "embedding", "copies", F.explode("at").alias("group")
    )
    chunks = assign_chunks(
        members.withColumns({"is_home": F.lit(True), "load": F.lit(1 / task_size)})
    )
    return compare_tiles(
        chunks, partial(_link_tile, forest, shuffled_depth, threshold), _LINKS_SCHEMA
    )


def _assign_subtrees(
    forest: list[Tree], depth: int, embeddings: pa.Array
) -> list[pa.Array]:
    """Return the ids of the nodes each vector reaches at ``depth``, with the tree index in the high bits."""
    unit_vectors = normalize_rows(as_matrix(embeddings, forest[0].directions.shape[1]))
    routes = [tree.route(tree.heights(unit_vectors), range(depth)) for tree in forest]
    vector_idx = np.concatenate([vector_idx for vector_idx, _ in routes])
    nodes = np.concatenate(
        [tree_idx << depth | nodes for tree_idx, (_, nodes) in enumerate(routes)]
    )
    return [
        to_list_array(
            nodes[np.argsort(vector_idx, kind="stable")],
            lengths_to_offsets(np.bincount(vector_idx)),
        )
    ]


def _link_tile(
    forest: list[Tree], shuffled_depth: int, threshold: float, tile: pa.Table
) -> pa.Table:
    tree_idx, subtree = divmod(tile["group"][0].as_py(), 2**shuffled_depth)
    keys, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("key", "copies", "chunk")
    )
    unit_vectors = normalize_rows(
        as_matrix(tile["embedding"], forest[0].directions.shape[1])
    )
    trees = [_Placed.of(unit_vectors, tree) for tree in forest[: tree_idx + 1]]
    in_low_chunk, in_high_chunk = (
        chunk_ids == tile[side][0].as_py() for side in ("low", "high")
    )

    n_links = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    vector_idx, leaves = forest[tree_idx].route(
        trees[-1].heights, range(shuffled_depth, len(forest[0].cuts)), subtree
    )
    for leaf_group in group_indices(leaves):
        members = vector_idx[leaf_group]
        rows, columns = members[in_low_chunk[members]], members[in_high_chunk[members]]
        column_vectors = unit_vectors[columns].T
        for block in (
            rows[row_slice] for row_slice in block_slices(len(rows), len(columns))
        ):
            is_similar = unit_vectors[block] @ column_vectors >= threshold
            is_similar &= (block[:, None] < columns) | ~in_high_chunk[block, None]
            if is_similar.any():
                left, right = _first_seen_pairs(
                    leaves[leaf_group[0]], trees, block, columns, is_similar
                )
                np.add.at(
                    n_links, np.append(left, right), copies[np.append(right, left)]
                )
                union_sets(roots, left, right)
    is_linked = n_links > 0
    return pa.table(
        {
            "key": keys[is_linked],
            "other": keys[roots[is_linked]],
            "n_links": n_links[is_linked],
        }
    )


class _Placed(NamedTuple):
    """The placement of a tile's vectors in one tree: each vector's projections (``heights``) and lowest leaf id."""

    tree: Tree
    heights: np.ndarray
    lowest_leaf: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, tree: Tree) -> "_Placed":
        projections = tree.heights(unit_vectors)
        vector_idx = np.arange(len(unit_vectors))
        return cls(
            tree,
            projections,
            tree.first_shared_leaf(projections, vector_idx, vector_idx),
        )


def _first_seen_pairs(
    leaf: int,
    trees: list[_Placed],
    rows: np.ndarray,
    columns: np.ndarray,
    is_similar: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the similar pairs whose first shared leaf across all ``trees`` is ``leaf`` in the last tree.

    Comparing lowest leaf ids resolves nearly all pairs in a cluster. Only the remaining pairs need a tree traversal.
    """
    *previous, current = trees
    for placement in previous:
        is_similar = is_similar & (
            placement.lowest_leaf[rows, None] != placement.lowest_leaf[columns]
        )
    row_idx, column_idx = np.divmod(np.flatnonzero(is_similar), len(columns))
    left, right = rows[row_idx], columns[column_idx]
    for tree, projections, _ in previous:
        if len(left):
            is_unseen = tree.first_shared_leaf(projections, left, right) < 0
            left, right = left[is_unseen], right[is_unseen]
    is_first = np.maximum(current.lowest_leaf[left], current.lowest_leaf[right]) == leaf
    is_first[~is_first] = (
        current.tree.first_shared_leaf(
            current.heights, left[~is_first], right[~is_first]
        )
        == leaf
    )
    return left[is_first], right[is_first]
