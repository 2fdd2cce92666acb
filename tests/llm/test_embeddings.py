"""Tests for embedding deduplication and nearest neighbour search, compared with brute force on synthetic vectors."""

from collections import Counter

import numpy as np
import pytest

from rentlake.llm.cross_polytope import HashTables, hadamard
from rentlake.llm.embedding_dedup import embedding_groups
from rentlake.llm.neighbors import nearest_neighbors
from rentlake.llm.projection_forest import build_forest
from rentlake.llm.vectors import normalize_rows
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    min_id_per_component,
    table,
    with_clashing_columns,
)
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_clustered_vectors():
    """Generate singletons, near-threshold pairs, a dense cluster, a chain on a circle, and exact and scaled copies."""
    rng = np.random.default_rng(1)
    singletons = rng.normal(size=(300, 24))
    pairs = singletons[:100] + rng.normal(0, 0.32, (100, 24))
    cluster = singletons[100] + rng.normal(0, 0.2, (200, 24))
    chain = np.pad(
        [(np.cos(step / 4), np.sin(step / 4)) for step in range(20)], ((0, 0), (0, 22))
    )
    return rng.permutation(
        np.vstack(
            [
                singletons,
                pairs,
                cluster,
                chain,
                cluster[:5],
                singletons[:5] * 1e200,
                pairs[:3],
            ]
        )
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"leaf_size": 16, "task_size": 100}],
    ids=["whole subtrees", "in tiles"],
)
def test_link_counts_and_groups_match_brute_force(spark, sizes):
    vectors = generate_clustered_vectors()
    ids = [None, 5, *range(2, len(vectors))]
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    expected = [
        *zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            min_id_per_component(ids, np.argwhere(adjacency)),
        )
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 1000))
    expected += [(vec_id, 0, vec_id) for vec_id, _ in invalid_rows]

    embeddings = with_clashing_columns(
        table(spark, [*zip(ids, vectors.tolist()), *invalid_rows], SCHEMA)
    )
    actual = embedding_groups(embeddings, **sizes).collect()
    assert Counter(
        (row.vec_id, row.n_links, row.component_id) for row in actual
    ) == Counter(expected)
    assert all(
        row.kept == (row.vec_id is not None and row.vec_id == row.component_id)
        for row in actual
    )
    assert_clashing_columns_survive(actual)


def test_dense_cluster_is_not_spilled_at_every_tree_level():
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(
        np.vstack([rng.normal(size=(2000, 32)), 1 + rng.normal(0, 0.01, (1000, 32))])
    )
    for tree in build_forest(
        unit_vectors, depth=12, threshold=0.95, recall=0.99, seed=0
    ):
        assert (
            len(tree.route(tree.heights(unit_vectors[2000:]), range(12))[0]) <= 4 * 1000
        )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    np.testing.assert_allclose(hadamard(np.eye(16)), matrix)


def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets():
    index = HashTables.draw(dimensions=3, tables=2, bits=5, seed=0)
    unit_vectors = normalize_rows(np.random.default_rng(3).normal(size=(9, 3)))
    all_probes = index.probes(unit_vectors, 100)
    assert (
        index.axes == [4, 2]
        and (all_probes[:, :, :1] == index.probes(unit_vectors, 1)).all()
    )
    assert (np.sort(all_probes.reshape(9, -1)) == np.arange(64)).all()


@pytest.mark.parametrize(
    "sizes",
    [{}, {"bucket_size": 8, "task_size": 50}],
    ids=["one hash", "two hashes and tiles"],
)
def test_neighbors_meet_recall_target_with_exact_scores_and_ordered_ties(spark, sizes):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        *((1000 + 20 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    embeddings = with_clashing_columns(
        table(spark, [*rows, rows[20], (None, [9.0] * 12)], SCHEMA)
    )
    actual = nearest_neighbors(
        embeddings.where("vec_id % 20 = 0"), embeddings, k=10, tables=4, **sizes
    ).toPandas()

    recalls = []
    for query_id, neighbors in actual.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        assert list(neighbors["rank"]) == list(range(1, 11)) and list(
            neighbors.score
        ) == list(scores[neighbors.vec_id])
        assert list(neighbors.vec_id) == sorted(neighbors.vec_id, key=ranking.index)
        recalls.append(len(set(neighbors.vec_id) & set(ranking[:10])) / 10)
    assert len(recalls) == 45 and np.mean(recalls) >= 0.9


def test_returns_all_candidates_when_fewer_than_k(spark):
    embeddings = table(
        spark,
        enumerate([[1.0, 0.0], [-2.0, 0.0], [0.0, 1.0], [3.0], *INVALID_VECTORS]),
        SCHEMA,
    )
    actual = nearest_neighbors(
        embeddings.where("vec_id = 0"), embeddings, recall=0.1, tables=1
    )
    assert rows_of(actual) == [(0, 1, 3, 3.0), (0, 2, 2, 0.0), (0, 3, 1, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbors_or_duplicates(spark, rows):
    embeddings = table(spark, rows, SCHEMA)
    assert nearest_neighbors(embeddings, embeddings).collect() == []
    assert rows_of(embedding_groups(embeddings), "n_links", "component_id", "kept") == [
        (0, 0, True)
    ] * len(rows)
