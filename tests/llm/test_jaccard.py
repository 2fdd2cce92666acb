"""Tests for the Jaccard similarity join, compared with brute force on synthetic texts."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from rentlake.llm import jaccard, staging
from rentlake.llm.duplicates import find_component_roots
from rentlake.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_texts,
)
from rentlake.llm.voronoi import Marking, explode_regions, assign_regions
from rentlake.operators.lineage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    min_id_per_component,
    table,
    with_clashing_columns,
    words,
)
from tests.support import recording_plans, rows_of, settings


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return [
        (a, b)
        for a, b, size in overlaps
        if size and size >= threshold * (len(sets[a]) + len(sets[b]) - size)
    ]


def expected_groups(rows, width=5, threshold=Fraction(4, 5)):
    ids, texts = zip(*rows)
    component_ids = min_id_per_component(
        ids, find_similar_pairs(texts, width, threshold)
    )
    return Counter(
        zip(ids, (len(shingles(text, width)) for text in texts), component_ids)
    )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def generate_edge_case_texts():
    """Generate near-threshold duplicates, a chain, texts sharing a passage or fragments, and an exact threshold tie."""
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(20, 150)) for _ in range(60)]
    copies = [
        apply_random_edits(rng, rng.choice(originals[:25]), rng.randint(0, 4))
        for _ in range(120)
    ]
    chain_words = words(rng, 260)
    passage = generate_text(rng, 60)
    fragments = [generate_text(rng, 14) for _ in range(30)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)]
    with_passage = [
        f"{generate_text(rng, rng.randint(1, 25))}\n{passage}" for _ in range(50)
    ]
    composites = [" ".join(rng.sample(fragments, 12)) for _ in range(40)]
    tie_words = [f"w{i}" for i in range(14)]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "École",
        "école",
        *(" ".join(tie_words[:size]) for size in (14, 12, 10)),
    ]
    return [
        *originals,
        *copies,
        *chain,
        *with_passage,
        *composites,
        *(apply_random_edits(rng, text, 3) for text in composites),
        *short_texts,
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    texts = [
        *generate_edge_case_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    base_rows = list(enumerate(rng.sample(texts, len(texts))))
    return [
        *base_rows,
        *base_rows[:9],
        (None, texts[0]),
        (None, "no id at all"),
        (None, None),
        (3, "an id used twice"),
    ]


def test_groups_match_brute_force(spark, rows):
    actual = near_duplicate_groups(with_clashing_columns(table(spark, rows))).collect()
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == expected_groups(rows)
    assert_clashing_columns_survive(actual)


@pytest.mark.parametrize(
    ("width", "threshold", "skip_bits", "leaders"),
    [(5, "0.8", 1, 0), (2, "0.5", 0, 30)],
)
def test_similar_pairs_are_colocated_in_a_home_region(
    spark, width, threshold, skip_bits, leaders
):
    texts = sorted(set(generate_edge_case_texts()))
    keyed = table(spark, enumerate(texts, 1), "key long, text string")
    marking = Marking(width, skip_bits, bucket_bits=3)
    assignments = assign_regions(
        keyed.union(keyed), keyed.limit(leaders).toArrow(), marking, Fraction(threshold)
    )
    regions = {i: {} for i in range(len(texts))}
    for row in explode_regions(materialize(assignments)).collect():
        regions[row.key - 1][row.group] = row.is_home

    def is_candidate_pair(a, b):
        return any(
            regions[a][region] or regions[b][region]
            for region in regions[a].keys() & regions[b].keys()
        )

    assert all(
        is_candidate_pair(*pair)
        for pair in find_similar_pairs(texts, width, Fraction(threshold))
    )
    assert (
        sum(is_candidate_pair(*pair) for pair in combinations(regions, 2))
        < 0.3 * len(texts) ** 2 / 2
    )


def test_oversized_regions_are_split_without_losing_edges(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_HOME_CHUNKS", 2)
    rng = random.Random(3)
    template = generate_text(rng, 90)
    rows = list(
        enumerate(
            [
                *generate_edge_case_texts(),
                *(
                    apply_random_edits(rng, template, rng.randint(1, 4))
                    for _ in range(200)
                ),
            ]
        )
    )
    actual = near_duplicate_groups(table(spark, rows), task_size=15)
    assert Counter(
        rows_of(actual, "doc_id", "n_shingles", "component_id")
    ) == expected_groups(rows)


def test_join_returns_each_distinct_text_pair_once_with_similarity(spark):
    texts = sorted(set(generate_edge_case_texts()))
    sets = [shingles(text, 3) for text in texts]
    pairs = find_similar_pairs(texts, 3, Fraction(7, 10))
    actual = similar_texts(
        table(spark, enumerate(texts * 2)), width=3, threshold=0.7, task_size=40
    )
    assert rows_of(actual) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]


def test_join_back_splits_hot_key_across_tasks_without_shuffling_text(spark):
    documents = table(
        spark,
        [(None, "the same again")] * 900 + [(7, "The same again"), (8, "another")],
    )
    groups = near_duplicate_groups(documents, task_size=100).select(
        "doc_id", "component_id"
    )
    cluster_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        spark, cluster_conf | {"spark.sql.shuffle.partitions": "32"}
    ), recording_plans(spark) as plans:
        actual = groups.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:2] for row in actual) == {(None, 7): 900, (7, 7): 1, (8, 8): 1}
    assert len({row.task for row in actual if row.doc_id is None}) > 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput[^\n]*", "".join(plans))
    assert shuffle_inputs and not re.search(r"\b(text|row)#", "".join(shuffle_inputs))


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_keeps_exactly_one_row_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = generate_text(random.Random(4), 100)
    expected = [
        (None, "no id"),
        (1, None),
        (2, None),
        (3, text),
        (6, "twice"),
        (7, "alone"),
        (7, "same id"),
    ]
    duplicates = [
        (None, text),
        (None, "no id"),
        (4, text),
        (5, f"{text} more"),
        (6, "twice"),
        (3, text),
    ]
    assert (
        rows_of(drop_near_duplicates(table(spark, duplicates + expected))) == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_finds_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    keys = [*range(-600, -570), *rng.sample(range(-500, 500), 570)]
    index_pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(100, 300)]
    index_pairs += [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(170)
    ]
    edges = table(
        spark, [(keys[a], keys[b]) for a, b in index_pairs], "key long, other long"
    )
    expected = {
        key: root
        for key, root in zip(keys, min_id_per_component(keys, index_pairs))
        if key != root
    }
    assert dict(find_component_roots(edges).rows.collect()) == expected
