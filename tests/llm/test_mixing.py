import random
from collections import Counter
from math import ceil, floor

import pytest

from rentlake.llm import staging
from rentlake.llm.jobs import cyclic_weights
from rentlake.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows_of

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {
    "hot": 1.0,
    "small": 3.0,
    "": 2.0,
    None: 1.0,
    "wordless": 2.0,
    "unwanted": 0.0,
    "absent": 5.0,
}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "small": 10,
        "": 200,
        None: 300,
        "unwanted": 20,
        "unlisted": 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.choice([1, 5, 5, 30, 90])), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "a b", "hot"),
        (1, "same\x0bid\u00a0too", "hot"),
        (-1, None, "wordless"),
        (-2, " \n", "wordless"),
    ]
    return table(spark, [*rows, *edge_cases, rows[0], (-3, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def weights(spark):
    return table(spark, WEIGHTS.items(), "source string, weight double")


@pytest.fixture(scope="module")
def plan(documents, weights):
    return plan_mix(with_clashing_columns(documents), weights, budget=1.0).collect()


def compute_redistributed_targets(sizes, budget):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if WEIGHTS.get(source)
    }
    while uncapped:
        targets |= {
            source: budget * WEIGHTS[source] / sum(map(WEIGHTS.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not capped:
            break
        targets, uncapped, budget = (
            targets | capped,
            uncapped - set(capped),
            budget - sum(capped.values()),
        )
    return targets


def test_targets_are_capped_redistributed_and_met_within_one_document(documents, plan):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.size == len((row.text or "").encode().split())
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_redistributed_targets(sizes, sizes.total())
    assert (
        len(plan) == documents.count()
        and targets["small"] == 2 * sizes["small"]
        and targets["hot"] < sizes["hot"]
    )
    for row in plan:
        expected = row.target / max(1, row.source_size)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            floor(expected) <= row.copies <= ceil(expected)
            and abs(sampled_sizes[row.source] - row.target) <= 90
        )
    assert_clashing_columns_survive(plan)


def test_mix_matches_planned_copies_regardless_of_row_order(documents, weights, plan):
    mixed = mix_sources(documents.repartition(5, "text"), weights)
    assert mixed.columns == documents.columns
    assert Counter(rows_of(mixed)) == Counter(
        tuple(row[:3]) for row in plan for _ in range(row.copies)
    )
    assert rows_of(mix_sources(documents, weights, seed=1)) != rows_of(mixed)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_source_of_identical_rows_meets_target(
    spark, monkeypatch, weights, broadcast_bytes
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = (
        [(1, "a b c", "hot")] * 6000
        + [(None, "d e", None)] * 8
        + [(doc_id, "f", None) for doc_id in range(2, 86)]
    )
    planned = plan_mix(
        table(spark, rows, SCHEMA).selectExpr("*", "map(1, 2) AS tags"),
        weights,
        budget=0.5,
    ).collect()
    assert Counter(tuple(row[:3]) for row in planned) == Counter(rows)
    for source, target in {"hot": 8850, None: 200}.items():
        assert (
            abs(
                sum(row.size * row.copies for row in planned if row.source == source)
                - target
            )
            <= 3
        )


def test_oversized_budget_caps_weighted_sources_at_max_repeats(documents, weights):
    capped_plan = plan_mix(documents, weights, budget=10, max_repeats=3).filter(
        "size > 0"
    )
    assert set(rows_of(capped_plan, "source", "copies")) == {
        *((source, 3) for source in ("hot", "small", "", None)),
        *((source, 0) for source in ("unwanted", "unlisted")),
    }


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uffee", "😀", None]
    documents = table(spark, [(0, "", source) for source in sources * 2], SCHEMA)
    assert dict(cyclic_weights(documents).collect()) == dict(
        zip(sources, [3, 1, 2, 3, 1, 2, 3])
    )


def test_empty_input_returns_empty_mix(spark, weights):
    assert mix_sources(table(spark, [], SCHEMA), weights).collect() == []
