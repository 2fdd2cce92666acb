"""Tests for the key, grouping and graph operators."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentlake.operators.components import connected_components, links_by_shared_value
from rentlake.operators.keys import (
    count_duplicates,
    latest_row_per_key,
    filter_newer_rows,
    max_rows_per_key,
    filter_new_keys,
)
from rentlake.operators.median import exact_median
from rentlake.operators.nesting import collect_paged_lists
from rentlake.operators.sampling import fold_number, stratified_sample, train_test_split
from rentlake.operators.stacking import (
    create_small_dataframe,
    union_by_name,
    union_by_position,
    with_placeholder_rows,
)
from tests.support import rows_of


@pytest.fixture
def sightings(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 1),
        ("a", 2, 2),
        ("a", None, 3),
        ("b", None, 4),
        (None, 5, 5),
    ]
    return create_small_dataframe(spark, rows, "code string, day int, row int")


def test_max_rows_per_key_keeps_ties_and_drops_nulls(sightings):
    assert rows_of(max_rows_per_key(sightings, ["code"], "day", ["row"])) == [
        ("a", 2, 1),
        ("a", 2, 2),
    ]


def test_latest_row_per_key_breaks_ties_by_next_column(sightings):
    assert rows_of(latest_row_per_key(sightings, ["code"], ["day", "row"]), "row") == [
        (2,),
        (4,),
        (5,),
    ]


def test_filter_new_keys_ignores_existing_null_key(spark, sightings):
    existing_df = create_small_dataframe(
        spark, [("a",), ("a",), (None,)], "code string"
    )
    assert rows_of(filter_new_keys(sightings, existing_df, "code", ["row"])) == [
        ("b", None, 4)
    ]


def test_filter_newer_rows_keeps_only_newer_rows_and_new_keys(spark):
    existing_df = create_small_dataframe(
        spark, [("older", 1), ("same", 2), ("newer", 3)], "code string, day int"
    )
    batch_df = create_small_dataframe(
        spark,
        [(code, 2) for code in ("older", "same", "newer", "unseen")],
        "code string, day int",
    )
    upserts_df = filter_newer_rows(batch_df, existing_df, ["code"], ["day"])
    assert rows_of(upserts_df, "code", "displaced.day") == [
        ("older", 1),
        ("unseen", None),
    ]


def test_count_duplicates_is_null_and_nan_safe_and_distinguishes_null_struct_from_null_fields(
    spark,
):
    parking_spaces = [None, None, {"price": None}, *[{"price": float("nan")}] * 3]
    df = spark.createDataFrame(
        [(space,) for space in parking_spaces], "parking struct<price: double>"
    )
    assert rows_of(count_duplicates(df, ["parking"]), "copies") == [(1,), (2,), (3,)]


def test_union_by_position_uses_first_schema_and_rejects_column_count_mismatch(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 1 AS b, 2 AS a")
    assert rows_of(union_by_position(first_df, second_df), "a", "b") == [(1, 2), (1, 2)]
    with pytest.raises(ValueError, match="1 columns under 2"):
        union_by_position(first_df, second_df.drop("a"))


def test_union_by_name_fills_missing_columns_with_null(spark):
    union_df = union_by_name(
        [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS b")]
    )
    assert rows_of(union_df) == [(None, 3), (1, 2)]


def test_placeholder_rows_preserve_empty_groups(sightings):
    counts_df = (
        with_placeholder_rows(sightings.dropna(), code=["a", "z"])
        .groupBy("code")
        .agg(F.count("row"))
    )
    assert rows_of(counts_df) == [("a", 3), ("z", 0)]


def test_connected_components_finds_chains_stars_pairs_and_isolated_nodes(spark):
    nodes = random.Random(1).sample(range(700), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    paired_nodes = nodes[600:690]
    isolated_nodes = nodes[690:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        *pairs,
    ]
    members = F.sort_array(F.collect_list("node")).alias("members")
    graph = spark.range(700).toDF("node"), create_small_dataframe(
        spark, edges, "node long, other long"
    )
    components_df = connected_components(*graph, members)
    expected = [chain, star, *pairs, *([node] for node in isolated_nodes)]
    assert rows_of(components_df, "node", "members") == sorted(
        (node, sorted(component)) for component in expected for node in component
    )


def test_links_by_shared_value_builds_star_instead_of_clique(spark):
    df = spark.range(1000).selectExpr(
        "id AS node", "IF(id < 999, 'office', 'alone') AS value"
    )
    assert rows_of(links_by_shared_value(df)) == [(node, 0) for node in range(1, 999)]


@pytest.mark.parametrize("accuracy", [2, 20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        "one": [5.0],
        "two": [1.0, 4.0],
        "odd": [rng.random() for _ in range(2001)],
        "even": [rng.expovariate(1) for _ in range(3000)],
        "ties": [1.0] * 500 + [9.0] * 500,
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    expected = sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )
    assert rows_of(exact_median(df, ["key"], "x", accuracy)) == expected


def test_collect_paged_lists_preserves_rows_and_respects_max_length(spark):
    key_expr = "CASE WHEN id < 300 OR id % 7 > 1 THEN 'hot' WHEN id % 7 = 0 THEN 'é' END AS key"
    df = spark.range(-500, 1000, 1, 3).selectExpr(key_expr, "id")
    nested_df = collect_paged_lists(df, "key", F.struct("id"), "id", max_length=50)
    assert nested_df.agg(F.max(F.size("value"))).first()[0] == 50
    assert rows_of(nested_df.select("key", F.inline("value"))) == rows_of(df)


def test_split_and_fold_assignments_depend_only_on_key_and_seed(spark):
    def get_assignments(df, seed):
        return rows_of(
            df.select(
                "id", train_test_split("id", 0.7, seed), fold_number("id", 3, seed)
            )
        )

    df = spark.range(9000)
    assignments = get_assignments(df, seed=1)
    assert assignments == get_assignments(
        df.orderBy(F.desc("id")).repartition(7), seed=1
    )
    assert assignments != get_assignments(df, seed=2)
    counts = Counter((split, fold) for _, split, fold in assignments)
    expected = {
        (split, fold): size
        for split, size in [("train", 2100), ("test", 900)]
        for fold in range(3)
    }
    assert counts == pytest.approx(expected, abs=150)


def test_stratified_sample_weights_sum_to_stratum_size(spark):
    df = spark.range(1003).selectExpr("id", "IF(id < 3, 'small', 'large') AS stratum")
    sample_df = stratified_sample(df, "stratum", "id", size=50, seed=1)
    slot_aggs = F.count_distinct("slot"), F.max("slot")
    totals_df = sample_df.groupBy("stratum").agg(
        F.count_distinct("id"), *slot_aggs, F.sum("weight")
    )
    assert rows_of(totals_df) == [
        ("large", 50, 50, 50, 1000.0),
        ("small", 3, 3, 3, 3.0),
    ]
