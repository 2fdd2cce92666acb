"""Scalability tests for large and skewed data: query plan shape and distribution of hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from rentlake.inputs import Inputs
from rentlake.operators.components import connected_components, links_by_shared_value
from rentlake.operators.fuzzy import NameLookup
from rentlake.operators.joins import (
    hot_keys,
    join_dimension,
    bloom_prefilter,
    salted_join,
    reset_partitioning,
)
from rentlake.operators.keys import max_rows_per_key, filter_new_keys
from rentlake.operators.nesting import collect_paged_lists
from rentlake.plans import (
    curation,
    documents,
    history,
    kpis,
    landing,
    listings,
    market,
    reconciliation,
)
from rentlake.steps.sightings import clean_documents
from rentlake.steps.snapshots import repartition_by_date
from tests.support import (
    assert_same_table,
    recording_plans,
    rows_of,
    find_scans_with_columns,
    settings,
    make_sighting,
    write_tables,
)

ROWS = 60_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster-scale planning by disabling automatic broadcast joins and shuffle partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def lopsided(spark, as_on_a_cluster):
    """Return a skewed DataFrame in which a third of the rows share one code and a sixth have a null code."""
    code_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id) END AS code"
    )
    return spark.range(0, ROWS, 1, 8).selectExpr("id", code_expr, "1 AS day")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    """Return the input column names of each shuffle in a formatted plan."""
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def count_shuffled_rows(node, column):
    """Count the records written by all shuffles that include ``column`` in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan(), column)
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan(), column)
    shuffles_column = (
        node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )
    written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return written + sum(
        count_shuffled_rows(node.children().apply(i), column)
        for i in range(node.children().size())
    )


def test_hot_keys_returns_only_frequent_keys(lopsided):
    assert len(hot_keys(lopsided, ["code"])) == 2
    assert (
        hot_keys(lopsided, ["id"])
        == hot_keys(lopsided.filter("id < 0"), ["code"])
        == []
    )


def test_hot_keys_detects_key_spread_across_merged_sketches(lopsided, monkeypatch):
    expected = set(hot_keys(lopsided, ["code"]))
    monkeypatch.setattr("rentlake.operators.joins.SKETCHES_PER_MERGE", 1)
    assert set(hot_keys(lopsided, ["code"])) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_without_skew(spark, lopsided, how):
    right_df = spark.range(ROWS).selectExpr(
        "IF(id < 2, 'hot', nullif(string(id * 2), '4')) AS code", "id AS partner"
    )
    plain = lopsided.join(right_df, "code", how)
    salted = salted_join(lopsided, right_df, ["code"], how, ["id"])
    assert_same_table(salted.toArrow(), plain.toArrow())
    assert (
        largest_partition_fraction(salted)
        < 0.1
        < 0.3
        < largest_partition_fraction(plain)
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(lopsided):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(lopsided, lopsided, ["code"], "full", ["id"])
    with pytest.raises(ValueError, match="same types"):
        salted_join(
            lopsided,
            lopsided.selectExpr("bigint(day) AS day"),
            ["day"],
            "inner",
            ["id"],
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (1000, False)])
def test_dimension_is_broadcast_only_below_size_limit(
    spark, lopsided, plan_of, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("rentlake.operators.joins.MAX_BROADCAST_BYTES", limit)
    dimension = spark.range(100).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS code", "id AS partner"
    )
    joined = join_dimension(lopsided, dimension, ["code"], "left", ["id"])
    assert ("BroadcastExchange" in plan_of(joined)) == is_broadcast
    assert joined.filter("partner = 0").count() == ROWS // 3
    assert largest_partition_fraction(joined) <= 1 / 8


def test_max_rows_per_key_and_filter_new_keys_avoid_skew(spark, lopsided):
    existing = spark.sql("SELECT 'elsewhere' AS code")
    for result in (
        max_rows_per_key(lopsided, ["code"], "day", ["id"]),
        filter_new_keys(lopsided, existing, "code", ["id"]),
    ):
        assert result.count() == ROWS * 5 // 6
        assert largest_partition_fraction(result) < 0.1


def test_max_rows_per_key_rebalances_single_partition_ties_with_broadcast_enabled(
    spark, lopsided
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100m"}):
        assert (
            largest_partition_fraction(
                max_rows_per_key(
                    lopsided.repartition(2, "day"), ["code"], "day", ["id"]
                )
            )
            < 0.1
        )


def test_max_rows_per_key_drops_outdated_rows_before_shuffle_at_high_cardinality(
    spark, as_on_a_cluster
):
    num_keys = 120_000
    df = spark.range(5 * num_keys).selectExpr(
        "id", "string(id div 5) AS code", "least(id % 5, 3) AS day"
    )
    latest = (
        max_rows_per_key(df, ["code"], "day", ["id"]).groupBy(F.col("id") % 5).count()
    )
    assert rows_of(latest) == [(3, num_keys), (4, num_keys)]
    assert (
        2 * num_keys
        <= count_shuffled_rows(latest._jdf.queryExecution().executedPlan(), "id")
        < 2.03 * num_keys
    )


@pytest.mark.parametrize(("limit", "most"), [(2**20, 0.11), (2**12, 0.3), (0, 1)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, limit, most
):
    monkeypatch.setattr("rentlake.operators.joins.MAX_BROADCAST_BYTES", limit)
    df = spark.range(ROWS).selectExpr("id", "string(id div 2) AS code")
    filtered = bloom_prefilter(df, df.filter("id % 20 = 0"), ["code"], ROWS // 20)
    assert rows_of(filtered.filter("id % 20 < 2")) == rows_of(df.filter("id % 20 < 2"))
    assert filtered.count() <= most * ROWS


def test_large_name_lookup_avoids_skew_on_hot_name(spark, lopsided, monkeypatch):
    monkeypatch.setattr("rentlake.operators.joins.MAX_BROADCAST_BYTES", 0)
    lookup = NameLookup(
        spark.sql("SELECT 1 AS key, 'hut' AS name"), "key", "name", small_entries=0
    )
    matched = lookup.match(lopsided, "code", 1, "match")
    assert rows_of(matched.groupBy("match_id").count()) == [
        (None, ROWS * 2 // 3),
        (1, ROWS // 3),
    ]
    assert largest_partition_fraction(matched) < 0.1


def test_connected_components_merges_large_groups_without_skew(spark, as_on_a_cluster):
    nodes = spark.range(ROWS).toDF("node")
    large_groups = nodes.filter("node < 40000").selectExpr("node", "node % 2 AS value")
    chain = nodes.filter("node BETWEEN 40000 AND 40009").selectExpr(
        "node", "explode(array(node, node + 1)) AS value"
    )
    chain_ends = spark.sql("VALUES (0L, 40000L), (1L, 40010L)")
    edges = links_by_shared_value(large_groups.union(chain).union(chain_ends))
    components = connected_components(nodes, edges, F.count("*").alias("size"))
    assert rows_of(components.groupBy("size").count()) == [
        (1, ROWS - 40_010),
        (40_010, 40_010),
    ]
    assert largest_partition_fraction(components) < 0.1


def test_reset_partitioning_enables_aqe_skew_join_with_aggregate(
    spark, lopsided, plan_of
):
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_thresholds):
        joined = lopsided.join(
            reset_partitioning(lopsided.groupBy("code").count()), "code"
        )
        joined.collect()
    assert "skew=true" in plan_of(joined)


def test_current_listings_prune_columns_and_shuffle_once_after_partial_deduplication(
    spark, sample_data, plan_of
):
    plan = plan_of(
        Inputs(spark, sample_data).city_listings().select("neighborhood_id", "price")
    )
    assert get_shuffled_columns(plan) == [
        ["row_id", "municipality", "neighborhood", "price", "property_code", "date"],
        ["_spelling", "count"],
    ]
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "PushedFilters: [IsNotNull(property_code)]" in plan
    assert "thumbnail" not in plan


def test_reconcile_listings_scans_feed_twice_and_wide_rows_once(spark, sample_data):
    with recording_plans(spark) as plans:
        reconciliation.reconcile_listings(spark, sample_data)
    scans = [scan for scan in find_scans_with_columns(plans) if "listing_rows" in scan]
    assert ["thumbnail" in scan for scan in scans] == [False, True]


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (reconciliation.reconcile_listings_best, 1),
        (reconciliation.reconcile_listings_folded, 1),
        (reconciliation.locate_unmatched_listings, 1),
        (history.listing_survival, 2),
    ],
)
def test_spelling_counts_use_current_listings_without_rescanning_history(
    spark, sample_data, job, passes
):
    with recording_plans(spark) as plans:
        job(spark, sample_data).collect()
    assert (
        sum("listing_rows" in scan for scan in find_scans_with_columns(plans)) == passes
    )


@pytest.mark.parametrize(("years", "is_broadcast"), [(10, True), (10_000, False)])
def test_only_short_series_are_broadcast(
    spark, tmp_path, as_on_a_cluster, plan_of, years, is_broadcast
):
    income = [
        {
            "_id": 1,
            "neigh_name": "Ribera",
            "info": [{"year": year, "rfd": 90.0} for year in range(years)],
        }
    ]
    lookup = [{"_id": "N1", "neighborhood_name": "ribera"}]
    inputs = Inputs(
        spark,
        write_tables(tmp_path, income_docs=income, income_lookup_neighborhood=lookup),
    )
    enriched = inputs.with_income(
        spark.range(3).selectExpr("concat('N', id) AS neighborhood_id")
    )
    assert ("BroadcastExchange" in plan_of(enriched)) == is_broadcast
    assert rows_of(enriched.dropna(subset="rfd"), "neighborhood_id", "rfd") == [
        ("N1", 90.0)
    ]


def test_archive_scan_prunes_unused_nested_fields(spark, sample_data, plan_of):
    assert "thumbnail" not in plan_of(
        documents.flatten_listing_documents(spark, sample_data)
    )


def test_archive_latest_date_scan_does_not_read_full_listings(
    spark, sample_data, plan_of
):
    scans = re.findall(
        "ReadSchema: .*", plan_of(clean_documents(Inputs(spark, sample_data).archive()))
    )
    assert ["thumbnail" in scan for scan in scans] == [True, False]


def test_collect_paged_lists_distributes_hot_key_from_single_partition(
    lopsided, plan_of
):
    nested = collect_paged_lists(
        lopsided.filter("code = 'hot'").coalesce(1),
        "code",
        F.col("id"),
        "id",
        max_length=30,
    )
    assert largest_partition_fraction(nested.select(F.explode("value"))) < 0.1
    assert len(re.findall("hashpartitioning", plan_of(nested))) == 1


def test_repartition_by_date_assigns_more_partitions_to_larger_days(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 16)
    df = spark.range(ROWS).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, -1, id % 100) AS snapshot_date"
    )
    repartitioned = repartition_by_date(df, ROWS)
    partitions_per_day = dict(
        repartitioned.select("snapshot_date", F.spark_partition_id())
        .distinct()
        .groupBy(1)
        .count()
        .collect()
    )
    assert largest_partition_fraction(repartitioned) < 0.1
    assert partitions_per_day.pop(-1) > 4 and max(partitions_per_day.values()) <= 2


@pytest.mark.parametrize(
    "day_sizes",
    [None, [], [("0001-01-01", 3), ("1970-01-01", 0), ("2023-01-01", 1000)]],
)
def test_repartition_by_date_preserves_edge_case_rows_for_any_day_sizes(
    spark, day_sizes
):
    date_expr = (
        "date_from_unix_date(array(0, 1, -719162, NULL)[id % 4]) AS snapshot_date"
    )
    df = spark.range(2000).selectExpr("nullif(id % 7, 0) AS row_id", date_expr, "id")
    assert_same_table(repartition_by_date(df, 2000, day_sizes).toArrow(), df.toArrow())
    assert repartition_by_date(df.filter("id < 0"), 0, day_sizes).isEmpty()


def test_repartition_by_date_balances_ten_years_across_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 300)
    df = spark.range(0, 182_500, 1, 4).selectExpr(
        "id AS row_id", "date_from_unix_date(id % 3650) AS snapshot_date"
    )
    assert largest_partition_fraction(repartition_by_date(df, 182_500)) < 1.1 / 300


def test_landing_scans_feed_twice_and_splits_large_day_without_sampling(
    spark, tmp_path, zones, monkeypatch
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    days = (
        ["2023_01_01"] * 3000
        + ["2023_01_02"] * 600
        + ["2023_01_03"] * 400
        + ["not_a_date"] * 500
    )
    rows = [make_sighting(row_id, "a", day) for row_id, day in enumerate(days)]
    inputs = Inputs(spark, write_tables(tmp_path / "data", listing_rows=rows))
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recording_plans(spark) as plans:
        landing.land_snapshot_rows(
            inputs.feed, inputs.read("snapshot_files"), zones.persistent
        )
    assert [
        "thumbnail" in scan
        for scan in find_scans_with_columns(plans)
        if "listing_rows" in scan
    ] == [False, True]
    assert not any("rangepartitioning" in plan for plan in plans)

    landed = landing.landing_table(zones.persistent).read()
    assert rows_of(landed, "row_id") == [(row_id,) for row_id in range(4000)]
    rows_per_task = (
        landed.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1))
        .groupBy(1)
        .count()
    )
    assert [900 < size < 1100 for _, size in rows_per_task.collect()] == [True] * 4


def test_deduplication_does_not_shuffle_full_listings(spark, sample_data, plan_of):
    plan = plan_of(listings.distinct_listing_rows(spark, sample_data))
    (shuffled_columns,) = get_shuffled_columns(plan)
    assert "thumbnail" in plan and "thumbnail" not in shuffled_columns


def test_listings_as_of_date_prunes_later_landing_partitions(
    spark, awkward_data, zones, plan_of
):
    inputs = Inputs(spark, awkward_data)
    files = zones.persistent.store("snapshot_files", inputs.read("snapshot_files"))
    landing.land_snapshot_rows(inputs.feed, files, zones.persistent)
    plan = plan_of(history.listings_as_of_date(spark, zones.persistent.path))
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ <= 2022-12-31", plan)


def test_unbounded_edit_distance_is_computed_per_spelling_not_per_row(
    spark, sample_data, plan_of
):
    plan = plan_of(curation.unmatched_place_names(spark, sample_data))
    assert plan.index("levenshtein") > plan.rindex("hashpartitioning")


@pytest.mark.parametrize(
    "job",
    [
        kpis.rent_by_income_and_building_age,
        kpis.district_rent_summary,
        market.first_seen_listings_per_day,
        history.time_on_market,
        curation.reconciliation_coverage,
        curation.district_neighborhood_conflicts,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(
    spark, sample_data, plan_of, as_on_a_cluster, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", plan_of(job(spark, sample_data))
    )
