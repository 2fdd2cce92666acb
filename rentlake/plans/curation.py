"""Data quality reports on matched, unmatched and ambiguous names, for maintainers of the place lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.statistics import most_frequent
from rentlake.functions.text import fold_name, normalize_name
from rentlake.inputs import Inputs
from rentlake.operators.components import connected_components, links_by_shared_value
from rentlake.operators.fuzzy import NameLookup
from rentlake.operators.lineage import materialize
from rentlake.operators.one_edit import one_edit_patterns
from rentlake.operators.stacking import union_by_name, with_placeholder_rows
from rentlake.plans.reconciliation import reconcile_listings_best
from rentlake.steps.places import CITY, MAX_EDIT_DISTANCE, MAX_DOCUMENT_EDIT_DISTANCE

_LEVELS = ["district", "neighborhood"]


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district and neighbourhood spelling in the feed with its normalized and accent-folded forms."""
    names = (
        Inputs(spark, data_dir).feed.unpivot([], _LEVELS, "level", "raw_name").dropna()
    )
    name_counts = names.groupBy("level", "raw_name").agg(
        F.count("*").alias("sightings")
    )
    normalized_columns = normalize_name("raw_name").alias("normalized"), fold_name(
        "raw_name"
    ).alias("folded")
    return name_counts.select("level", "raw_name", *normalized_columns, "sightings")


def reconciliation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per source and level that have a null name or match zero, one or multiple lookup entries."""
    inputs = Inputs(spark, data_dir)
    sources = {"listings": inputs.feed.select(*_LEVELS)} | {
        source: inputs.read(f"{source}_docs")
        .distinct()
        .select("district_name", "neigh_name")
        .toDF(*_LEVELS)
        for source in ("income", "building_age")
    }
    records = union_by_name(
        names.withColumn("source", F.lit(source)) for source, names in sources.items()
    )

    def compute_coverage(
        level: str, lookup: NameLookup, max_document_distance: int
    ) -> DataFrame:
        spellings = records.groupBy("source", level).count()
        matched_df = lookup.match(
            spellings,
            level,
            max(MAX_EDIT_DISTANCE, max_document_distance),
            "match",
            "all",
        )
        threshold = F.when(F.col("source") == "listings", MAX_EDIT_DISTANCE).otherwise(
            max_document_distance
        )
        match_counts = matched_df.groupBy("source", level, "count").agg(
            F.count_if(F.col("match_distance") <= threshold).alias("matches")
        )
        totals = _build_conditional_sums(
            records="true",
            null_names=f"{level} IS NULL",
            unmatched=f"{level} IS NOT NULL AND matches = 0",
            single="matches = 1",
            ambiguous="matches > 1",
        )
        all_sources_df = with_placeholder_rows(match_counts, source=list(sources))
        return all_sources_df.groupBy("source", F.lit(level).alias("level")).agg(
            *totals
        )

    district_coverage = compute_coverage(
        "district", inputs.districts, MAX_EDIT_DISTANCE
    )
    return district_coverage.union(
        compute_coverage(
            "neighborhood", inputs.neighborhoods, MAX_DOCUMENT_EDIT_DISTANCE
        )
    )


def match_rates_by_threshold(
    spark: SparkSession, data_dir: str, highest: int = 5
) -> DataFrame:
    """Count the sightings matching zero, one or multiple neighbourhoods at each edit distance up to ``highest``.

    Only city sightings with a neighbourhood name are counted. The report shows the trade-off in choosing a threshold:
    a higher one tolerates more typos but produces more false matches for short names.
    """
    inputs = Inputs(spark, data_dir)
    thresholds = list(range(highest + 1))
    city_df = inputs.feed.filter(
        (F.col("municipality") == CITY) & F.col("neighborhood").isNotNull()
    )
    matched_df = inputs.neighborhoods.match(
        city_df.groupBy("neighborhood").count(), "neighborhood", highest, "match", "all"
    )
    match_counts = (
        matched_df.withColumn("threshold", F.explode(F.lit(thresholds)))
        .groupBy("neighborhood", "count", "threshold")
        .agg(F.expr("count_if(match_distance <= threshold) AS matches"))
    )
    totals = _build_conditional_sums(
        sightings="true",
        unmatched="matches = 0",
        single="matches = 1",
        ambiguous="matches > 1",
    )
    return (
        with_placeholder_rows(match_counts, threshold=thresholds)
        .groupBy("threshold")
        .agg(*totals)
    )


def unmatched_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's unmatched neighbourhood spellings with their counts and the closest lookup entry."""
    inputs = Inputs(spark, data_dir)
    city_df = inputs.feed.filter(
        (F.col("municipality") == CITY) & F.col("neighborhood").isNotNull()
    )
    name_counts = city_df.groupBy(normalize_name("neighborhood").alias("name")).agg(
        F.count("*").alias("sightings"),
        F.count_distinct("property_code").alias("properties"),
    )
    unmatched_df = inputs.neighborhoods.match(
        name_counts, "name", MAX_EDIT_DISTANCE, "match"
    ).filter("match_id IS NULL")
    nearest_df = inputs.neighborhoods.nearest(unmatched_df, "name", "nearest")
    return nearest_df.selectExpr(
        "name", "sightings", "properties", "nearest_id", "nearest_distance AS distance"
    )


def lookup_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of lookup entries whose names are within the match threshold of each other."""
    inputs = Inputs(spark, data_dir)
    collisions_by_level = {
        "district": inputs.districts.collisions(MAX_EDIT_DISTANCE),
        "neighborhood": inputs.neighborhoods.collisions(MAX_DOCUMENT_EDIT_DISTANCE),
        "street": NameLookup(
            inputs.read("street_lookup"), "street_id", "street_name"
        ).collisions(MAX_EDIT_DISTANCE),
    }
    ids = F.col("id").cast("string"), F.col("other_id").cast("string")
    sorted_ids = F.least(*ids).alias("first_id"), F.greatest(*ids).alias("second_id")
    return union_by_name(
        pairs.select(F.lit(level).alias("level"), *sorted_ids, "distance")
        for level, pairs in collisions_by_level.items()
    )


def district_neighborhood_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (district, neighbourhood) pairs in the listings that conflict with the district lookup.

    ``listed_in`` holds the districts that do list the neighbourhood. Districts with a null member list are skipped.
    """
    districts = (
        Inputs(spark, data_dir)
        .district_lookup()
        .selectExpr("_id AS district_id", "neighborhood_id AS members")
    )
    memberships = districts.select(
        "district_id", F.explode("members").alias("neighborhood_id")
    )
    parent_districts = memberships.groupBy("neighborhood_id").agg(
        F.sort_array(F.collect_set("district_id")).alias("listed_in")
    )

    key_columns = ["district_id", "neighborhood_id"]
    pair_counts = (
        reconcile_listings_best(spark, data_dir)
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .count()
    )
    joined_df = pair_counts.join(
        districts.dropna(subset="members"), "district_id", "left_semi"
    ).join(parent_districts, key_columns[1], "left")
    report_df = joined_df.selectExpr(
        *key_columns, "count AS properties", "coalesce(listed_in, array()) AS listed_in"
    )
    return report_df.filter("NOT array_contains(listed_in, district_id)")


def compare_lookup_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties that would keep, change, gain or lose their neighbourhood match under the rent lookup."""
    inputs = Inputs(spark, data_dir)
    spellings = inputs.current_listings().groupBy("neighborhood").count()
    rent_lookup = NameLookup(
        inputs.read("rent_lookup_neighborhood"), "_id", "ne_n", normalize_name
    )
    income_matched_df = inputs.neighborhoods.match(
        spellings, "neighborhood", MAX_EDIT_DISTANCE, "income"
    )
    matched_df = rent_lookup.match(
        income_matched_df, "neighborhood", MAX_EDIT_DISTANCE, "rent"
    )

    income_id = F.col("income_id")
    rent_id = F.col("rent_id")
    outcome = (
        F.when(income_id == rent_id, "same")
        .when(income_id != rent_id, "moved")
        .when(rent_id.isNotNull(), "gained")
        .when(income_id.isNotNull(), "lost")
        .otherwise("unmatched")
    )
    return matched_df.groupBy(income_id, rent_id).agg(
        F.sum("count").alias("properties"), outcome.alias("outcome")
    )


def cluster_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbourhood spellings without a lookup, using each cluster's most frequent spelling as canonical.

    A cluster is a connected component of the graph that links spellings one edit apart.
    """
    raw_counts = (
        Inputs(spark, data_dir)
        .feed.dropna(subset="neighborhood")
        .groupBy("neighborhood")
        .count()
    )
    normalized_counts = raw_counts.groupBy(
        normalize_name("neighborhood").alias("spelling")
    ).agg(F.sum("count").alias("sightings"))
    # Use hashes as node IDs, since a spelling can be pages of pasted text.
    spellings = materialize(
        normalized_counts.withColumn("node", F.unhex(F.md5("spelling")))
    )
    # Each character explodes into two patterns, so use more partitions than the input size would suggest.
    repartitioned_df = spellings.repartition(
        spark.sparkContext.defaultParallelism, "node"
    )
    edges = links_by_shared_value(
        materialize(one_edit_patterns(repartitioned_df, "node", "spelling"))
    )

    canonical = most_frequent("spelling", by="sightings").alias("canonical")
    clustered_df = connected_components(
        spellings, edges, canonical, F.count("*").alias("cluster_size")
    )
    return clustered_df.select("spelling", "sightings", "canonical", "cluster_size")


def _build_conditional_sums(**conditions: str) -> list[Column]:
    """Build one aggregate per keyword that sums ``count`` over the rows matching its SQL condition."""
    return [
        F.expr(f"zeroifnull(sum(count) FILTER (WHERE {condition})) AS {name}")
        for name, condition in conditions.items()
    ]
