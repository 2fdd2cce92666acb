"""Jobs that resolve place names in documents and listings to canonical ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.statistics import most_frequent
from rentlake.functions.text import fold_name, normalize_name
from rentlake.inputs import Inputs
from rentlake.operators.casting import cast_to_schema
from rentlake.operators.fuzzy import NameLookup
from rentlake.operators.joins import salted_join, reset_partitioning
from rentlake.operators.lineage import materialize
from rentlake.schemas import LISTING
from rentlake.session import run_concurrently
from rentlake.sources.zones import Zones, get_or_create_zones
from rentlake.steps.map_cells import CELL_COLUMNS, CELLS_PER_DEGREE, with_map_cell
from rentlake.steps.places import (
    CITY,
    MAX_EDIT_DISTANCE,
    match_documents_to_places,
    match_listings_to_places,
    with_neighborhood,
)
from rentlake.steps.series import BUILDING_AGE, INCOME, Statistic
from rentlake.steps.sightings import clean_listings, with_folder_date


def reconcile_income(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Store each income document with the ids of all districts and neighbourhoods that fuzzy-match by name."""
    return _reconcile_documents(
        Inputs(spark, data_dir), get_or_create_zones(spark, zones), INCOME
    )


def reconcile_building_ages(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Store each building-age document with the ids of all districts and neighbourhoods that fuzzy-match by name."""
    return _reconcile_documents(
        Inputs(spark, data_dir), get_or_create_zones(spark, zones), BUILDING_AGE
    )


def reconcile_listings(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Store each property's latest sightings, with one row per matching district and neighbourhood pair."""
    inputs = Inputs(spark, data_dir)

    def materialize_latest_listings() -> DataFrame:
        return materialize(
            cast_to_schema(clean_listings(with_folder_date(inputs.feed)), LISTING)
        )

    # Check the lookup sizes while the listings are being materialized.
    size_checks = (
        lambda: inputs.districts.is_small,
        lambda: inputs.neighborhoods.is_small,
    )
    listings, *_ = run_concurrently(spark, [materialize_latest_listings, *size_checks])
    reconciled = match_listings_to_places(
        listings, inputs.districts, inputs.neighborhoods, "all", seen_in=listings
    )
    stored = get_or_create_zones(spark, zones).formatted.store(
        "listings_reconciled", reconciled
    )
    id_columns = ["district_id", "neighborhood_id"]
    return stored.select(
        "row_id", *id_columns, "_id", "date", "district_name", "neighborhood_name"
    )


def reconcile_listings_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's best district and neighbourhood match, by edit distance to the advertised names."""
    inputs = Inputs(spark, data_dir)
    listings = inputs.stored_current_listings(
        "property_code", "row_id", "district", "neighborhood"
    )
    return match_listings_to_places(
        listings, inputs.districts, inputs.neighborhoods, "best", listings
    ).selectExpr(
        "property_code AS _id",
        "row_id",
        "district_id",
        "district_distance",
        "neighborhood_id",
        "neighborhood_distance",
    )


def reconcile_listings_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each property to a neighbourhood, ignoring case, accents and surrounding spaces in both names.

    ``default_id`` is the match under default normalization, so the two ids differ where folding changes the result.
    """
    inputs = Inputs(spark, data_dir)
    folded_lookup = NameLookup(
        inputs.read("income_lookup_neighborhood"),
        "_id",
        fold_name("neighborhood_name"),
        fold_name,
    )
    listings = current_listings = inputs.stored_current_listings(
        "property_code", "neighborhood"
    )
    for prefix, lookup in {
        "neighborhood": folded_lookup,
        "default": inputs.neighborhoods,
    }.items():
        listings = lookup.match(
            listings,
            "neighborhood",
            MAX_EDIT_DISTANCE,
            prefix,
            seen_in=current_listings,
        )
    return listings.selectExpr(
        "property_code AS _id",
        "neighborhood_id",
        "neighborhood_distance AS distance",
        "default_id",
    )


def reconcile_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property with all streets that fuzzy-match its address up to the first comma.

    The street lookup grows with the listings, so matching uses an exact blocked join instead of comparing all pairs.
    """
    inputs = Inputs(spark, data_dir)
    street = normalize_name(F.substring_index("address", ",", 1)).alias("street")
    addresses = materialize(inputs.current_listings().select("property_code", street))
    street_lookup = NameLookup(inputs.read("street_lookup"), "street_id", "street_name")
    matched = street_lookup.match(
        addresses, "street", MAX_EDIT_DISTANCE, "street", "all"
    )
    return matched.selectExpr(
        "property_code AS _id", "street_id", "street_distance AS distance"
    )


def locate_unmatched_listings(
    spark: SparkSession, data_dir: str, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Suggest a neighbourhood from coordinates for each current city listing that has no match by name.

    The suggestion is the most frequent neighbourhood among matched listings in the same map cell, with ties broken by
    lowest id. ``votes`` and ``vote_share`` indicate confidence. All three are null if the listing has no valid
    coordinates or its cell has no matched listings.
    """
    inputs = Inputs(spark, data_dir)
    current_listings = inputs.stored_current_listings(
        "property_code", "municipality", "neighborhood", "latitude", "longitude"
    )
    city_listings = current_listings.filter(F.col("municipality") == CITY)
    enriched = with_map_cell(
        with_neighborhood(city_listings, inputs.neighborhoods, seen_in=city_listings),
        cells_per_degree,
    )
    listings = materialize(
        enriched.selectExpr(
            "property_code AS _id", "neighborhood", "neighborhood_id", *CELL_COLUMNS
        )
    )

    group_keys = [*CELL_COLUMNS, "neighborhood_id"]
    vote_counts = listings.dropna(subset=group_keys).groupBy(*group_keys).count()
    suggestions = vote_counts.groupBy(*CELL_COLUMNS).agg(
        most_frequent("neighborhood_id", by="count").alias("suggested_id"),
        F.max("count").alias("votes"),
        (F.max("count") / F.sum("count")).alias("vote_share"),
    )
    joined = salted_join(
        listings.filter("neighborhood_id IS NULL"),
        reset_partitioning(suggestions),
        CELL_COLUMNS,
        "left",
        ["_id"],
    )
    return joined.select("_id", "neighborhood", "suggested_id", "votes", "vote_share")


def _reconcile_documents(
    inputs: Inputs, zones: Zones, statistic: Statistic
) -> DataFrame:
    documents = statistic.typed(inputs.read(statistic.input_table).distinct())
    reconciled = match_documents_to_places(
        documents, inputs.districts, inputs.neighborhoods
    )
    stored = zones.formatted.store(statistic.reconciled_table, reconciled)
    return stored.select(
        "source_id", "district_id", "neighborhood_id", "district_name", "neigh_name"
    )
