"""Jobs that build the exploitation zone tables for the dashboard and the price model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.inputs import Inputs
from rentlake.operators.keys import filter_newer_rows, anti_join
from rentlake.operators.lineage import materialize
from rentlake.sources.database import Database
from rentlake.sources.zones import Zones, get_or_create_zones
from rentlake.steps.places import with_normalized_place_names, with_neighborhood
from rentlake.steps.series import select_kpi_columns
from rentlake.steps.sightings import (
    RECENCY_COLUMNS,
    get_valid_sightings,
    get_latest_sightings,
)
from rentlake.steps.snapshots import filter_rows_by_files, with_arrival_flag

KPI_TABLE = "kpi1_2"
MODEL_TABLE = "model_table"

_LATEST_SIGHTINGS = "latest_sightings"
_APPLIED_FILES = "applied_files"
_KPI_INPUTS = [
    "property_code",
    *RECENCY_COLUMNS,
    "price",
    "municipality",
    "district",
    "neighborhood",
    "latitude",
    "longitude",
]


def neighborhood_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs, years and mean values of each neighbourhood's matched income and building-age documents."""
    inputs = Inputs(spark, data_dir)
    neighborhoods = inputs.read("income_lookup_neighborhood").selectExpr(
        "_id AS neighborhood_id"
    )
    income_columns = "income_id", "income_year AS income_years", "rfd"
    building_age_columns = "building_id", "building_year AS building_years", "mean_age"
    return inputs.with_series(neighborhoods).selectExpr(
        "neighborhood_id", *income_columns, *building_age_columns
    )


def publish_kpi_table(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish each current city listing with its neighbourhood's mean family income and mean building age.

    Overwrites the table in the exploitation zone, or in ``database`` if one is given.
    """
    inputs = Inputs(spark, data_dir)
    kpi_rows = select_kpi_columns(
        inputs.with_series(with_normalized_place_names(inputs.city_listings()))
    )
    if database is None:
        return get_or_create_zones(spark, zones).exploitation.store(KPI_TABLE, kpi_rows)
    # Materialize first so that the database connection limit does not cap upstream parallelism.
    kpi_rows = materialize(kpi_rows)
    database.overwrite(KPI_TABLE, kpi_rows)
    return kpi_rows


def build_model_table(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Store each current city listing's attributes with its neighbourhood's yearly income and building age.

    Existing rows are replaced by ``_id``, and properties that no longer qualify are removed.
    """
    return get_or_create_zones(spark, zones).exploitation.store(
        MODEL_TABLE, Inputs(spark, data_dir).model_table()
    )


def refresh_kpi_table(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    since: date = date(2023, 3, 1),
) -> DataFrame:
    """Incrementally merge unprocessed files into the KPI table and return the change type for each property.

    The first run bootstraps the table from files that arrived before ``since``; files with an unknown arrival time
    count as new. Later runs use the log of applied files, so late-arriving files are never missed and files that have
    grown are reprocessed.

    With a landing table, only data appended since the last run is scanned for new files. An external feed has no
    commit log, so three of its columns are scanned in full. Listings are read only from the new files.
    """
    inputs = Inputs(spark, data_dir)
    zones = get_or_create_zones(spark, zones)
    applied_files = zones.formatted.table(_APPLIED_FILES)
    landing = inputs.landing_table
    progress = {"landed_version": landing.version() if landing else 0}
    recent = (
        landing.appended_after(applied_files.progress().get("landed_version", 0))
        if landing
        else inputs.feed
    )
    file_aggs = F.count("*").alias("listings"), F.max("row_id").alias("last_row_id")
    files = materialize(recent.groupBy("folder", "file_name").agg(*file_aggs))
    if not applied_files.exists():
        initial_files = (
            with_arrival_flag(files, inputs.read("snapshot_files"), before=since)
            .filter("arrived")
            .drop("arrived")
        )
        merge_into_kpi_table(
            get_valid_sightings(filter_rows_by_files(inputs.feed, initial_files)),
            inputs,
            zones,
        )
        applied_files.append(initial_files)

    new_files = anti_join(files, applied_files.read(), files.columns)
    before = zones.exploitation.read(KPI_TABLE).select(
        "_id", F.lit(True).alias("was_listed")
    )
    updates = merge_into_kpi_table(
        get_valid_sightings(filter_rows_by_files(inputs.feed, new_files)), inputs, zones
    )
    applied_files.append(new_files, progress)
    after = zones.exploitation.read(KPI_TABLE)
    change_type = (
        F.when(F.col("was_listed").isNull(), "added")
        .when(F.col("neighborhood_id").isNull(), "removed")
        .when(F.col("won"), "updated")
        .otherwise("kept")
    )
    return (
        after.join(
            updates.selectExpr("property_code AS _id", "true AS won"), "_id", "left"
        )
        .join(before, "_id", "full")
        .select(
            "_id",
            change_type.alias("change"),
            "date",
            "neighborhood_id",
            "price",
            "rfd",
            "mean_age",
        )
    )


def merge_into_kpi_table(batch: DataFrame, inputs: Inputs, zones: Zones) -> DataFrame:
    """Merge a batch of sightings into the KPI table and return those that are now the latest for their property.

    A state table in the formatted zone holds each property's latest sighting, even if it has no KPI row, so that a
    late-arriving file cannot reinsert a removed property. Older sightings are not read, and only changes are written.
    The KPI table is written before the state table: if the job fails in between, a retry reapplies the same sightings
    idempotently.
    """
    state_table = zones.formatted.table(_LATEST_SIGHTINGS)
    kpi_table = zones.exploitation.table(KPI_TABLE)
    keys = ["property_code"]
    latest = get_latest_sightings(batch.select(*_KPI_INPUTS))
    if state_table.exists():
        batch = materialize(latest)
        latest = filter_newer_rows(
            batch, state_table.read_keys(batch, *keys), keys, RECENCY_COLUMNS
        ).drop("displaced")
    updates = materialize(
        with_neighborhood(latest, inputs.neighborhoods, seen_in=batch)
    )

    in_city = F.col("neighborhood_id").isNotNull()
    kpi_rows = select_kpi_columns(
        inputs.with_series(with_normalized_place_names(updates.filter(in_city)))
    )
    if state_table.exists():
        kpi_table.upsert(
            kpi_rows,
            ["_id"],
            deleted=updates.filter(~in_city).selectExpr("property_code AS _id"),
        )
    else:
        kpi_table.replace(kpi_rows)
    state_table.upsert(updates.select(*_KPI_INPUTS), keys)
    return updates
