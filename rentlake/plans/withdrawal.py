"""Rollback of snapshot folders found to be invalid after loading."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.inputs import Inputs
from rentlake.operators.joins import join_dimension
from rentlake.operators.lineage import materialize
from rentlake.plans.exploitation import KPI_TABLE
from rentlake.sources.zones import Zone, Zones, get_or_create_zones
from rentlake.steps.places import in_city, with_normalized_place_names
from rentlake.steps.series import select_kpi_columns
from rentlake.steps.sightings import get_valid_sightings, get_latest_sightings
from rentlake.steps.snapshots import build_folder_inventory

log = logging.getLogger(__name__)

HISTORY = "feed_history"
WITHDRAWN = "withdrawn_listings"
TAKEN_SIGHTINGS = "taken_sightings"


def withdraw_snapshot_folders(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Remove ``folders`` from the history table, repair downstream tables, and return the affected properties.

    ``folders`` defaults to those with multiple Parquet files. On the first run, the history, latest-sighting and KPI
    tables are bootstrapped from the full feed. A property whose latest sighting is withdrawn falls back to its latest
    remaining one, or is deleted if none remains; other properties are unchanged. Every step is idempotent, and the
    sightings table that identifies the affected properties is written last, so rerunning completes an interrupted run.
    """
    inputs = Inputs(spark, data_dir)
    zones = get_or_create_zones(spark, zones)
    sightings_table = zones.formatted.table(TAKEN_SIGHTINGS)
    kpi_table = zones.exploitation.table(KPI_TABLE)
    if not sightings_table.exists():
        latest_sightings = materialize(
            get_latest_sightings(
                get_valid_sightings(zones.persistent.store(HISTORY, inputs.feed))
            )
        )
        kpi_table.replace(_build_kpi_rows(latest_sightings, inputs))
        sightings_table.replace(latest_sightings)
    if folders is None:
        ambiguous_folders = build_folder_inventory(
            inputs.read("snapshot_files"), inputs.feed
        ).filter("parquet_files > 1")
        folders = [folder for (folder,) in ambiguous_folders.select("folder").collect()]

    remaining = get_valid_sightings(_move_to_quarantine(zones.persistent, folders))
    withdrawn = sightings_table.read().filter(F.col("folder").isin(list(folders)))
    join_keys = ["property_code"]
    affected = materialize(
        withdrawn.selectExpr("property_code", "row_id AS withdrawn_row_id")
    )
    fallbacks = materialize(
        get_latest_sightings(
            join_dimension(remaining, affected, join_keys, "left_semi", ["row_id"])
        )
    )
    prev_kpis = kpi_table.read()
    updated_kpis = materialize(_build_kpi_rows(fallbacks, inputs))
    if not affected.isEmpty():
        deleted_ids = affected.selectExpr("property_code AS _id").join(
            updated_kpis, "_id", "left_anti"
        )
        kpi_table.upsert(updated_kpis, ["_id"], deleted=deleted_ids)
        sightings_table.upsert(
            fallbacks,
            join_keys,
            deleted=affected.join(fallbacks, join_keys, "left_anti"),
        )
    return (
        affected.join(
            fallbacks.select(*join_keys, "row_id", "date", "price"), join_keys, "left"
        )
        .withColumnRenamed("property_code", "_id")
        .join(
            prev_kpis.selectExpr("_id", "neighborhood_id AS neighborhood_id_before"),
            "_id",
            "left",
        )
        .join(updated_kpis.select("_id", "neighborhood_id"), "_id", "left")
    )


def _move_to_quarantine(zone: Zone, folders: Sequence[str]) -> DataFrame:
    """Quarantine the rows from ``folders`` without rewriting the history table, and return the remaining history."""
    history_table = zone.table(HISTORY)
    withdrawn_rows = history_table.read().filter(F.col("folder").isin(list(folders)))
    folder_counts = materialize(withdrawn_rows.groupBy("folder").count())
    if row_counts := dict(folder_counts.collect()):
        zone.table(WITHDRAWN).upsert(withdrawn_rows, ["row_id"])
        history_table.upsert(withdrawn_rows.limit(0), ["folder"], deleted=folder_counts)
        log.warning(
            "Withdrew folders with these rows: %s. They are kept in %s/%s.",
            row_counts,
            zone.path,
            WITHDRAWN,
        )
    return history_table.read()


def _build_kpi_rows(latest_sightings: DataFrame, inputs: Inputs) -> DataFrame:
    return select_kpi_columns(
        inputs.with_series(
            with_normalized_place_names(
                in_city(
                    latest_sightings, inputs.neighborhoods, seen_in=latest_sightings
                )
            )
        )
    )
