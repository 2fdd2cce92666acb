"""Jobs that ingest the yearly building-age files into the persistent zone."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.inputs import Inputs
from rentlake.operators.lineage import materialize
from rentlake.session import run_concurrently
from rentlake.sources.building_csv import (
    PLACE_COLUMNS,
    parse_building_lines,
    read_building_records,
)
from rentlake.sources.tables import JSON
from rentlake.sources.zones import Zone, Zones, get_or_create_zones
from rentlake.steps.building_ages import (
    NAMES_YEAR,
    YEARS,
    build_age_documents,
    upsert_yearly_means,
    extract_place_names,
    aggregate_records,
    compute_yearly_means,
)
from rentlake.steps.series import BUILDING_AGE

log = logging.getLogger(__name__)

BUILDING_RECORDS = "building_records"
REJECTED_LINES = "rejected_building_lines"


def load_building_files(
    spark: SparkSession,
    folder: str,
    zones: Zones | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Load the yearly CSV files in ``folder`` into a typed table, quarantining invalid lines.

    The year is taken from the file name prefix; the year field in each line is not trusted.
    """
    zone = get_or_create_zones(spark, zones).persistent
    records = read_building_records(spark, folder, years)
    valid_df = records.filter("reason IS NULL").select("year", *PLACE_COLUMNS, "age")
    rejected_df = aggregate_records(records.filter("reason IS NOT NULL"))
    run_concurrently(
        spark,
        [
            partial(zone.store, BUILDING_RECORDS, valid_df),
            partial(_quarantine_rejected_lines, rejected_df, zone),
        ],
    )
    return zone.read(BUILDING_RECORDS)


def prepare_building_ages(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    years: Sequence[int] = YEARS,
    names_year: int = NAMES_YEAR,
    fill: float | None = 0.0,
) -> DataFrame:
    """Write one JSON document of yearly mean building ages per neighbourhood, and return one row per yearly entry.

    Every series covers all ``years``, with ``fill`` for years without data. Place names come from ``names_year``.
    """
    read_records = partial(
        parse_building_lines, Inputs(spark, data_dir).read("building_lines")
    )
    return _prepare(
        read_records,
        get_or_create_zones(spark, zones).persistent,
        years,
        names_year,
        fill,
    )


def prepare_building_files(
    spark: SparkSession,
    folder: str,
    zones: Zones | None = None,
    years: Sequence[int] = YEARS,
    names_year: int = NAMES_YEAR,
    fill: float | None = 0.0,
) -> DataFrame:
    """Write building-age documents directly from the CSV files in ``folder``, and return one row per yearly entry."""
    read_records = partial(read_building_records, spark, folder)
    return _prepare(
        read_records,
        get_or_create_zones(spark, zones).persistent,
        years,
        names_year,
        fill,
    )


def extend_building_age_series(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    years: Sequence[int] = YEARS,
    names_year: int = NAMES_YEAR,
) -> DataFrame:
    """Upsert newly delivered ``years`` into the building-age documents, and return each entry with its ``origin``."""
    inputs = Inputs(spark, data_dir)
    zone = get_or_create_zones(spark, zones).persistent
    lines = inputs.read("building_lines")
    yearly_means = materialize(
        compute_yearly_means(aggregate_records(parse_building_lines(lines, years)))
    )
    place_names = extract_place_names(parse_building_lines(lines, [names_year]))

    table = zone.table(BUILDING_AGE.input_table, JSON)
    existing_df = (
        table.read() if table.exists() else inputs.read(BUILDING_AGE.input_table)
    )
    entries = (
        table.replace(upsert_yearly_means(existing_df, yearly_means, place_names))
        .read()
        .select("_id", F.inline("info"))
    )
    tagged_df = entries.join(
        yearly_means.selectExpr("_id", "year", "'new' AS origin"),
        ["_id", "year"],
        "left",
    )
    return tagged_df.fillna("stored", "origin")


def _prepare(
    read_records: Callable[[Sequence[int]], DataFrame],
    zone: Zone,
    years: Sequence[int],
    names_year: int,
    fill: float | None,
) -> DataFrame:
    # The means and the quarantine table share these aggregates; materialize them so each line is parsed only once.
    aggregated_df = materialize(aggregate_records(read_records(years)))
    documents = build_age_documents(
        compute_yearly_means(aggregated_df),
        extract_place_names(read_records([names_year])),
        years,
        fill,
    )
    table = zone.table(BUILDING_AGE.input_table, JSON)
    run_concurrently(
        zone.spark,
        [
            partial(table.replace, documents),
            partial(_quarantine_rejected_lines, aggregated_df, zone),
        ],
    )
    return table.read().select(
        "_id", F.inline("info"), "neigh_name", "district_id", "district_name"
    )


def _quarantine_rejected_lines(tallies: DataFrame, zone: Zone) -> None:
    """Write rejected lines to the quarantine table and log the count per rejection reason."""
    rejected_df = tallies.filter("reason IS NOT NULL").select(
        "file_name", "line", "reason", "occurrences"
    )
    if counts := dict(
        zone.store(REJECTED_LINES, rejected_df)
        .groupBy("reason")
        .sum("occurrences")
        .collect()
    ):
        log.warning(
            "Rejected building lines: %s. They are kept in %s/%s.",
            counts,
            zone.path,
            REJECTED_LINES,
        )
