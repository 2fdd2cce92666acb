"""Jobs that build entire zones as a sequence of actions. Each action reads the tables written by earlier ones."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.inputs import ARCHIVE, FEED, LANDED_LISTINGS, Inputs
from rentlake.modeling.evaluation import (
    calibration_bins,
    rank_features,
    with_test_predictions,
)
from rentlake.modeling.features import with_features
from rentlake.modeling.training import (
    PREDICTIONS,
    predictions,
    split_features,
    train_and_save,
)
from rentlake.operators.casting import cast_to_schema
from rentlake.operators.keys import top_n_per_key
from rentlake.operators.stacking import union_by_name, with_placeholder_rows
from rentlake.plans.building_ages import prepare_building_ages
from rentlake.plans.exploitation import KPI_TABLE, MODEL_TABLE
from rentlake.plans.landing import land_snapshot_rows
from rentlake.session import run_concurrently
from rentlake.sources.database import Database
from rentlake.sources.tables import ManifestLog
from rentlake.sources.zones import Zone, Zones, get_or_create_zones
from rentlake.steps import dashboard, places
from rentlake.steps.series import (
    STATISTICS,
    select_kpi_columns,
    select_model_columns,
    select_best_match_series,
)
from rentlake.steps.sightings import (
    clean_documents,
    clean_listings,
    get_load_order_columns,
    with_doc_no,
    with_folder_date,
)

log = logging.getLogger(__name__)

FORMATTING_ACTIONS = ("merge-lookups", "fix-types", "drop-duplicates", "reconcile")
PUBLISHING_ACTIONS = (*FORMATTING_ACTIONS, "publish")
ALL_ACTIONS = (*PUBLISHING_ACTIONS, "summarize", "train-model", "predict")

_LOOKUPS = [
    f"{source}_lookup_{level}"
    for source in ("income", "rent")
    for level in ("district", "neighborhood")
]

type _Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class ZoneBuild:
    """Pipeline of actions from the persistent zone to the exploitation zone.

    ``listings`` names the source table in the persistent zone, which holds either nested documents or flat feed rows.
    If ``database`` is set, the KPI table is also published there. Each action fully overwrites its output tables, so
    it is always safe to rerun. Errors propagate to the caller.
    """

    zones: Zones
    listings: str = ARCHIVE
    database: Database | None = None

    def run(self, *actions: str) -> list[str]:
        """Run the actions in the given order and return the names of the tables written."""
        stages = [(action, *self._stage(action)) for action in actions]
        written_tables = {}
        for action, zone, build_tables in stages:
            tables = build_tables()
            zone.store_all(tables)
            if self.database and KPI_TABLE in tables:
                self.database.overwrite(KPI_TABLE, zone.read(KPI_TABLE))
            log.info("Action %s wrote %s to %s.", action, ", ".join(tables), zone.path)
            written_tables |= tables
        return list(written_tables)

    def run_to_completion(self, run_name: str, *actions: str) -> None:
        """Start or resume ``run_name``, skipping completed ``actions`` and recording progress after each one."""
        formatted_zone = self.zones.formatted
        run_log = ManifestLog(
            formatted_zone.spark, f"{formatted_zone.path}/_runs/{run_name}"
        )
        for action in actions:
            manifest = run_log.current()
            completed = manifest.get("completed", [])
            if action in completed:
                log.info("Run %s has completed %s already.", run_name, action)
            else:
                self.run(action)
                run_log.publish(manifest, completed=[*completed, action])

    @cached_property
    def _is_nested(self) -> bool:
        return "value" in self.zones.persistent.read(self.listings).columns

    def _stage(self, action: str) -> tuple[Zone, Callable[[], _Tables]]:
        stages = {
            "merge-lookups": (self.zones.formatted, self._merged_lookups),
            "fix-types": (self.zones.formatted, self._typed_tables),
            "drop-duplicates": (self.zones.formatted, self._distinct_tables),
            "reconcile": (self.zones.formatted, self._reconciled_tables),
            "publish": (self.zones.exploitation, self._published_tables),
            "summarize": (self.zones.exploitation, self._dashboard_figures),
            "train-model": (self.zones.exploitation, self._train_model),
            "predict": (self.zones.exploitation, self._predictions),
        }
        if action not in stages:
            raise ValueError(
                f"Unknown action {action!r}; choose from {', '.join(stages)}."
            )
        return stages[action]

    def _merged_lookups(self) -> _Tables:
        zone = self.zones.persistent
        inputs = Inputs(zone.spark, zone.path, zone.storage)
        return {
            "district_lookup": cast_to_schema(
                inputs.district_lookup(), schemas.DISTRICT_LOOKUP
            ),
            "neighborhood_lookup": cast_to_schema(
                inputs.neighborhood_lookup(), schemas.NEIGHBORHOOD_LOOKUP
            ),
        }

    def _typed_tables(self) -> _Tables:
        read = self.zones.persistent.read
        tables = {
            statistic.name: statistic.typed(read(statistic.input_table))
            for statistic in STATISTICS
        }
        listings = read(self.listings)
        if self._is_nested:
            return tables | {
                "listing_documents": cast_to_schema(
                    with_doc_no(listings), schemas.LISTING_DOCUMENT
                )
            }
        return tables | {
            "listing_sightings": cast_to_schema(
                with_folder_date(listings), schemas.LISTING
            )
        }

    def _distinct_tables(self) -> _Tables:
        read = self.zones.formatted.read
        tables = {
            statistic.name: read(statistic.name).distinct() for statistic in STATISTICS
        }
        if self._is_nested:
            return tables | {
                "listings_cleaned": clean_documents(read("listing_documents"))
            }
        return tables | {"listings_cleaned": clean_listings(read("listing_sightings"))}

    def _reconciled_tables(self) -> _Tables:
        read = self.zones.formatted.read
        lookups = places.build_district_name_lookup(
            read("district_lookup")
        ), places.build_neighborhood_name_lookup(read("neighborhood_lookup"))
        tables = {
            statistic.reconciled_table: places.match_documents_to_places(
                read(statistic.name), *lookups
            )
            for statistic in STATISTICS
        }
        listings = read("listings_cleaned")
        return tables | {
            "listings_reconciled": places.match_listings_to_places(
                listings, *lookups, "all", seen_in=listings
            )
        }

    def _published_tables(self) -> _Tables:
        read = self.zones.formatted.read
        # Ties and ambiguous matches leave several rows per property. Keep the closest match of the last-loaded row.
        listings = read("listings_reconciled")
        match_columns = ["neighborhood_distance", "neighborhood_id"]
        best_matches = top_n_per_key(
            listings,
            ["_id"],
            [
                *map(F.desc, get_load_order_columns(listings)),
                *map(F.asc, match_columns),
            ],
            1,
            "rank",
        )
        city_listings = best_matches.filter(
            (F.col("municipality") == places.CITY)
            & F.col("neighborhood_id").isNotNull()
        )

        series = union_by_name(
            statistic.series(read(statistic.reconciled_table), *match_columns)
            for statistic in STATISTICS
        )
        lookup = places.build_neighborhood_name_lookup(read("neighborhood_lookup"))
        best_series = select_best_match_series(series, STATISTICS)
        enriched_df = lookup.attach(
            city_listings.withColumnRenamed("_id", "property_code"),
            best_series,
            "neighborhood_id",
            series,
        )
        return {
            KPI_TABLE: select_kpi_columns(enriched_df),
            MODEL_TABLE: select_model_columns(enriched_df),
        }

    def _dashboard_figures(self) -> _Tables:
        listings = self.zones.exploitation.read(KPI_TABLE)
        return {
            "kpi_price_income_by_neighborhood": dashboard.aggregate_price_and_income(
                listings
            ),
            "kpi_price_income_correlation": dashboard.compute_price_income_correlation(
                listings
            ),
            "kpi_new_listings_per_day": dashboard.aggregate_listings_per_day(listings),
            "rent_map_grid": dashboard.aggregate_by_map_cell(listings),
            "rent_by_income_and_building_age": dashboard.aggregate_rent_by_bands(
                listings
            ),
        }

    def _train_model(self) -> _Tables:
        """Train and save the price model, and return the tables for its feature importance and calibration plots."""
        zone = self.zones.exploitation
        features = split_features(zone.read(MODEL_TABLE))
        model = train_and_save(features, zone)
        return {
            "feature_importances": rank_features(zone.spark, model),
            "calibration_bins": calibration_bins(
                with_test_predictions(features, model)
            ),
        }

    def _predictions(self) -> _Tables:
        zone = self.zones.exploitation
        return {PREDICTIONS: predictions(with_features(zone.read(MODEL_TABLE)), zone)}


def run_formatting_actions(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    actions: Sequence[str] = FORMATTING_ACTIONS,
) -> DataFrame:
    """Build the formatted zone from the archive, with ``data_dir`` as the persistent zone; return row counts per table.

    For the reconciled tables, ``unmatched`` counts the rows with no matching neighbourhood.
    """
    if unknown := [action for action in actions if action not in FORMATTING_ACTIONS]:
        raise ValueError(
            f"Unknown action {unknown[0]!r}; choose from {', '.join(FORMATTING_ACTIONS)}."
        )
    zones = _with_persistent_zone(spark, data_dir, zones)
    table_names = ZoneBuild(zones).run(*actions)

    reconciled_tables = [name for name in table_names if name.endswith("_reconciled")]
    flagged_df = union_by_name(
        zones.formatted.read(name).select(
            F.lit(name).alias("table_name"),
            (
                F.col("neighborhood_id").isNull()
                if name in reconciled_tables
                else F.lit(False)
            ).alias("is_unmatched"),
        )
        for name in table_names
    )
    unmatched_count = F.when(
        F.col("table_name").isin(reconciled_tables), F.count_if("is_unmatched")
    )
    by_table = with_placeholder_rows(flagged_df, table_name=table_names).groupBy(
        "table_name"
    )
    return by_table.agg(
        F.count("is_unmatched").alias("row_count"), unmatched_count.alias("unmatched")
    )


def publish_from_archive(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Build the formatted zone and both exploitation tables from the nested archive, and return the KPI table."""
    zones = _with_persistent_zone(spark, data_dir, zones)
    ZoneBuild(zones, ARCHIVE).run(*PUBLISHING_ACTIONS)
    return zones.exploitation.read(KPI_TABLE)


def publish_from_feed(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    run_name: str = "feed",
) -> DataFrame:
    """Build both exploitation tables from the flat feed, resuming the run ``run_name``, and return the KPI table.

    Rerunning a completed run writes nothing. Use a new ``run_name`` for each delivery, such as its date.
    """
    zones = _with_persistent_zone(spark, data_dir, zones)
    ZoneBuild(zones, FEED).run_to_completion(run_name, *PUBLISHING_ACTIONS)
    return zones.exploitation.read(KPI_TABLE)


def rebuild_all_zones(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Rebuild all three zones from the raw snapshot rows and building lines, and return the KPI table's metrics."""
    inputs, zones = Inputs(spark, data_dir), get_or_create_zones(spark, zones)
    load_tasks = [
        lambda: land_snapshot_rows(
            inputs.feed, inputs.read("snapshot_files"), zones.persistent
        ),
        lambda: prepare_building_ages(spark, data_dir, zones),
        lambda: zones.persistent.store_all(
            {name: inputs.read(name) for name in ("income_docs", *_LOOKUPS)}
        ),
    ]
    run_concurrently(spark, load_tasks)
    ZoneBuild(zones, LANDED_LISTINGS).run(*PUBLISHING_ACTIONS)
    kpi_df = zones.exploitation.read(KPI_TABLE)
    return kpi_df.select(
        "_id", "date", "neighborhood_id", "price", "rfd", "building_year", "mean_age"
    )


def _with_persistent_zone(
    spark: SparkSession, data_dir: str, zones: Zones | None
) -> Zones:
    return replace(get_or_create_zones(spark, zones), persistent=Zone(spark, data_dir))
