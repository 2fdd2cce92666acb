"""Input tables and the base views shared by most jobs."""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.fuzzy import NameLookup
from rentlake.operators.lineage import materialize
from rentlake.operators.stacking import union_by_name
from rentlake.schemas import prune_listing_schema
from rentlake.session import run_concurrently
from rentlake.sources.tables import PARQUET, Format, Table
from rentlake.sources.zones import Zone
from rentlake.steps import places
from rentlake.steps.series import (
    INCOME,
    STATISTICS,
    Statistic,
    select_model_columns,
    select_best_match_series,
)
from rentlake.steps.sightings import get_valid_sightings, get_latest_sightings

# Listing tables: the flat daily feed, the same feed loaded from snapshot folders, and the older nested archive.
FEED = "listing_rows"
LANDED_LISTINGS = "landed_listings"
ARCHIVE = "listing_docs"


class Inputs:
    """Reader for the tables in ``data_dir``. Each table is pinned to its state at first read.

    Views are lazy, so a job scans only the columns it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str, storage: Format = PARQUET):
        self.zone = Zone(spark, data_dir, storage)
        self._tables: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.zone.read(name)
        return self._tables[name]

    @cached_property
    def landing_table(self) -> Table | None:
        """The landed listings table, or None if it does not exist or the zone has a feed table."""
        table = self.zone.table(LANDED_LISTINGS)
        return table if not self.zone.has(FEED) and table.exists() else None

    @cached_property
    def feed(self) -> DataFrame:
        """The listing feed, falling back to the landed listings if there is no feed table."""
        return self.read(LANDED_LISTINGS if self.landing_table else FEED)

    def archive(self, fields: Iterable[str] | None = None) -> DataFrame:
        """Read the listing archive, pruning the nested listing schema to ``fields`` if given."""
        archive_df = self.read(ARCHIVE)
        return (
            archive_df
            if fields is None
            else self.zone.read(
                ARCHIVE, prune_listing_schema(archive_df.schema, fields)
            )
        )

    def typed(self, statistic: Statistic) -> DataFrame:
        return statistic.typed(self.read(statistic.input_table))

    def district_lookup(self) -> DataFrame:
        return places.merge_districts(
            self.read("income_lookup_district"), self.read("rent_lookup_district")
        )

    def neighborhood_lookup(self) -> DataFrame:
        lookup_dfs = self.read("income_lookup_neighborhood"), self.read(
            "rent_lookup_neighborhood"
        )
        return places.merge_neighborhoods(*lookup_dfs)

    @cached_property
    def districts(self) -> NameLookup:
        return places.build_district_name_lookup(self.district_lookup())

    @cached_property
    def neighborhoods(self) -> NameLookup:
        return places.build_neighborhood_name_lookup(
            self.read("income_lookup_neighborhood")
        )

    def sightings(self) -> DataFrame:
        """Return feed rows with a property code and a valid date."""
        return get_valid_sightings(self.feed)

    def current_listings(self) -> DataFrame:
        """Return the latest sighting for each property."""
        return get_latest_sightings(self.sightings())

    def stored_current_listings(self, *columns: str) -> DataFrame:
        """Materialize the given ``columns`` of the current listings for jobs that read them more than once."""
        return materialize(self.current_listings().select(*columns))

    def in_city(self, feed_df: DataFrame) -> DataFrame:
        """Filter ``feed_df`` to known city neighbourhoods and add ``neighborhood_id``."""
        return places.in_city(feed_df, self.neighborhoods, seen_in=self.feed)

    def city_listings(self) -> DataFrame:
        """Return the current listings in known city neighbourhoods."""
        return self.in_city(self.current_listings())

    def with_series(
        self, df: DataFrame, statistics: Sequence[Statistic] = STATISTICS
    ) -> DataFrame:
        """Left join the income and building-age series to ``df`` on ``neighborhood_id``."""
        typed_dfs = run_concurrently(
            self.zone.spark, (partial(self.typed, stat) for stat in statistics)
        )
        series_df = union_by_name(
            stat.series(typed_df, "neigh_name")
            for stat, typed_df in zip(statistics, typed_dfs)
        )
        best_match_df = select_best_match_series(
            places.match_documents_to_neighborhoods(series_df, self.neighborhoods),
            statistics,
        )
        return self.neighborhoods.attach(
            df, best_match_df, "neighborhood_id", made_of=series_df
        )

    def with_income(self, df: DataFrame) -> DataFrame:
        return self.with_series(df, [INCOME])

    def model_table(self, *extra_columns: str) -> DataFrame:
        """Build the price model's input table, including ``extra_columns`` from the listings."""
        return select_model_columns(
            self.with_series(self.city_listings()), *extra_columns
        )
