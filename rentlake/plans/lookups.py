"""Jobs that merge the income and rent lookup tables for districts and neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from rentlake.inputs import Inputs
from rentlake.operators.stacking import union_by_position
from rentlake.sources.zones import Zone, Zones, get_or_create_zones


def merge_district_lookup(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Upsert the districts present in both lookups, each with the union of its neighbourhood ids."""
    table = get_or_create_zones(spark, zones).formatted.table("district_lookup")
    return table.upsert_most(Inputs(spark, data_dir).district_lookup(), ["_id"]).read()


def merge_neighborhood_lookup(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Upsert every neighbourhood in the income lookup, with names from the rent lookup where available."""
    table = get_or_create_zones(spark, zones).formatted.table("neighborhood_lookup")
    return table.upsert_most(
        Inputs(spark, data_dir).neighborhood_lookup(), ["_id"]
    ).read()


def stack_lookups_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both neighbourhood lookups by column position, using the income lookup's column names.

    Raises an error if the lookups have different column counts.
    """
    read_table = Zone(spark, data_dir).read_as_stored
    return union_by_position(
        read_table("income_lookup_neighborhood"), read_table("rent_lookup_neighborhood")
    )
