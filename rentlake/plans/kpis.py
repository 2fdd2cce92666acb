"""Dashboard metrics for the current city listings, computed directly from the input tables.

A zone build instead derives most of them from its stored KPI table, using the 'summarize' action.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.numbers import is_finite
from rentlake.inputs import Inputs
from rentlake.operators.lineage import materialize
from rentlake.operators.sampling import DEFAULT_SEED, stratified_sample
from rentlake.operators.stacking import with_placeholder_rows
from rentlake.steps import dashboard
from rentlake.steps.map_cells import CELLS_PER_DEGREE
from rentlake.steps.places import CITY, MAX_EDIT_DISTANCE


def kpi_price_income_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 1: Return each neighbourhood's mean rent and family income index ``rfd``."""
    inputs = Inputs(spark, data_dir)
    return dashboard.aggregate_price_and_income(
        inputs.with_income(inputs.city_listings())
    )


def kpi_price_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 1: Compute the correlation of rent and family income across listings and across neighbourhood means."""
    inputs = Inputs(spark, data_dir)
    return dashboard.compute_price_income_correlation(
        inputs.with_income(inputs.city_listings())
    )


def kpi_new_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 2: Return each neighbourhood's peak day and mean listings per day, excluding days with no listings."""
    return dashboard.aggregate_listings_per_day(Inputs(spark, data_dir).city_listings())


def district_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the city's current rents by district and property type, by district, and citywide."""
    inputs = Inputs(spark, data_dir)
    priced_listings = inputs.current_listings().filter(
        (F.col("municipality") == CITY) & is_finite("price")
    )
    pre_aggregated = priced_listings.groupBy("district", "property_type").agg(
        F.count("*").alias("listings"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    matched = inputs.districts.match(
        pre_aggregated, "district", MAX_EDIT_DISTANCE, "district"
    )

    level = (
        F.when(F.grouping_id() == 0, "type")
        .when(F.grouping_id() == 1, "district")
        .otherwise("city")
    )
    totals = (
        with_placeholder_rows(matched, listings=[0])
        .rollup("district_id", "property_type")
        .agg(
            level.alias("level"),
            F.sum("listings").alias("listings"),
            F.min("min_price").alias("min_price"),
            F.try_divide(F.sum("price_sum"), F.sum("listings")).alias("mean_price"),
            F.max("max_price").alias("max_price"),
        )
    )
    # The placeholder row only ensures that the city total exists when there are no listings.
    return totals.filter("listings > 0 OR level = 'city'").select(
        "level",
        "district_id",
        "property_type",
        "listings",
        "min_price",
        "mean_price",
        "max_price",
    )


def rent_map_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate city listings into map cells with their mean rent, mean income and most common neighbourhood.

    Out-of-range coordinates and the (0, 0) placeholder are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return dashboard.aggregate_by_map_cell(
        inputs.with_income(inputs.city_listings()), cells_per_degree
    )


def rent_by_income_and_building_age(
    spark: SparkSession,
    data_dir: str,
    income_step: int = dashboard.INCOME_BAND_WIDTH,
    age_step: int = dashboard.AGE_BAND_WIDTH,
) -> DataFrame:
    """Compute mean rent by neighbourhood income band and building-age band. Unknown values form a separate band."""
    inputs = Inputs(spark, data_dir)
    return dashboard.aggregate_rent_by_bands(
        inputs.with_series(inputs.city_listings()), income_step, age_step
    )


def sample_listings_for_plots(
    spark: SparkSession,
    data_dir: str,
    per_neighborhood: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a random sample for scatter plots, stratified by neighbourhood and weighted to population totals."""
    columns = ["_id", "price", "size"]
    listings = (
        Inputs(spark, data_dir)
        .city_listings()
        .withColumnRenamed("property_code", "_id")
    )
    population = materialize(listings.select("neighborhood_id", *columns))
    sample = stratified_sample(
        population, "neighborhood_id", "_id", per_neighborhood, seed
    )
    return sample.select("neighborhood_id", "slot", "weight", *columns)
