"""Dashboard metrics, computed from the KPI table or from any listings DataFrame with the required columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import bin_lower_bound, finite_or_null, is_finite
from rentlake.functions.statistics import most_frequent, correlation
from rentlake.operators.stacking import union_by_name
from rentlake.steps.map_cells import CELL_COLUMNS, CELLS_PER_DEGREE, with_map_cell

# Band widths, in income index points and years of building age respectively.
INCOME_BAND_WIDTH = 25
AGE_BAND_WIDTH = 20


def aggregate_price_and_income(listings: DataFrame) -> DataFrame:
    """Return the mean rent and family income index ``rfd`` for each neighbourhood."""
    price = finite_or_null("price")
    return listings.groupBy("neighborhood_id").agg(
        F.count("*").alias("listings"),
        F.count(price).alias("priced"),
        F.avg(price).alias("mean_price"),
        F.any_value("rfd").alias("rfd"),
    )


def compute_price_income_correlation(listings: DataFrame) -> DataFrame:
    """Compute the correlation between rent and family income, over individual listings and neighbourhood means."""
    valid_df = listings.filter(is_finite("price") & is_finite("rfd"))
    neighborhood_means = valid_df.groupBy("neighborhood_id", "rfd").agg(
        F.avg("price").alias("price")
    )
    agg_exprs = F.count("*").alias("pairs"), correlation(
        F.col("price"), F.col("rfd")
    ).alias("correlation")
    dfs_by_level = {"listing": valid_df, "neighborhood": neighborhood_means}
    return union_by_name(
        df.agg(F.lit(level).alias("level"), *agg_exprs)
        for level, df in dfs_by_level.items()
    )


def aggregate_listings_per_day(listings: DataFrame) -> DataFrame:
    """Compute each neighbourhood's mean daily listing count and peak day, excluding days without listings."""
    daily_counts = listings.groupBy("neighborhood_id", "date").count()
    return daily_counts.groupBy("neighborhood_id").agg(
        F.sum("count").alias("listings"),
        F.count("*").alias("active_days"),
        F.avg("count").alias("mean_per_day"),
        most_frequent("date", by="count").alias("peak_day"),
        F.max("count").alias("peak_listings"),
    )


def aggregate_by_map_cell(
    listings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the mean rent, mean income and most frequent neighbourhood of each non-empty map cell."""
    price = finite_or_null("price")
    income = finite_or_null("rfd")
    geolocated_df = with_map_cell(listings, cells_per_degree).dropna(
        subset=CELL_COLUMNS
    )
    partial_aggregates = geolocated_df.groupBy(*CELL_COLUMNS, "neighborhood_id").agg(
        F.count("*").alias("count"),
        F.count(price).alias("priced"),
        F.sum(price).alias("price_sum"),
        F.count(income).alias("with_income"),
        F.sum(income).alias("income_sum"),
    )
    return partial_aggregates.groupBy(*CELL_COLUMNS).agg(
        F.sum("count").alias("listings"),
        F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("mean_price"),
        F.try_divide(F.sum("income_sum"), F.sum("with_income")).alias("mean_rfd"),
        most_frequent("neighborhood_id", by="count").alias("main_neighborhood_id"),
    )


def aggregate_rent_by_bands(
    listings: DataFrame,
    income_width: int = INCOME_BAND_WIDTH,
    age_width: int = AGE_BAND_WIDTH,
) -> DataFrame:
    """Compute rent statistics by income band and building-age band, for listings with a finite price."""
    bands = bin_lower_bound("rfd", income_width).alias("income_band"), bin_lower_bound(
        "mean_age", age_width
    ).alias("age_band")
    priced_df = listings.filter(is_finite("price"))
    return priced_df.groupBy(*bands).agg(
        F.count("*").alias("listings"),
        F.count_distinct("neighborhood_id").alias("neighborhoods"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("price_stddev"),
    )
