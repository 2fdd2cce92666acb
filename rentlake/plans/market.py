"""Reports on supply and rent trends by city neighbourhood over the full listing history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.numbers import is_finite, is_finite_positive
from rentlake.inputs import Inputs
from rentlake.operators.joins import salted_join, reset_partitioning
from rentlake.operators.keys import first_row_per_key
from rentlake.operators.lineage import materialize
from rentlake.operators.median import exact_median
from rentlake.operators.nearby import COORDINATE_COLUMNS, find_nearest_points
from rentlake.steps.map_cells import CELL_COLUMNS, with_map_cell
from rentlake.steps.places import CITY
from rentlake.steps.sightings import (
    RECENCY_COLUMNS,
    get_latest_monthly_sightings,
    with_folder_date,
)

# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% beyond that.
_SKETCH_SIZE_LOG2 = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def first_seen_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-seen properties per neighbourhood and snapshot date, with a rolling seven-day total.

    Each neighbourhood's series covers all snapshot dates; dates without new listings are zero-filled.
    """
    inputs = Inputs(spark, data_dir)
    first_sightings = inputs.in_city(
        first_row_per_key(inputs.sightings(), ["property_code"], RECENCY_COLUMNS)
    )
    daily_counts = first_sightings.groupBy("neighborhood_id", "date").count()
    # Like the snapshot date array, this map is bounded at one entry per calendar day.
    counts_by_date = F.map_from_entries(F.collect_list(F.struct("date", "count")))
    series = daily_counts.groupBy("neighborhood_id").agg(counts_by_date.alias("counts"))

    snapshot_dates = with_folder_date(inputs.feed.select("folder").distinct()).agg(
        F.collect_set("date")
    )
    date_spine = series.withColumn("days", snapshot_dates.scalar()).withColumn(
        "date", F.explode("days")
    )
    zero_filled = date_spine.select(
        "neighborhood_id",
        "date",
        F.zeroifnull(F.col("counts")[F.col("date")]).alias("new_listings"),
    )
    week_window = (
        Window.partitionBy("neighborhood_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return zero_filled.withColumn(
        "last_7_days", F.sum("new_listings").over(week_window)
    )


def monthly_rent_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median rent per square metre by neighbourhood and month, and its month-over-month ratio.

    Sightings are deduplicated to the latest per property and month.
    """
    inputs = Inputs(spark, data_dir)
    monthly_sightings = get_latest_monthly_sightings(inputs.sightings())
    valid_sightings = inputs.in_city(
        monthly_sightings.filter(
            is_finite_positive("price") & is_finite_positive("size")
        )
    )
    rents = materialize(
        valid_sightings.selectExpr(
            "neighborhood_id", "month", "price / size AS rent_m2"
        )
    )
    medians = exact_median(rents, ["neighborhood_id", "month"], "rent_m2")

    window = Window.partitionBy("neighborhood_id").orderBy("month")
    prev_median = F.when(
        F.lag("month").over(window) == F.add_months("month", -1),
        F.lag("median").over(window),
    )
    ratios = medians.withColumn("month_ratio", F.try_divide("median", prev_median))
    return ratios.withColumnsRenamed({"count": "listings", "median": "median_rent_m2"})


def like_for_like_rent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent changes by neighbourhood and month for properties also listed in the previous month.

    A median is sensitive to changes in the property mix, so each property is compared with itself, using its latest
    sighting in each month. ``month_ratio`` is the geometric mean of the current-to-previous rent ratios.
    """
    inputs = Inputs(spark, data_dir)
    window = Window.partitionBy("property_code").orderBy("month")
    priced_sightings = get_latest_monthly_sightings(inputs.sightings()).filter(
        is_finite_positive("price")
    )
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    price_pairs = priced_sightings.withColumn(
        "price_before", F.when(is_consecutive_month, F.lag("price").over(window))
    )

    price = F.col("price")
    prev_price = F.col("price_before")
    monthly_groups = inputs.in_city(price_pairs.dropna(subset="price_before")).groupBy(
        "neighborhood_id", "month"
    )
    return monthly_groups.agg(
        F.count("*").alias("properties"),
        F.count_if(price < prev_price).alias("cheaper"),
        F.count_if(price > prev_price).alias("dearer"),
        F.exp(F.avg(F.log(price) - F.log(prev_price))).alias("month_ratio"),
    )


def comparable_rents(
    spark: SparkSession, data_dir: str, count: int = 5, max_metres: int = 1000
) -> DataFrame:
    """Estimate each current city listing's rent from the nearest priced listings with the same room count.

    ``estimate`` is the listing's size times the median rent per square metre of its ``comparables``. A listing needs a
    room count, a size and valid coordinates; its own price is optional.
    """
    city_listings = (
        Inputs(spark, data_dir).current_listings().filter(F.col("municipality") == CITY)
    )
    join_keys = ["rooms", *COORDINATE_COLUMNS]
    valid_listings = (
        with_map_cell(city_listings)
        .dropna(subset=["rooms", *CELL_COLUMNS])
        .filter(is_finite_positive("size"))
    )
    listings = materialize(
        valid_listings.selectExpr("property_code AS _id", "price", "size", *join_keys)
    )
    candidates = listings.filter(is_finite_positive("price")).selectExpr(
        "_id", "price / size AS rate", *join_keys
    )

    # Listings with the same join keys share a search. Fetch one extra neighbour, as one may be the listing itself.
    neighbor_groups = find_nearest_points(
        listings, candidates, ["rooms"], "_id", count + 1, max_metres
    ).groupBy(*join_keys)
    neighbors = neighbor_groups.agg(
        F.sort_array(
            F.collect_list(F.struct("metres", "point._id", "point.rate"))
        ).alias("around")
    )
    comparables = F.slice(
        F.filter(
            F.coalesce("around", F.array()),
            lambda neighbor: neighbor["_id"] != F.col("_id"),
        ),
        1,
        count,
    )
    joined = salted_join(
        listings, reset_partitioning(neighbors), join_keys, "left", ["_id"]
    ).withColumn("others", comparables)
    lower_median, upper_median = (
        f"get(sort_array(others.rate), int((size(others) - {offset}) DIV 2))"
        for offset in (1, 0)
    )
    return joined.selectExpr(
        "_id",
        "price",
        "others._id AS comparables",
        "array_max(others.metres) AS farthest_m",
        f"size * ({lower_median} + {upper_median}) / 2 AS estimate",
    )


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct property count per neighbourhood, by month and over the full history (period 'all').

    The total merges the monthly sketches, so the sightings are scanned once and never shuffled. A theta sketch
    depends only on the set of property codes, so duplicates and row order do not affect the estimate.
    """
    inputs = Inputs(spark, data_dir)
    sightings = inputs.in_city(inputs.sightings())
    # Hash the property code first, because the sketch ignores empty strings.
    code_sketch = F.theta_sketch_agg(F.xxhash64("property_code"), _SKETCH_SIZE_LOG2)
    monthly_sketches = sightings.groupBy(
        "neighborhood_id", F.trunc("date", "month").alias("month")
    ).agg(F.count("*").alias("sightings"), code_sketch.alias("codes"))
    period_sketches = monthly_sketches.withColumn(
        "period", F.expr("explode(array(left(string(month), 7), 'all'))")
    )
    return period_sketches.groupBy("neighborhood_id", "period").agg(
        F.sum("sightings").alias("sightings"),
        F.theta_sketch_estimate(F.theta_union_agg("codes", _SKETCH_SIZE_LOG2)).alias(
            "properties"
        ),
    )


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate asking rent percentiles per neighbourhood over all sightings, using a quantile sketch."""
    inputs = Inputs(spark, data_dir)
    priced_sightings = inputs.in_city(inputs.feed.filter(is_finite("price")))
    quantiles = F.percentile_approx(
        "price", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    price_stats = priced_sightings.groupBy("neighborhood_id").agg(
        F.count("*").alias("sightings"), quantiles.alias("prices")
    )
    exploded_quantiles = F.inline(F.arrays_zip(F.lit(list(percents)), "prices")).alias(
        "percent", "price"
    )
    return price_stats.select("*", exploded_quantiles).select(
        "neighborhood_id", "percent", "sightings", "price"
    )
