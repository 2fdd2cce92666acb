"""Jobs that derive each property's history from the daily snapshots.

Sightings are deduplicated to one per property and day before any window function is applied. This bounds each window
partition by the number of days, regardless of skew in the property codes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.numbers import finite_or_null, is_finite
from rentlake.inputs import Inputs
from rentlake.operators.components import connected_components, links_by_shared_value
from rentlake.operators.lineage import materialize
from rentlake.steps.places import in_city
from rentlake.steps.sightings import RECENCY_COLUMNS, get_daily_prices, with_folder_date
from rentlake.steps.snapshots import with_arrival_flag

# A listing is considered off the market once it has not been seen for more than this many days.
MAX_GAP_DAYS = 14


def listings_as_of_date(
    spark: SparkSession, data_dir: str, day: date = date(2022, 12, 31)
) -> DataFrame:
    """Return each property's latest sighting as known at the end of ``day``.

    ``revised`` flags sightings that have since been superseded by a late-arriving file dated on or before ``day``.
    """
    inputs = Inputs(spark, data_dir)
    sightings = inputs.sightings().filter(F.col("date") <= day)
    flagged = with_arrival_flag(
        sightings, inputs.read("snapshot_files"), before=day + timedelta(days=1)
    )
    sighting = F.struct(*RECENCY_COLUMNS, "price")
    latest = flagged.groupBy(F.col("property_code").alias("_id")).agg(
        F.max(F.when(F.col("arrived"), sighting)).alias("known"),
        F.max(sighting).alias("final"),
    )
    return latest.filter(F.col("known").isNotNull()).selectExpr(
        "_id",
        "known.row_id",
        "known.date",
        "known.price",
        "known.row_id != final.row_id AS revised",
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's asking price history as numbered versions with validity dates (SCD Type 2)."""
    prices = get_daily_prices(
        Inputs(spark, data_dir).sightings().filter(is_finite("price"))
    )
    property_window = Window.partitionBy("property_code").orderBy("date")
    lagged_prices = prices.withColumn(
        "previous_price", F.lag("price").over(property_window)
    )
    version = (
        F.count_if(~F.col("price").eqNullSafe(F.col("previous_price")))
        .over(property_window)
        .cast("int")
    )
    versions = (
        lagged_prices.withColumn("version", version)
        .groupBy("property_code", "version")
        .agg(
            F.min("price").alias("price"),
            F.min_by("previous_price", "date").alias("previous_price"),
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_seen"),
            F.count("*").alias("days_seen"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("property_code").orderBy("version")
    )
    return versions.withColumn("valid_to", valid_to).selectExpr(
        "property_code AS _id",
        "version",
        "price",
        "previous_price",
        "valid_from",
        "last_seen",
        "valid_to",
        "days_seen",
    )


def snapshot_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties added, removed or repriced in each daily snapshot relative to the previous snapshot."""
    property_window = Window.partitionBy("property_code").orderBy("date")
    prices = get_daily_prices(Inputs(spark, data_dir).sightings()).withColumn(
        "price", finite_or_null("price")
    )
    lagged_prices = prices.withColumns(
        {
            "seen_before": F.lag("date").over(property_window),
            "asked_before": F.lag("price").over(property_window),
        }
    )
    cohorts = lagged_prices.groupBy("date", "seen_before").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("price") < F.col("asked_before")).alias("cheaper"),
        F.count_if(F.col("price") > F.col("asked_before")).alias("dearer"),
    )
    # For each date, only the most recently seen cohort can have been in the previous snapshot.
    daily_counts = cohorts.groupBy("date").agg(
        F.sum("size").alias("listed"),
        F.max(F.struct("seen_before", "size", "cheaper", "dearer")).alias("recent"),
    )

    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("date")
    lagged_counts = daily_counts.withColumns(
        {
            "previous_date": F.lag("date").over(date_window),
            "listed_before": F.lag("listed", default=0).over(date_window),
        }
    )
    retained_count, price_decreases, price_increases = (
        F.when(
            F.col("recent.seen_before") == F.col("previous_date"), F.col("recent")[name]
        ).otherwise(0)
        for name in ("size", "cheaper", "dearer")
    )
    return lagged_counts.select(
        "date",
        "previous_date",
        "listed",
        (F.col("listed") - retained_count).alias("appeared"),
        (F.col("listed_before") - retained_count).alias("disappeared"),
        price_decreases.alias("cheaper"),
        price_increases.alias("dearer"),
    )


def time_on_market(
    spark: SparkSession, data_dir: str, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return each property's listing periods. A gap in sightings of more than ``max_gap_days`` ends a period."""
    inputs = Inputs(spark, data_dir)
    folders = inputs.feed.dropna(subset="property_code").select("folder").distinct()
    return _build_listing_periods(
        inputs.sightings(), with_folder_date(folders), max_gap_days
    )


def listing_survival(
    spark: SparkSession, data_dir: str, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Estimate the share of listings ``still_listed`` after each number of days on the market, per neighbourhood.

    Averaging only completed periods underestimates duration, since long periods tend to still be open. This uses the
    Kaplan-Meier estimator, where open periods are right-censored: ``at_risk`` for their observed duration but never
    ``ended``. Each period is attributed to the property's current neighbourhood.
    """
    inputs = Inputs(spark, data_dir)
    current = inputs.stored_current_listings(
        "property_code", "date", "municipality", "neighborhood"
    )
    city_listings = in_city(current, inputs.neighborhoods, seen_in=current)
    property_neighborhoods = city_listings.selectExpr(
        "property_code AS _id", "neighborhood_id"
    )
    periods = _build_listing_periods(inputs.sightings(), current, max_gap_days).join(
        property_neighborhoods, "_id"
    )
    durations = periods.groupBy("neighborhood_id", "days_listed").agg(
        F.count("*").alias("spells"), F.count_if(~F.col("still_open")).alias("ended")
    )
    window = Window.partitionBy("neighborhood_id")
    risk_table = durations.withColumn(
        "at_risk", F.sum("spells").over(window.orderBy(F.desc("days_listed")))
    )
    survival_rate = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("days_listed")
    )
    return risk_table.select(
        "neighborhood_id",
        "days_listed",
        "at_risk",
        "ended",
        survival_rate.alias("still_listed"),
    )


def link_relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the property codes that refer to the same property, using the lowest code as the group ID.

    Groups are the connected components of codes linked by a shared agency reference or thumbnail.
    """
    match_columns = ["external_reference", "thumbnail"]
    listings = Inputs(spark, data_dir).feed.selectExpr(
        "property_code AS node", *match_columns
    )
    distinct_listings = materialize(listings.dropna(subset="node").distinct())
    match_values = distinct_listings.unpivot(
        "node", match_columns, "kind", "text"
    ).filter(F.col("text") != "")
    edges = links_by_shared_value(
        match_values.select("node", F.concat_ws(":", "text", "kind").alias("value"))
    )

    group_aggs = F.min("node").alias("group_code"), F.count("*").alias("group_size")
    components = connected_components(
        distinct_listings.select("node").distinct(), edges, *group_aggs
    )
    return components.selectExpr("node AS property_code", "group_code", "group_size")


def _build_listing_periods(
    sightings: DataFrame, snapshot_dates: DataFrame, max_gap_days: int
) -> DataFrame:
    """Sessionize ``sightings`` into listing periods, flagging those open on the last ``date`` in ``snapshot_dates``."""
    property_window = Window.partitionBy("_id").orderBy("date")
    property_dates = sightings.selectExpr("property_code AS _id", "date").distinct()
    gaps = property_dates.withColumn(
        "gap", F.datediff("date", F.lag("date").over(property_window))
    )
    periods = (
        gaps.withColumn(
            "spell", F.count_if(F.col("gap") > max_gap_days).over(property_window)
        )
        .groupBy("_id", "spell")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").alias("days_seen"),
        )
    )
    latest_date = snapshot_dates.agg(F.max("date")).scalar()
    return periods.select(
        "_id",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("days_listed"),
        "days_seen",
        (F.datediff(latest_date, "last_day") <= max_gap_days).alias("still_open"),
    )
