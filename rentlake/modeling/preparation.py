"""Reports on the model's input data: categorical encoding, train/test split, feature ranges and row attrition."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.functions.numbers import finite_or_null, is_finite, is_finite_positive
from rentlake.functions.statistics import (
    correlation,
    error_metrics,
    has_multiple_values,
)
from rentlake.inputs import Inputs
from rentlake.modeling.features import (
    CATEGORICAL_FEATURES,
    BOOLEAN_FEATURES,
    INDEX_COLUMNS,
    NUMERIC_FEATURES,
    cast_flags_to_string,
    fit_encoding,
    with_features,
)
from rentlake.modeling.training import BACKTEST_CUTOFF, TRAIN_SHARE
from rentlake.operators.lineage import materialize
from rentlake.operators.sampling import DEFAULT_SEED, train_test_split
from rentlake.operators.stacking import with_placeholder_rows
from rentlake.steps.places import CITY, with_neighborhood
from rentlake.steps.series import select_model_columns
from rentlake.steps.sightings import with_folder_date

log = logging.getLogger(__name__)

# Possible outcomes for a raw listing row, in evaluation order.
FATES = [
    "no_code",
    "no_day",
    "superseded",
    "other_municipality",
    "no_neighborhood",
    "no_income",
    "no_building_age",
    "missing_feature",
    "no_price",
    "usable",
]


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label indices of the eight categorical features, assigned by descending frequency, then by label."""
    listings = cast_flags_to_string(Inputs(spark, data_dir).city_listings())
    label_counts = (
        listings.unpivot([], CATEGORICAL_FEATURES, "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("count"), "label")
    )
    return label_counts.select(
        "column_name",
        "label",
        (rank - 1).alias("label_index"),
        F.col("count").alias("frequency"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 encoded features of each complete listing, and log how many incomplete listings were dropped."""
    features = materialize(with_features(Inputs(spark, data_dir).model_table()))
    log.info(
        "Dropped %d listings with incomplete features.",
        features.filter("NOT complete").count(),
    )
    encoded = fit_encoding(features).transform(features.filter("complete"))
    return encoded.select(
        "_id",
        "price",
        *NUMERIC_FEATURES,
        *(F.col(name).cast("int") for name in INDEX_COLUMNS)
    )


def split_train_test(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each city listing to the 'train' or 'test' ``split``, deterministically by property code and seed."""
    listings = (
        Inputs(spark, data_dir)
        .city_listings()
        .selectExpr("property_code AS _id", "neighborhood_id")
    )
    return listings.withColumn("split", train_test_split("_id", TRAIN_SHARE, seed))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the price and each numeric feature: missing count, range, mean and correlation with price."""
    columns = ["price", *NUMERIC_FEATURES]
    features = with_features(Inputs(spark, data_dir).model_table()).withColumn(
        "rent", F.col("price")
    )
    unpivoted = features.unpivot("rent", columns, "feature", "value").withColumn(
        "is_present", is_finite("value")
    )
    value = finite_or_null("value")
    return (
        with_placeholder_rows(unpivoted, feature=columns)
        .groupBy("feature")
        .agg(
            F.count_if("is_present").alias("present"),
            F.count_if(~F.col("is_present")).alias("missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            correlation(F.col("value"), F.col("rent")).alias("price_correlation"),
        )
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Measure price and feature drift between listings before ``cutoff`` and those on or after it.

    ``shift`` is the change in the mean, in standard deviations of the earlier values, or null if those are constant.
    Booleans count as 0 or 1. Large shifts indicate that a model trained up to ``cutoff`` needs retraining.
    """
    columns = ["price", *NUMERIC_FEATURES, *BOOLEAN_FEATURES]
    features = with_features(Inputs(spark, data_dir).model_table("date"))
    numeric_df = features.withColumns(
        {name: (F.col(name) == "true").cast("double") for name in BOOLEAN_FEATURES}
    )
    unpivoted = with_placeholder_rows(
        numeric_df.unpivot("date", columns, "feature", "value"), feature=columns
    )
    earlier = F.when(F.col("date") < cutoff, finite_or_null("value"))
    later = F.when(F.col("date") >= cutoff, finite_or_null("value"))
    shift = F.when(
        has_multiple_values(earlier),
        F.try_divide(F.avg(later) - F.avg(earlier), F.stddev_pop(earlier)),
    )
    return unpivoted.groupBy("feature").agg(
        F.count(earlier).alias("earlier_rows"),
        F.count(later).alias("later_rows"),
        F.avg(earlier).alias("earlier_mean"),
        F.avg(later).alias("later_mean"),
        shift.alias("shift"),
    )


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the baseline prediction: size times the neighborhood's rent per square meter."""
    inputs = Inputs(spark, data_dir)
    valid_listings = inputs.city_listings().filter(
        is_finite("price") & is_finite_positive("size")
    )
    listings = materialize(valid_listings.select("neighborhood_id", "price", "size"))
    rent_per_m2 = listings.groupBy("neighborhood_id").agg(
        (F.sum("price") / F.sum("size")).alias("rent_m2")
    )
    return inputs.neighborhoods.attach(listings, rent_per_m2, "neighborhood_id").agg(
        F.count("*").alias("listings"),
        *error_metrics(F.col("price"), F.col("size") * F.col("rent_m2"))
    )


def model_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listing rows by outcome: usable, or the reason for dropping them. The counts sum to the feed size."""
    inputs = Inputs(spark, data_dir)
    enriched = inputs.with_series(
        with_neighborhood(inputs.current_listings(), inputs.neighborhoods, inputs.feed)
    )
    post_dedup_reason = (
        F.when(~F.col("municipality").eqNullSafe(CITY), "other_municipality")
        .when(F.col("neighborhood_id").isNull(), "no_neighborhood")
        .when(~is_finite("rfd"), "no_income")
        .when(~is_finite("mean_age"), "no_building_age")
        .when(~F.col("complete"), "missing_feature")
        .when(~is_finite("price"), "no_price")
        .otherwise("usable")
    )
    pre_dedup_reason = (
        F.when(F.isnull("property_code"), "no_code")
        .when(F.isnull("date"), "no_day")
        .otherwise("superseded")
    )

    # Count every row with a code and a date as superseded, then move each property's current row to its actual outcome.
    # This avoids carrying the superseded rows through deduplication.
    initial_counts = with_folder_date(inputs.feed).select(
        pre_dedup_reason.alias("reason"), F.lit(1).alias("rows")
    )
    count_deltas = F.create_map(
        F.lit("superseded"), F.lit(-1), post_dedup_reason, F.lit(1)
    )
    adjustments = with_features(select_model_columns(enriched, "municipality")).select(
        F.explode(count_deltas).alias("reason", "rows")
    )
    step = F.array_position(F.lit(FATES), F.col("reason")).cast("int").alias("step")
    by_reason = with_placeholder_rows(
        initial_counts.union(adjustments), reason=FATES
    ).groupBy("reason")
    return by_reason.agg(F.zeroifnull(F.sum("rows")).alias("row_count")).select(
        step, "reason", "row_count"
    )
