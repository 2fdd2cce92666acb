"""Definitions of the 17 listing features and the encoding of the categorical ones."""

from functools import reduce
from operator import and_

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import array_mean, is_finite

NUMERIC_FEATURES = [
    "rfd",
    "bathrooms",
    "floor",
    "latitude",
    "longitude",
    "mean_age",
    "num_photos",
    "rooms",
    "size",
]
BOOLEAN_FEATURES = [
    "exterior",
    "has_360",
    "has_3d_tour",
    "has_lift",
    "has_plan",
    "has_staging",
    "has_video",
]
CATEGORICAL_FEATURES = [*BOOLEAN_FEATURES, "neighborhood_id"]
FEATURES = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
INDEX_COLUMNS = [f"{name}_index" for name in CATEGORICAL_FEATURES]

_SERIES_COLUMNS = ("rfd", "mean_age")


def cast_flags_to_string(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast("string") for name in BOOLEAN_FEATURES}
    )


def with_features(model_table: DataFrame) -> DataFrame:
    """Average each series column, and cast numeric features to double and boolean features to string.

    A row is ``complete`` if all its numeric features are finite and no categorical feature is null.
    """
    numeric_cols = {
        name: (
            array_mean(name) if name in _SERIES_COLUMNS else F.col(name).cast("double")
        )
        for name in NUMERIC_FEATURES
    }
    is_complete = reduce(
        and_,
        [*map(is_finite, NUMERIC_FEATURES), *map(F.isnotnull, CATEGORICAL_FEATURES)],
    )
    features = cast_flags_to_string(
        model_table.drop("income_year", "building_year")
    ).withColumns(numeric_cols)
    return features.withColumn("complete", is_complete)


def is_usable() -> Column:
    """Check that a row can be used for training or testing: its features are complete and its price is finite."""
    return F.col("complete") & is_finite("price")


def fit_encoding(features: DataFrame) -> StringIndexerModel:
    """Fit a StringIndexer on all categorical features in one pass, ordered by descending frequency, then by label.

    Indices start at 0. At transform time, null or unseen values get one extra index so that their rows are not dropped.
    """
    return StringIndexer(
        inputCols=CATEGORICAL_FEATURES, outputCols=INDEX_COLUMNS, handleInvalid="keep"
    ).fit(features)
