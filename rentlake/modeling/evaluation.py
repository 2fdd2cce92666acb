"""Overall and detailed evaluation reports for the price model. Each job retrains the model and persists nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.numbers import bin_lower_bound
from rentlake.functions.statistics import error_metrics
from rentlake.inputs import Inputs
from rentlake.modeling.forest import PriceModel
from rentlake.modeling.training import split_features, train
from rentlake.operators.stacking import create_small_dataframe

BIN_WIDTH = 250


def evaluate_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set error metrics, along with the baseline RMSE of always predicting the mean training rent."""
    train_price, test_price = (
        F.when(F.col("split") == split, F.col("price")) for split in ("train", "test")
    )
    # The MSE of a constant prediction is the variance plus the squared bias, which avoids a second pass.
    baseline_mse = F.var_pop(test_price) + (F.avg(test_price) - F.avg(train_price)) ** 2
    return _train_and_predict(spark, data_dir).agg(
        F.count("*").alias("usable_rows"),
        F.count(train_price).alias("train_rows"),
        F.count(test_price).alias("test_rows"),
        *error_metrics(F.col("price"), F.col("test_prediction")),
        F.sqrt(baseline_mse).alias("baseline_rmse"),
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and rank its features by importance."""
    return rank_features(
        spark, train(split_features(Inputs(spark, data_dir).model_table()))
    )


def actual_vs_predicted_bins(
    spark: SparkSession, data_dir: str, bin_width: int = BIN_WIDTH
) -> DataFrame:
    """Return the range of predicted rents per bin of actual rent, for use in a calibration plot."""
    return calibration_bins(_train_and_predict(spark, data_dir), bin_width)


def price_error_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per neighborhood. A positive ``bias`` means that the model overestimates the rent."""
    error = F.col("test_prediction") - F.col("price")
    by_neighborhood = _train_and_predict(spark, data_dir).groupBy("neighborhood_id")
    return by_neighborhood.agg(
        F.count("*").alias("usable_rows"),
        F.avg("price").alias("mean_price"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def with_test_predictions(features: DataFrame, model: PriceModel) -> DataFrame:
    """Score the listings that have a ``split`` and add ``test_prediction``, which is null outside the test set."""
    scored = model.score(features.dropna(subset="split"))
    return scored.withColumn(
        "test_prediction", F.when(F.col("split") == "test", F.col("prediction"))
    )


def rank_features(spark: SparkSession, model: PriceModel) -> DataFrame:
    """Return each feature with its ``position`` in the feature vector, its ``importance`` and its ``rank``."""
    importances = model.importances()
    ranking = sorted(importances, key=lambda feature: -importances[feature])
    rows = [
        (name, position, importances[name], ranking.index(name) + 1)
        for position, name in enumerate(importances)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, position int, importance double, rank int"
    )


def calibration_bins(predictions: DataFrame, bin_width: int = BIN_WIDTH) -> DataFrame:
    """Bin listings by actual rent and summarize the prices and test predictions in each bin."""
    min_prediction = F.min("test_prediction")
    max_prediction = F.max("test_prediction")
    # Clamp the mean: floating-point rounding can put the average of equal values just outside their range.
    mean_prediction = F.least(
        F.greatest(F.avg("test_prediction"), min_prediction), max_prediction
    )
    return predictions.groupBy(
        bin_lower_bound("price", bin_width).alias("price_bin")
    ).agg(
        F.count("*").alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        min_prediction.alias("min_prediction"),
        mean_prediction.alias("mean_prediction"),
        max_prediction.alias("max_prediction"),
    )


def _train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    features = split_features(Inputs(spark, data_dir).model_table())
    return with_test_predictions(features, train(features))
