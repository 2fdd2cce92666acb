"""Training, tuning and inference for the price model."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.statistics import error_metrics
from rentlake.inputs import Inputs
from rentlake.modeling.features import fit_encoding, is_usable, with_features
from rentlake.modeling.forest import ForestParams, PriceModel, held_out_rmse
from rentlake.operators.lineage import materialize
from rentlake.operators.sampling import DEFAULT_SEED, fold_number, train_test_split
from rentlake.operators.stacking import create_small_dataframe
from rentlake.session import run_concurrently
from rentlake.sources.zones import Zone, Zones, get_or_create_zones

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
TRAIN_SHARE = 0.7
BACKTEST_CUTOFF = date(2023, 2, 1)
CANDIDATE_SHAPES = tuple(
    ForestParams(trees, depth) for trees in (20, 40) for depth in (5, 8)
)


def split_features(model_table: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build and materialize features with a ``split`` column: 'train', 'test', or null for unusable rows."""
    split = F.when(is_usable(), train_test_split("_id", TRAIN_SHARE, seed))
    return materialize(with_features(model_table).withColumn("split", split))


def train(features: DataFrame, seed: int = DEFAULT_SEED) -> PriceModel:
    """Fit the forest on the training split. The encoding is fitted on all rows so any complete row can be scored."""
    return PriceModel.fit(
        features.filter(F.col("split") == "train"), fit_encoding(features), seed=seed
    )


def train_and_save(
    features: DataFrame, zone: Zone, seed: int = DEFAULT_SEED
) -> PriceModel:
    """Train the model and save it with the usable and dropped row counts and the test set error metrics."""
    model = train(features, seed)
    row_counts = features.selectExpr(
        "count(split) AS usable_rows", "count_if(split IS NULL) AS dropped_rows"
    )
    test_predictions = model.score(features.filter(F.col("split") == "test"))
    metrics = test_predictions.agg(*error_metrics(F.col("price"), F.col("prediction")))
    report = row_counts.first().asDict() | metrics.first().asDict()
    log.info("Trained the price model: %s.", report)
    model.save(zone, report)
    return model


def predictions(features: DataFrame, zone: Zone) -> DataFrame:
    """Predict each listing's rent with the model saved in ``zone``. Listings that are not ``complete`` get null."""
    return (
        PriceModel.load(zone)
        .score(features)
        .select("_id", "neighborhood_id", "price", "complete", "prediction")
    )


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, evaluate and save the price model; return each usable listing with its split and predicted rent."""
    features = split_features(Inputs(spark, data_dir).model_table(), seed)
    model = train_and_save(
        features, get_or_create_zones(spark, zones).exploitation, seed
    )
    return model.score(features.dropna(subset="split")).select(
        "_id", "price", "split", "prediction"
    )


def predict_prices(
    spark: SparkSession, data_dir: str, zones: Zones | None = None
) -> DataFrame:
    """Predict the rent of every current city listing, priced or not, with the model saved in ``zones``.

    Stored predictions are overwritten for each ``_id``, and those for listings that no longer exist are deleted.
    A one-off run without ``zones`` has no saved model, so it trains one first.
    """
    zone = get_or_create_zones(spark, zones).exploitation
    model_table = Inputs(spark, data_dir).model_table()
    if zones is None:
        features = split_features(model_table)
        train_and_save(features, zone)
    else:
        features = with_features(model_table)
    return zone.store(PREDICTIONS, predictions(features, zone))


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    zones: Zones | None = None,
    shapes: Sequence[tuple[int, int]] = CANDIDATE_SHAPES,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate each hyperparameter combination, then refit the best on all usable rows and save it.

    ``shapes`` holds (number of trees, depth) pairs, and ties go to the smaller forest. If any fold is empty, no
    combination is selected and the saved model is left unchanged.
    """
    shapes = [ForestParams(*params) for params in shapes]
    fold = F.when(is_usable(), fold_number("_id", folds, seed))
    features = materialize(
        with_features(Inputs(spark, data_dir).model_table()).withColumn("fold", fold)
    )
    usable_df = features.dropna(subset="fold")
    encoding = fit_encoding(features)
    usable_count, nonempty_folds = usable_df.agg(
        F.count("*"), F.count_distinct("fold")
    ).first()

    def evaluate_fold(fold_index: int) -> list[float]:
        in_fold = F.col("fold") == fold_index
        return held_out_rmse(
            usable_df.filter(~in_fold),
            usable_df.filter(in_fold),
            encoding,
            shapes,
            seed,
        )

    mean_rmse, best_params = [None] * len(shapes), None
    if nonempty_folds == folds:
        rmse_by_fold = run_concurrently(
            spark, (partial(evaluate_fold, fold_index) for fold_index in range(folds))
        )
        mean_rmse = [fmean(fold_scores) for fold_scores in zip(*rmse_by_fold)]
        best_rmse, best_params = min(zip(mean_rmse, shapes))
        report = {
            "shape": best_params,
            "usable_rows": usable_count,
            "mean_rmse": best_rmse,
        }
        PriceModel.fit(usable_df, encoding, best_params, seed).save(
            get_or_create_zones(spark, zones).exploitation, report
        )

    results = [
        (*params, usable_count, rmse, params == best_params)
        for params, rmse in zip(shapes, mean_rmse)
    ]
    return create_small_dataframe(
        spark,
        results,
        "trees int, depth int, usable_rows bigint, mean_rmse double, chosen boolean",
    )


def backtest_price_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the encoding and forest only on listings dated before ``cutoff``, and score those on or after it."""
    usable_df = materialize(
        with_features(Inputs(spark, data_dir).model_table("date"))
    ).filter(is_usable())
    train_df = usable_df.filter(F.col("date") < cutoff)
    test_df = usable_df.filter(F.col("date") >= cutoff)
    model = PriceModel.fit(train_df, fit_encoding(train_df), seed=seed)
    return model.score(test_df).select("_id", "date", "price", "known", "prediction")
