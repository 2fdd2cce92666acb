"""Tests that evaluate the price model on held-out listings and recompute its reports from the predictions."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentlake.inputs import FEED, Inputs
from rentlake.inputs_sql import CURRENT_LISTINGS
from rentlake.modeling import evaluation, training
from rentlake.modeling.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    BOOLEAN_FEATURES,
    NUMERIC_FEATURES,
    fit_encoding,
    with_features,
)
from rentlake.modeling.forest import MODEL_NAME, ForestParams, PriceModel, held_out_rmse
from rentlake.modeling.preparation_sql import FEATURE_ROWS
from rentlake.plans.builds import ALL_ACTIONS, ZoneBuild
from rentlake.session import run_concurrently
from rentlake.sources.tables import ManifestLog
from rentlake.sources.zones import Zone, Zones
from tests.support import assert_same_table, rows_of, run_sql

VALID_FEATURE_ROWS = f"(FROM {FEATURE_ROWS} WHERE complete AND isfinite(price))"


@dataclass
class Trained:
    """A model saved in ``zones``, and the valid ``rows`` of ``data`` with their split, prediction and error."""

    data: str
    zones: Zones
    rows: pd.DataFrame
    # The edge-case dataset has random prices, so accuracy assertions only apply to the sample data.
    can_learn: bool

    def split(self, name):
        return self.rows[self.rows.split == name]


@pytest.fixture(scope="module", params=["sample_data", "awkward_data"])
def trained(spark, tmp_path_factory, request):
    data_dir = request.getfixturevalue(request.param)
    zones = Zones.under(spark, str(tmp_path_factory.mktemp("trained")))
    listings = training.train_price_model(spark, data_dir, zones).toPandas()
    neighborhoods = run_sql(
        f"SELECT _id, neighborhood_id FROM {VALID_FEATURE_ROWS}", data_dir
    ).to_pandas()
    rows = listings.merge(neighborhoods, how="outer").assign(
        error=lambda pdf: pdf.prediction - pdf.price
    )
    return Trained(data_dir, zones, rows, can_learn=request.param == "sample_data")


def r_squared(pdf):
    return 1 - ((pdf.prediction - pdf.price) ** 2).mean(skipna=False) / pdf.price.var(
        ddof=0
    )


def make_synthetic_features(spark, num_rows, neighborhoods):
    """Generate complete feature rows whose price depends only on the neighbourhood."""
    constant_exprs = [
        *(f"1.0D AS {name}" for name in NUMERIC_FEATURES),
        *(f"'true' AS {name}" for name in BOOLEAN_FEATURES),
        "true AS complete",
    ]
    neighborhood_expr = f"id % {neighborhoods}"
    derived_exprs = [
        "string(id) AS _id",
        f"string({neighborhood_expr}) AS neighborhood_id",
        f"500.0D + 1000 * ({neighborhood_expr} % 2) AS price",
    ]
    return spark.range(num_rows).selectExpr(*derived_exprs, *constant_exprs)


def test_model_trains_on_70_percent_of_valid_listings(trained):
    rows = trained.rows
    train = trained.split("train")
    test = trained.split("test")
    expected = run_sql(
        f"SELECT _id, price FROM {VALID_FEATURE_ROWS} ORDER BY _id", trained.data
    ).to_pandas()
    pd.testing.assert_frame_equal(
        rows[["_id", "price"]].sort_values("_id", ignore_index=True), expected
    )
    assert len(train) + len(test) == len(rows)
    assert abs(len(train) / len(rows) - 0.7) <= 2 / len(rows) ** 0.5
    assert rows.prediction.between(train.price.min(), train.price.max()).all()
    if trained.can_learn:
        assert r_squared(test) >= 0.6


def test_saved_model_has_expected_hyperparameters_and_report(spark, trained):
    zone = trained.zones.exploitation
    forest = PriceModel.load(zone).forest
    report = ManifestLog(spark, f"{zone.path}/{MODEL_NAME}").current()["report"]
    assert (forest.getNumTrees, forest.getMaxDepth()) == (20, 5)
    assert report["dropped_rows"] == run_sql(
        f"FROM {FEATURE_ROWS}", trained.data
    ).num_rows - len(trained.rows)
    assert report["r2"] == pytest.approx(r_squared(trained.split("test")))


def test_loaded_model_scores_all_complete_listings_and_reproduces_predictions(
    spark, trained
):
    for _ in range(2):
        predictions_df = training.predict_prices(spark, trained.data, trained.zones)
    expected = run_sql(
        f"SELECT _id, neighborhood_id, price, complete FROM {FEATURE_ROWS}",
        trained.data,
    )
    assert_same_table(predictions_df.drop("prediction").toArrow(), expected)
    rows = predictions_df.toPandas().set_index("_id")
    assert (rows.prediction.notna() == rows.complete).all()
    assert list(rows.prediction[trained.rows["_id"]]) == list(trained.rows.prediction)


def test_evaluation_metrics_use_only_test_split(spark, trained):
    train = trained.split("train")
    test = trained.split("test")
    mse = (test.error**2).mean()
    baseline_rmse = ((test.price - train.price.mean()) ** 2).mean() ** 0.5
    row_counts = len(trained.rows), len(train), len(test)
    expected = (
        *row_counts,
        mse**0.5,
        test.error.abs().mean(),
        mse,
        r_squared(test),
        baseline_rmse,
    )
    assert rows_of(evaluation.evaluate_price_model(spark, trained.data)) == [
        pytest.approx(expected)
    ]
    if trained.can_learn:
        assert mse**0.5 < baseline_rmse


def test_predictions_increase_with_price_bin(spark, trained):
    bins = (
        evaluation.actual_vs_predicted_bins(spark, trained.data)
        .toPandas()
        .set_index("price_bin")
        .sort_index()
    )
    rows = trained.rows.assign(prediction=trained.split("test").prediction)
    aggregations = {
        "price": ["count", "min", "max"],
        "prediction": ["count", "min", "mean", "max"],
    }
    expected = rows.groupby(rows.price // 250 * 250).agg(aggregations)
    np.testing.assert_allclose(
        bins.reset_index(), expected.reset_index(names="price_bin")
    )
    if trained.can_learn:
        populated_bins = bins[bins.test_rows >= 20]
        assert (
            np.corrcoef(populated_bins.index, populated_bins.mean_prediction)[0, 1]
            >= 0.9
        )


def test_neighborhood_errors_match_metrics_recomputed_from_predictions(spark, trained):
    metrics = (
        evaluation.price_error_by_neighborhood(spark, trained.data)
        .toPandas()
        .set_index("neighborhood_id")
    )
    error = trained.split("test").error
    rows = trained.rows.assign(error=error, absolute=error.abs(), squared=error**2)
    aggregations = {
        "price": ["count", "mean"],
        "error": ["count", "mean"],
        "absolute": "mean",
        "squared": "mean",
    }
    expected = rows.groupby("neighborhood_id").agg(aggregations)
    np.testing.assert_allclose(
        metrics.sort_index().assign(rmse=metrics.rmse**2), expected
    )
    if trained.can_learn:
        assert error.abs().mean() < rows.price.mean() / 4


def test_size_is_among_the_most_important_features(spark, trained):
    importances = (
        evaluation.feature_importances(spark, trained.data)
        .toPandas()
        .set_index("feature")
    )
    assert list(importances.sort_values("position").index) == FEATURES
    assert list(
        importances.sort_values(["importance", "position"], ascending=[False, True])[
            "rank"
        ]
    ) == list(range(1, 18))
    assert importances.importance.sum() == pytest.approx(1)
    if trained.can_learn:
        assert (
            importances["rank"]["size"] <= 3
            and importances["rank"]["size"]
            < importances["rank"][BOOLEAN_FEATURES].min()
        )


def test_tuning_saves_model_with_lowest_rmse(spark, trained, zones):
    results = training.tune_price_model(spark, trained.data, zones).toPandas()
    (best,) = results[results.chosen].itertuples()
    forest = PriceModel.load(zones.exploitation).forest
    assert sorted(zip(results.trees, results.depth)) == [
        (20, 5),
        (20, 8),
        (40, 5),
        (40, 8),
    ]
    assert set(results.usable_rows) == {len(trained.rows)}
    assert best.mean_rmse == results.mean_rmse.min()
    assert (forest.getNumTrees, forest.getMaxDepth()) == (best.trees, best.depth)
    if trained.can_learn:
        assert results.mean_rmse.max() < 0.65 * trained.rows.price.std()


def test_backtest_scores_out_of_time_listings_with_known_categories(spark, trained):
    cutoff = date(2023, 2, 1)
    query = f"FROM {VALID_FEATURE_ROWS} JOIN (SELECT property_code AS _id, date FROM {CURRENT_LISTINGS}) USING (_id)"
    valid_rows = run_sql(query, trained.data).to_pandas().set_index("_id").sort_index()
    train = valid_rows[valid_rows.date < cutoff]
    test = valid_rows[valid_rows.date >= cutoff]
    has_known_categories = (
        test[CATEGORICAL_FEATURES]
        .isin(train[CATEGORICAL_FEATURES].to_dict("list"))
        .all(axis=1)
    )

    rows = (
        training.backtest_price_model(spark, trained.data, cutoff)
        .toPandas()
        .set_index("_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        rows.drop(columns="prediction"),
        test[["date", "price"]].assign(known=has_known_categories),
    )
    assert (rows.prediction.notna() == rows.known).all()
    if trained.can_learn:
        assert r_squared(rows[rows.known]) >= 0.6


def test_model_is_independent_of_test_labels_and_row_order(spark, trained):
    features_df = training.split_features(Inputs(spark, trained.data).model_table())
    perturbed_df = features_df.withColumn(
        "price", F.expr("IF(split = 'test', 1e9, price)")
    ).repartition(7)
    predictions_df = training.train(perturbed_df).score(
        features_df.dropna(subset="split")
    )
    assert dict(rows_of(predictions_df, "_id", "prediction")) == dict(
        zip(trained.rows["_id"], trained.rows.prediction)
    )


def test_predict_raises_without_saved_model(spark, sample_data, zones):
    with pytest.raises(FileNotFoundError, match="Train one first"):
        training.predict_prices(spark, sample_data, zones)


@pytest.mark.parametrize(("rows", "neighborhoods"), [(3000, 150), (1, 1), (3, 3)])
def test_fit_handles_high_cardinality_and_tiny_datasets(spark, rows, neighborhoods):
    features_df = make_synthetic_features(spark, rows, neighborhoods)
    predictions = (
        PriceModel.fit(features_df, fit_encoding(features_df))
        .score(features_df)
        .toPandas()
    )
    assert predictions.prediction.between(500, 1500).all()
    assert rows < 10 or r_squared(predictions) > 0.3


@pytest.mark.parametrize("rows", [1, 29, 30, 3000])
def test_model_bootstraps_and_predicts_within_label_range_for_any_row_count(
    spark, zones, rows
):
    features_df = make_synthetic_features(spark, rows, 40).withColumn(
        "price", F.lit(1234.56)
    )
    model = PriceModel.fit(
        features_df, fit_encoding(make_synthetic_features(spark, 40, 40))
    )
    model.save(zones.exploitation, {})
    assert model.forest.getBootstrap()
    assert set(
        rows_of(PriceModel.load(zones.exploitation).score(features_df), "prediction")
    ) == {(1234.56,)}


def test_feature_stays_categorical_when_cardinality_exceeds_row_count(spark):
    model = PriceModel.fit(
        make_synthetic_features(spark, 8, 4),
        fit_encoding(make_synthetic_features(spark, 100, 100)),
    )
    assert (
        f"feature {FEATURES.index('neighborhood_id')} in {{"
        in model.forest.toDebugString
    )


def test_model_is_independent_of_cluster_size(spark, monkeypatch):
    features_df = make_synthetic_features(spark, 3000, 7).withColumn(
        "price", F.expr("double(hash(_id) % 100)")
    )
    encoding = fit_encoding(features_df)
    forests = set()
    for cores in (1, 64):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
        forests.add(
            PriceModel.fit(features_df, encoding).forest.toDebugString.partition("\n")[
                2
            ]
        )
    assert len(forests) == 1


def test_row_with_unseen_category_is_kept_with_null_prediction(spark):
    train_df = make_synthetic_features(spark, 20, 2)
    predictions_df = PriceModel.fit(train_df, fit_encoding(train_df)).score(
        make_synthetic_features(spark, 3, 3)
    )
    assert rows_of(predictions_df, "known", F.isnull("prediction")) == [
        (False, True),
        (True, False),
        (True, False),
    ]


def test_held_out_rmse_extends_smaller_forest_to_score_larger_one(spark):
    features_df = make_synthetic_features(spark, 200, 3)
    base_params = ForestParams(2, 2)
    encoding = fit_encoding(features_df)
    base_scores, extra_scores = (
        PriceModel.fit(features_df, encoding, base_params, seed)
        .score(features_df)
        .toPandas()
        .set_index("_id")
        for seed in (7, 8)
    )
    predictions = [
        (base_scores.prediction + extra_scores.prediction) / 2,
        base_scores.prediction,
    ]
    expected = [
        ((predicted - base_scores.price) ** 2).mean() ** 0.5
        for predicted in predictions
    ]
    assert expected[0] != expected[1]
    assert held_out_rmse(
        features_df, features_df, encoding, [ForestParams(4, 2), base_params], 7
    ) == pytest.approx(expected)


def test_save_overwrites_previous_model(spark, zones):
    features_df = make_synthetic_features(spark, 20, 2)
    for num_trees in (2, 3):
        model = PriceModel.fit(
            features_df, fit_encoding(features_df), ForestParams(num_trees, 1)
        )
        model.save(zones.exploitation, {})
    assert PriceModel.load(zones.exploitation).forest.getNumTrees == 3


def test_model_jobs_handle_empty_input(spark, empty_data):
    expected = {
        training.predict_prices: [],
        training.backtest_price_model: [],
        training.tune_price_model: [
            (num_trees, depth, 0, None, False)
            for num_trees in (20, 40)
            for depth in (5, 8)
        ],
        evaluation.evaluate_price_model: [(0, 0, 0, None, None, None, None, None)],
        evaluation.feature_importances: sorted(
            (name, index, 0.0, index + 1) for index, name in enumerate(FEATURES)
        ),
    }
    results = run_concurrently(
        spark, (partial(job, spark, empty_data) for job in expected)
    )
    assert list(map(rows_of, results)) == list(expected.values())


def test_model_actions_run_from_stored_zones_on_edge_case_data(
    spark, awkward_data, zones
):
    ZoneBuild(replace(zones, persistent=Zone(spark, awkward_data)), FEED).run(
        *ALL_ACTIONS
    )
    zone = zones.exploitation
    features_df = with_features(Inputs(spark, awkward_data).model_table())
    predictions_df = zone.read(training.PREDICTIONS)
    assert_same_table(
        predictions_df.toArrow(), training.predictions(features_df, zone).toArrow()
    )
    assert set(rows_of(predictions_df, "complete", F.isnull("prediction"))) == {
        (True, False),
        (False, True),
    }
    assert zone.read("feature_importances").count() == len(FEATURES)
    assert (
        zone.read("calibration_bins").agg(F.sum("listings")).first()[0]
        == run_sql(VALID_FEATURE_ROWS, awkward_data).num_rows
    )
