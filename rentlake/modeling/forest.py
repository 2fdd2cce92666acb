"""The price model: a categorical encoding and a random forest that are fitted, saved and applied together."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil, sqrt
from operator import and_
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.modeling.features import FEATURES, INDEX_COLUMNS, NUMERIC_FEATURES
from rentlake.operators.lineage import cached
from rentlake.operators.sampling import DEFAULT_SEED
from rentlake.session import MAX_ROWS_PER_TASK, run_concurrently
from rentlake.sources.tables import ManifestLog
from rentlake.sources.zones import Zone

MODEL_NAME = "price_model"

_MIN_BINS = 64


class ForestParams(NamedTuple):
    trees: int
    depth: int

    @property
    def nodes(self) -> int:
        return self.trees * (2 ** (self.depth + 1) - 1)


DEFAULT_FOREST_PARAMS = ForestParams(trees=20, depth=5)


class PriceRange(NamedTuple):
    """The minimum and maximum price in the training data."""

    lowest: float | None = None
    highest: float | None = None

    def clamp(self, prediction: Column) -> Column:
        """Clamp a prediction to this range. Rounding or a tree with an empty bootstrap sample can push it outside."""
        return F.least(F.greatest(prediction, F.lit(self.lowest)), F.lit(self.highest))


@dataclass(frozen=True)
class PriceModel:
    """A fitted pipeline that predicts rent from feature rows. It has no forest if the training set was empty."""

    pipeline: PipelineModel
    prices: PriceRange

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        encoding: StringIndexerModel,
        params: ForestParams = DEFAULT_FOREST_PARAMS,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit a model that predicts ``price``. ``train_df`` must contain only usable feature rows."""
        return cls(*_fit_pipeline(train_df, encoding, {"prediction": params}, seed))

    @classmethod
    def load(cls, zone: Zone) -> Self:
        path = f"{zone.path}/{MODEL_NAME}"
        manifest = ManifestLog(zone.spark, path).current()
        if not manifest:
            raise FileNotFoundError(
                f"No price model is saved at {path}. Train one first."
            )
        return cls(
            PipelineModel.load(f"{path}/{manifest['folder']}"),
            PriceRange(*manifest.get("prices", ())),
        )

    def save(self, zone: Zone, report: Mapping) -> None:
        """Save and publish this model with its training ``report``. Readers load the previous version until then."""
        path = f"{zone.path}/{MODEL_NAME}"
        folder = uuid.uuid4().hex
        self.pipeline.save(f"{path}/{folder}")
        manifest_log = ManifestLog(zone.spark, path)
        manifest_log.publish(
            manifest_log.current(),
            folder=folder,
            prices=self.prices,
            report=dict(report),
        )

    @property
    def forest(self) -> RandomForestRegressionModel | None:
        last_stage = self.pipeline.stages[-1]
        return (
            last_stage if isinstance(last_stage, RandomForestRegressionModel) else None
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``known`` and ``prediction`` columns to ``features``, keeping every row.

        A row is ``known`` if the encoding contains all its categorical values. Only complete, known rows are predicted.
        """
        labels = self.pipeline.stages[0].labelsArray
        is_known = reduce(
            and_,
            (F.col(name) < len(values) for name, values in zip(INDEX_COLUMNS, labels)),
        )
        clamped = (
            F.lit(None).cast("double")
            if self.forest is None
            else self.prices.clamp(F.col("prediction"))
        )
        prediction = F.when(F.col("complete") & is_known, clamped)
        return self.pipeline.transform(features).select(
            *features.columns, is_known.alias("known"), prediction.alias("prediction")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the forest's variance reduction, or all zeros if there are no splits."""
        scores = (
            [0.0] * len(FEATURES)
            if self.forest is None
            else self.forest.featureImportances.toArray().tolist()
        )
        return dict(zip(FEATURES, scores))


def held_out_rmse(
    train_df: DataFrame,
    validation_df: DataFrame,
    encoding: StringIndexerModel,
    param_grid: Sequence[ForestParams],
    seed: int,
) -> list[float]:
    """Return the RMSE on ``validation_df`` of a forest trained on ``train_df``, for each entry in ``param_grid``.

    The trees of a random forest are independent, so each forest reuses the trees of the next smaller one with the same
    depth, and only the additional trees are trained.
    """
    incremental_params, predictions = {}, {}
    for depth in sorted({params.depth for params in param_grid}):
        weighted_sum = F.lit(0.0)
        for prev_trees, num_trees in pairwise(
            [
                0,
                *sorted(
                    {params.trees for params in param_grid if params.depth == depth}
                ),
            ]
        ):
            name = f"trees_to_{num_trees}_of_depth_{depth}"
            incremental_params[name] = ForestParams(num_trees - prev_trees, depth)
            weighted_sum += F.col(name) * (num_trees - prev_trees)
            predictions[num_trees, depth] = weighted_sum / num_trees
    pipeline, price_range = _fit_pipeline(train_df, encoding, incremental_params, seed)
    errors = (
        price_range.clamp(predictions[params]) - F.col("price") for params in param_grid
    )
    return list(
        pipeline.transform(validation_df)
        .agg(*(F.sqrt(F.avg(error**2)) for error in errors))
        .first()
    )


def _fit_pipeline(
    train_df: DataFrame,
    encoding: StringIndexerModel,
    params_by_column: Mapping[str, ForestParams],
    seed: int,
) -> tuple[PipelineModel, PriceRange]:
    """Fit a pipeline with one forest per prediction column in ``params_by_column``, training them concurrently."""
    spark, (row_count, *price_bounds) = (
        train_df.sparkSession,
        train_df.agg(F.count("*"), F.min("price"), F.max("price")).first(),
    )
    if row_count == 0:
        return PipelineModel([encoding]), PriceRange()

    # Bootstrap samples depend on partition and row order, so derive both from the data rather than from the cluster.
    # Every task sends histograms for all forest nodes; the square root balances that cost against the rows per task.
    max_nodes = max(params.nodes for params in params_by_column.values())
    num_partitions = ceil(
        max(sqrt(row_count / max_nodes), row_count / MAX_ROWS_PER_TASK)
    )
    encoded = encoding.transform(
        train_df.repartition(num_partitions, "_id").sortWithinPartitions("_id")
    )
    # Spark needs at least as many rows as bins, so pad with zero-weight rows, which the forest does not learn from.
    max_bins = max(_MIN_BINS, *(len(labels) + 1 for labels in encoding.labelsArray))
    input_cols = ["price", *NUMERIC_FEATURES, *INDEX_COLUMNS]
    padding = spark.range(max_bins, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in [*input_cols, "weight"])
    )
    weighted = encoded.select(*input_cols, F.lit(1.0).alias("weight")).union(padding)

    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *INDEX_COLUMNS],
        outputCol="features",
        handleInvalid="keep",
    )
    make_regressor = partial(
        RandomForestRegressor,
        labelCol="price",
        featureSubsetStrategy="onethird",
        maxBins=max_bins,
        weightCol="weight",
        minWeightFractionPerNode=0.25 / row_count,
    )
    regressors = [
        make_regressor(
            predictionCol=name,
            numTrees=params.trees,
            maxDepth=params.depth,
            seed=forest_seed,
        )
        for forest_seed, (name, params) in enumerate(
            params_by_column.items(), start=seed
        )
    ]
    with cached(
        assembler.transform(weighted).select("price", "weight", "features")
    ) as vectors:
        forests = run_concurrently(
            spark, (partial(regressor.fit, vectors) for regressor in regressors)
        )
    return PipelineModel([encoding, assembler, *forests]), PriceRange(*price_bounds)
