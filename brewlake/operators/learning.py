"""Definitions and training of the MLlib regression models for the two forecasts."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count_if, greatest, lit, when

from brewlake.operators import boosting, features, forecasts, forest
from brewlake.operators.forecasts import ForecastSpec
from brewlake.session import map_concurrently

SEED = 42
MOST_BOOSTED_TREES = 300
FOREST_TREES = 200

# MLlib caches a bootstrap count and two node IDs per row for every tree it trains at once. If
# rows * trees exceeds this limit, the forest is trained as small subforests, a few at a time.
MOST_ROW_TREES = 10_000_000
GROVE_TREES = 10
_MAX_CONCURRENT_SUBFORESTS = 3

# Above this many training rows, models are trained on blocks of binned rows; see ``binning``.
MOST_UNBINNED_ROWS = 1_000_000

# Stop boosting after this many rounds without improvement.
EARLY_STOPPING_ROUNDS = 50

# Tier name for a forecast that has a single fleet-wide model.
FLEET_TIER = "ALL"

FitFunction = Callable[["TrainingSet"], Model]


@dataclass(frozen=True)
class PartitionLayout:
    """Partition sizing for training data. MLlib samples per partition, so this affects the model.

    The partition count depends only on the data, never on the cluster, and is recorded in the model
    card. Every task sends statistics for every active tree node, so one partition is allocated per
    ``fewest_row_trees`` row-tree pairs, up to ``spread`` partitions. Beyond that, ``most_rows``
    limits the partition size so that each fits in memory.
    """

    fewest_row_trees: int = 20_000
    spread: int = 8
    most_rows: int = 500_000

    def partitions(self, rows: int, trees_at_once: int) -> int:
        """Return the partition count for the given number of training rows."""
        desired_partitions = math.ceil(rows * trees_at_once / self.fewest_row_trees)
        return max(
            min(desired_partitions, self.spread), math.ceil(rows / self.most_rows)
        )


class Field(NamedTuple):
    """A column name and its SQL type."""

    name: str
    kind: str


@dataclass(frozen=True, eq=False)
class ModelSpec:
    """Configuration for training a forecast on the ``features`` built from its key history.

    One model is trained per tier, and ``tiers`` maps each tier to the product types it covers.
    ``moment`` is the time column that identifies a row within a machine or series, and ``missing``
    is the fill value for null inputs.
    """

    forecast: ForecastSpec
    features: Callable[[DataFrame], DataFrame]
    tiers: Mapping[str, tuple[int, ...]]
    moment: Field
    target: Field
    inputs: tuple[str, ...]
    missing: int
    fit: FitFunction
    load: Callable[[str], Model]
    trees_at_once: int = 1
    layout: PartitionLayout = PartitionLayout()

    def with_tier(self, rows: DataFrame) -> DataFrame:
        """Add a constant ``tier`` column for a fleet-wide model; otherwise return ``rows`` as is."""
        return (
            rows.withColumn("tier", lit(FLEET_TIER))
            if FLEET_TIER in self.tiers
            else rows
        )

    def vectorized(self, rows: DataFrame, as_array: bool = False) -> DataFrame:
        """Impute null inputs and assemble ``features`` as an MLlib vector or a plain array."""
        imputed_cols = [f"input_{name}" for name in self.inputs]
        impute_exprs = (
            f"coalesce(double({name}), {self.missing}D) AS input_{name}"
            for name in self.inputs
        )
        rows = rows.selectExpr("*", *impute_exprs)
        if as_array:
            return rows.withColumn("features", array(*imputed_cols)).drop(*imputed_cols)
        return (
            VectorAssembler(inputCols=imputed_cols, outputCol="features")
            .transform(rows)
            .drop(*imputed_cols)
        )

    def predict(self, model: Model, rows: DataFrame) -> DataFrame:
        """Add the model's predictions as ``predicted``, clipping negative values to 0."""
        scored_df = model.transform(self.vectorized(rows))
        clipped_df = scored_df.withColumn("predicted", greatest("prediction", lit(0.0)))
        return clipped_df.drop("features", "prediction")

    def __repr__(self) -> str:
        return self.forecast.name


@dataclass(frozen=True)
class TrainingSet:
    """The train and test splits of one tier. ``baseline`` is the mean target of the train split."""

    learner: ModelSpec
    rows: DataFrame
    train_rows: int
    test_rows: int
    baseline: float

    @property
    def partitions(self) -> int:
        """The number of partitions used by ``examples``."""
        return self.learner.layout.partitions(
            self.train_rows, self.learner.trees_at_once
        )

    def examples(self, as_array: bool = False) -> DataFrame:
        """Return the dataset with columns ``features``, ``label`` and ``is_test``.

        MLlib samples rows by position. Repartitioning and sorting by key keeps the sampling
        deterministic across runs and task retries.
        """
        key_cols = [*self.learner.forecast.keys, self.learner.moment.name]
        sorted_df = self.rows.repartition(
            self.partitions, *key_cols
        ).sortWithinPartitions(*key_cols)
        return self.learner.vectorized(sorted_df, as_array).selectExpr(
            "features",
            f"double({self.learner.target.name}) AS label",
            "split = 'test' AS is_test",
        )


def build_training_sets(learner: ModelSpec, rows: DataFrame) -> dict[str, TrainingSet]:
    """Build a training set for each tier that has training rows. ``rows`` is read several times."""
    is_train = col("split") == "train"
    tier_stats_df = rows.groupBy("tier").agg(
        count_if(is_train).alias("train_rows"),
        count_if(col("split") == "test").alias("test_rows"),
        avg(when(is_train, col(learner.target.name))).alias("baseline"),
    )
    return {
        tier: TrainingSet(learner, rows.filter(col("tier") == tier), *stats)
        for tier, *stats in sorted(tier_stats_df.filter("train_rows > 0").collect())
    }


def _build_gbt_regressor(num_trees: int) -> GBTRegressor:
    # MLlib grows trees level-wise, so a depth of 5 gives up to 32 leaves.
    return GBTRegressor(
        lossType="squared",
        maxIter=num_trees,
        stepSize=0.05,
        maxDepth=5,
        minInstancesPerNode=10,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        maxBins=255,
        seed=SEED,
    )


def _build_forest_regressor(num_trees: int, seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=num_trees, maxDepth=12, minInstancesPerNode=5, seed=seed
    )


def fit_boosted_trees(
    training: TrainingSet, patience: int = EARLY_STOPPING_ROUNDS
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with early stopping, keeping the trees up to the lowest test RMSE.

    The test split is used only to select the number of trees. If it is empty, all trees are kept.
    """
    if training.train_rows > MOST_UNBINNED_ROWS:
        trees, rmse_curve = _fit_binned_gbt(training, patience)
        selected_trees = (
            trees[: rmse_curve.index(min(rmse_curve)) + 1] if rmse_curve else trees
        )
        num_features = len(training.learner.inputs)
        return boosting.as_model(
            training.rows.sparkSession,
            selected_trees,
            num_features,
            _build_gbt_regressor(len(selected_trees)),
        )
    if not training.test_rows:
        return _build_gbt_regressor(MOST_BOOSTED_TREES).fit(training.examples())
    model, rmse_curve = _fit_mllib_gbt(training, patience)
    return _truncate_model(model, rmse_curve.index(min(rmse_curve)) + 1)


def fit_forest(training: TrainingSet) -> RandomForestRegressionModel:
    """Fit a random forest on the train split only. Every tree samples from the entire split."""
    if training.train_rows > MOST_UNBINNED_ROWS:
        train_array_df = training.examples(as_array=True).filter("NOT is_test")
        return forest.fit(
            train_array_df,
            training.train_rows,
            _build_forest_regressor(FOREST_TREES, SEED),
        )
    train_df = training.examples().filter("NOT is_test")
    if training.train_rows * FOREST_TREES <= MOST_ROW_TREES:
        return (
            _build_forest_regressor(FOREST_TREES, SEED)
            .setCacheNodeIds(True)
            .fit(train_df)
        )
    # MLlib adds the partition index to the seed, so consecutive seeds would repeat random draws.
    seeds = random.Random(SEED).sample(range(2**31), FOREST_TREES // GROVE_TREES)
    train_df.persist()
    try:
        subforests = map_concurrently(
            train_df.sparkSession,
            seeds,
            lambda seed: _build_forest_regressor(GROVE_TREES, seed).fit(train_df),
            _MAX_CONCURRENT_SUBFORESTS,
        )
    finally:
        train_df.unpersist()
    return _merge_forests(list(subforests.values()))


def compute_boosting_rmse_curve(
    training: TrainingSet, patience: int = EARLY_STOPPING_ROUNDS
) -> list[float]:
    """Return the test RMSE per round, stopping after ``patience`` rounds without improvement."""
    fit_gbt = (
        _fit_binned_gbt if training.train_rows > MOST_UNBINNED_ROWS else _fit_mllib_gbt
    )
    return fit_gbt(training, patience)[1]


def _fit_binned_gbt(
    training: TrainingSet, patience: int
) -> tuple[list[boosting.Tree], list[float]]:
    """Fit on binned rows and return the trees and RMSE curve up to the early stopping round.

    If there are no test rows, return all trees and an empty curve.
    """
    examples_df = training.examples(as_array=True)
    estimator = _build_gbt_regressor(MOST_BOOSTED_TREES)
    if not training.test_rows:
        return [
            tree
            for tree, _ in boosting.boost(examples_df, training.train_rows, estimator)
        ], []
    trees, squared_error_sums = zip(
        *boosting.boost(examples_df, training.train_rows, estimator, patience)
    )
    rmse_curve = [math.sqrt(sse / training.test_rows) for sse in squared_error_sums]
    stop_round = _find_early_stopping_round(rmse_curve, patience)
    return list(trees[:stop_round]), rmse_curve[:stop_round]


def _fit_mllib_gbt(
    training: TrainingSet, patience: int
) -> tuple[GBTRegressionModel, list[float]]:
    """Fit with MLlib and return the model and its RMSE curve up to the early stopping round.

    The model may contain trees beyond that round. MLlib cannot add trees to a fitted model, so if
    early stopping has not triggered, the model is refit with more trees. The earlier trees are
    identical because the seed and data are the same.
    """
    examples_df = training.examples()
    # Larger datasets need more rounds to converge. A poor estimate affects only the runtime.
    num_trees = min(
        patience + max(math.isqrt(training.train_rows // 6), 25), MOST_BOOSTED_TREES
    )
    while True:
        model = _build_gbt_regressor(num_trees).fit(examples_df.filter("NOT is_test"))
        mse_curve = model.evaluateEachIteration(
            examples_df.filter("is_test"), "squared"
        )
        rmse_curve = [math.sqrt(mse) for mse in mse_curve]
        stop_round = _find_early_stopping_round(rmse_curve, patience)
        if stop_round is not None or num_trees == MOST_BOOSTED_TREES:
            return model, rmse_curve[:stop_round]
        num_trees = min(2 * num_trees, MOST_BOOSTED_TREES)


def _truncate_model(model: GBTRegressionModel, num_trees: int) -> GBTRegressionModel:
    """Keep the first ``num_trees`` trees. Only MLlib's Java class can be constructed from trees."""
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    copy_array = getattr(jvm, "scala.Array").copyOf
    model_args = (
        java_model.uid(),
        copy_array(java_model.trees(), num_trees),
        copy_array(java_model.treeWeights(), num_trees),
    )
    java_class = getattr(jvm, "org.apache.spark.ml.regression.GBTRegressionModel")
    truncated_model = java_class(*model_args, model.numFeatures)
    return GBTRegressionModel(
        java_model.copyValues(truncated_model, java_model.extractParamMap())
    )


def _merge_forests(
    subforests: Sequence[RandomForestRegressionModel],
) -> RandomForestRegressionModel:
    """Merge the trees of all subforests into a single random forest model."""
    jvm = SparkSession.active()._jvm
    first_forest = subforests[0]._java_obj
    trees = [tree for subforest in subforests for tree in subforest._java_obj.trees()]
    java_trees = getattr(jvm, "scala.Array").copyOf(first_forest.trees(), len(trees))
    for index, tree in enumerate(trees):
        java_trees[index] = tree
    java_class = getattr(
        jvm, "org.apache.spark.ml.regression.RandomForestRegressionModel"
    )
    merged_forest = java_class(
        first_forest.uid(), java_trees, first_forest.numFeatures()
    )
    model = RandomForestRegressionModel(
        first_forest.copyValues(merged_forest, first_forest.extractParamMap())
    )
    model._transfer_params_from_java()
    return model.copy({model.numTrees: len(trees), model.seed: SEED})


def _find_early_stopping_round(errors: Sequence[float], patience: int) -> int | None:
    """Return the first 1-based round that is ``patience`` rounds past the best so far, if any."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index == patience:
            return index + 1
    return None


DEMAND = ModelSpec(
    forecast=forecasts.DEMAND,
    features=lambda drink_keys: features.demand_features(
        features.daily_counts(drink_keys)
    ),
    tiers=features.TIERS,
    moment=Field("event_date", "date"),
    target=Field("target_7d", "bigint"),
    inputs=(
        "machine_id",
        "prod_type",
        "lag_1",
        "lag_2",
        "lag_3",
        "lag_7",
        "lag_14",
        "rolling_7d",
        "rolling_14d",
        "rolling_30d",
        "same_day_last_week",
        "same_day_last_year",
        "last_7d_total",
        "trend",
        "day_of_week",
        "is_weekend",
        "week_of_year",
        "month",
        "quarter",
    ),
    missing=0,
    fit=fit_boosted_trees,
    load=GBTRegressionModel.load,
)

NEXT_CLEANING = ModelSpec(
    forecast=forecasts.NEXT_CLEANING,
    features=features.cleaning_features,
    tiers={FLEET_TIER: ()},
    moment=Field("timestamp_start", "timestamp_ntz"),
    target=Field("hours_until_next", "double"),
    inputs=(
        "machine_id",
        "hour_of_day",
        "day_of_week",
        "month",
        "is_weekend",
        "rolling_avg_3",
        "rolling_avg_5",
        "cleaning_count",
    ),
    missing=-1,
    fit=fit_forest,
    load=RandomForestRegressionModel.load,
    trees_at_once=FOREST_TREES,
)

MODEL_SPECS = (DEMAND, NEXT_CLEANING)
