"""Tests for training gradient-boosted trees sequentially on binned blocks of large datasets."""

from __future__ import annotations

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from brewlake.operators import boosting, learning
from brewlake.operators.learning import DEMAND
from brewlake.sources.scratch import materialize
from brewlake.sources.shipping import ship_library
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def training(spark) -> learning.TrainingSet:
    df = spark.range(3000).selectExpr(
        *(f"pmod(hash(id, '{name}'), 20) AS {name}" for name in DEMAND.inputs),
        "date_add(DATE '2020-01-01', int(id)) AS event_date",
        "50 * lag_1 + lag_2 * trend + pmod(hash(id), 400) AS target_7d",
        "'HIGH' AS tier",
        "IF(id % 3 = 0, 'test', 'train') AS split",
    )
    learner = replace(DEMAND, layout=learning.PartitionLayout(fewest_row_trees=1000))
    return learning.build_training_sets(learner, materialize(df))["HIGH"]


def test_trees_match_mllib_without_sampling(spark, training):
    estimator = (
        learning._build_gbt_regressor(3)
        .setSubsamplingRate(1.0)
        .setFeatureSubsetStrategy("1.0")
    )
    examples_df = training.examples()
    mllib_model = estimator.fit(examples_df.filter("NOT is_test"))
    trees, squared_errors = zip(
        *boosting.boost(examples_df, training.train_rows, estimator)
    )
    model = boosting.as_model(spark, trees, len(DEMAND.inputs), estimator)

    expected_mse = mllib_model.evaluateEachIteration(
        examples_df.filter("is_test"), "squared"
    )
    assert [error / training.test_rows for error in squared_errors] == pytest.approx(
        expected_mse
    )
    actual, expected = (
        fitted.transform(examples_df).collect() for fitted in (model, mllib_model)
    )
    assert [row.prediction for row in actual] == pytest.approx(
        [row.prediction for row in expected]
    )
    expected_importances = mllib_model.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(expected_importances)


def test_stops_early_and_saves_best_iteration(training, tmp_path, monkeypatch):
    monkeypatch.setattr(learning, "MOST_UNBINNED_ROWS", 0)
    noise_df = training.rows.withColumn("target_7d", expr("pmod(hash(event_date), 9)"))
    training = replace(training, rows=noise_df)
    with mock.patch.object(GBTRegressor, "fit", side_effect=AssertionError):
        with mock.patch.object(
            boosting, "_nodes", side_effect=boosting._nodes
        ) as tree_builder_spy:
            rmse_curve = learning.compute_boosting_rmse_curve(training, patience=2)
        model = learning.fit_boosted_trees(training, patience=2)
    best_iteration = rmse_curve.index(min(rmse_curve)) + 1
    assert (model.getNumTrees, len(rmse_curve), tree_builder_spy.call_count) == (
        best_iteration,
        best_iteration + 2,
        best_iteration + 2,
    )

    model.save(str(tmp_path / "booster"))
    predictions_df = DEMAND.predict(
        DEMAND.load(str(tmp_path / "booster")), noise_df.filter("split = 'test'")
    )
    rmse_df = predictions_df.selectExpr("sqrt(avg(pow(predicted - target_7d, 2)))")
    assert collect_sorted_rows(rmse_df) == [(pytest.approx(min(rmse_curve)),)]


def test_trees_are_independent_of_task_count(training):
    def fit_trees(num_tasks: int) -> list[boosting.Tree]:
        with mock.patch.object(boosting, "_tasks", return_value=num_tasks):
            iterations = boosting.boost(
                training.examples(),
                training.train_rows,
                learning._build_gbt_regressor(2),
            )
            return [tree for tree, _ in iterations]

    single_task_trees = fit_trees(1)
    assert training.partitions == 2 and single_task_trees == fit_trees(2)
    subsampling_rates = [
        tree.nodes[1].rows / training.train_rows for tree in single_task_trees
    ]
    assert subsampling_rates == pytest.approx([0.8, 0.8], abs=0.04)


def test_keeps_all_trees_without_test_rows(training, monkeypatch):
    monkeypatch.setattr(learning, "MOST_UNBINNED_ROWS", 0)
    monkeypatch.setattr(learning, "MOST_BOOSTED_TREES", 2)
    train_only = replace(
        training, rows=training.rows.filter("split = 'train'"), test_rows=0
    )
    assert learning.fit_boosted_trees(train_only).getNumTrees == 2


def test_feature_packing_does_not_change_trees(training, monkeypatch):
    def fit_trees(as_array: bool) -> list[tuple[boosting.Tree, float]]:
        examples_df = training.examples(as_array)
        return list(
            boosting.boost(
                examples_df, training.train_rows, learning._build_gbt_regressor(2)
            )
        )

    def count_feature_groups() -> int:
        return len(
            {encoding.line for encoding in boosting._digits([20] * len(DEMAND.inputs))}
        )

    packed_result = fit_trees(as_array=True)
    assert count_feature_groups() == 10
    monkeypatch.setattr(boosting, "_MOST_CODES", 20)
    assert count_feature_groups() == 19 and fit_trees(as_array=False) == packed_result


def test_evaluation_scans_test_rows_once_per_patience_window(training):
    estimator = learning._build_gbt_regressor(6).setMaxDepth(1)
    with mock.patch.object(
        boosting, "_nodes", side_effect=boosting._nodes
    ) as tree_builder_spy:
        iterations = boosting.boost(
            training.examples(), training.train_rows, estimator, patience=3
        )
        assert [tree_builder_spy.call_count for _ in iterations] == [4, 4, 4, 4, 6, 6]


def test_root_node_needs_extra_pass_only_if_accumulated_sums_are_lost(training):
    def fit_and_count_passes() -> tuple[list[tuple[boosting.Tree, float]], int]:
        estimator = learning._build_gbt_regressor(2).setMaxDepth(2)
        with mock.patch.object(
            boosting, "_summed", side_effect=boosting._summed
        ) as aggregation_spy:
            trees = list(
                boosting.boost(training.examples(), training.train_rows, estimator)
            )
        return trees, aggregation_spy.call_count

    def simulate_lost_accumulator_updates(
        train_rdd, encodings, sampling, accumulator
    ) -> np.ndarray:
        train_rdd.count()
        accumulator.value = {}
        return original_root(train_rdd, encodings, sampling, accumulator)

    original_root, (trees, num_passes) = boosting._root, fit_and_count_passes()
    assert num_passes == 2
    with mock.patch.object(boosting, "_root", simulate_lost_accumulator_updates):
        assert fit_and_count_passes() == (trees, 4)


def test_round_robin_repartition_distributes_rows_evenly(spark):
    ship_library(spark)
    sampling_keys = [
        *np.arange(120, dtype=np.uint32).reshape(3, 40),
        np.zeros(0, np.uint32),
    ]
    blocks = [
        boosting._EncodedBlock(np.stack([keys, keys]).astype(np.uint16), keys / 2, keys)
        for keys in sampling_keys
    ]
    partitions = (
        boosting._repartition_round_robin(
            spark.sparkContext.parallelize(blocks, 3), 2, 10
        )
        .glom()
        .collect()
    )
    assert [[len(block.lot) for block in partition] for partition in partitions] == [
        [10] * 6
    ] * 2
    rows_by_block = (
        zip(block.lot, block.residual, *block.codes)
        for partition in partitions
        for block in partition
    )
    assert sorted(row for rows in rows_by_block for row in rows) == [
        (n, n / 2, n, n) for n in range(120)
    ]
