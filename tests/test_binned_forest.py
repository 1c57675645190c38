"""Tests for random forest training on binned blocks, used for very large datasets."""

from __future__ import annotations

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import lit

from brewlake.operators import forest, learning
from brewlake.operators.learning import NEXT_CLEANING
from brewlake.sources.scratch import materialize
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def training(spark) -> learning.TrainingSet:
    df = spark.range(3000).selectExpr(
        *(f"pmod(hash(id, '{name}'), 12) AS {name}" for name in NEXT_CLEANING.inputs),
        "timestampadd(HOUR, int(id), TIMESTAMP_NTZ '2020-01-01') AS timestamp_start",
        "9 * rolling_avg_5 + month * hour_of_day + pmod(hash(id), 400) / 7 AS hours_until_next",
        "'ALL' AS tier",
        "IF(id % 3 = 0, 'test', 'train') AS split",
    )
    learner = replace(NEXT_CLEANING, layout=learning.PartitionLayout(spread=2))
    return learning.build_training_sets(learner, materialize(df))["ALL"]


@pytest.fixture
def always_binned(monkeypatch) -> None:
    monkeypatch.setattr(learning, "MOST_UNBINNED_ROWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", mock.Mock(side_effect=AssertionError)
    )


def get_tree_splits(model) -> list[str]:
    return [tree.toDebugString.partition("\n")[2] for tree in model.trees]


def test_trees_match_mllib_without_sampling(training):
    estimator = (
        learning._build_forest_regressor(2, 42)
        .setBootstrap(False)
        .setFeatureSubsetStrategy("1.0")
    )
    train_df = training.examples().filter("NOT is_test")
    mllib_model = estimator.fit(train_df)
    model = forest.fit(train_df, training.train_rows, estimator)
    actual, expected = (
        fitted.transform(train_df).collect() for fitted in (model, mllib_model)
    )
    expected_predictions = pytest.approx([row.prediction for row in expected], abs=1e-4)
    assert [row.prediction for row in actual] == expected_predictions
    assert model.totalNumNodes == mllib_model.totalNumNodes
    expected_importances = mllib_model.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=1e-3
    )


def test_large_forest_trains_all_trees_and_can_be_saved_and_loaded(
    training, tmp_path, always_binned
):
    model = learning.fit_forest(training)
    assert (model.getNumTrees, model.getMaxDepth(), model.getSeed()) == (200, 12, 42)
    assert (
        len(set(get_tree_splits(model))) == 200
        and max(tree.depth for tree in model.trees) == 12
    )

    model.save(str(tmp_path / "forest"))
    reloaded = NEXT_CLEANING.load(str(tmp_path / "forest"))
    test_df = training.rows.filter("split = 'test'")
    predictions_df = NEXT_CLEANING.predict(model, test_df)
    assert collect_sorted_rows(
        NEXT_CLEANING.predict(reloaded, test_df)
    ) == collect_sorted_rows(predictions_df)
    targets, predictions = np.array(
        collect_sorted_rows(predictions_df, "hours_until_next", "predicted")
    ).T
    assert (
        abs(targets - predictions).mean()
        < 0.5 * abs(targets - training.baseline).mean()
    )


def test_trees_are_independent_of_test_rows_and_task_count(
    training, monkeypatch, always_binned
):
    monkeypatch.setattr(learning, "FOREST_TREES", 3)
    single_task_model = learning.fit_forest(training)
    monkeypatch.setattr(forest, "_TASK_ROWS", 1000)
    train_only = replace(
        training, rows=training.rows.filter("split = 'train'"), test_rows=0
    )
    assert get_tree_splits(learning.fit_forest(train_only)) == get_tree_splits(
        single_task_model
    )


def test_predictions_stay_within_training_target_range(
    training, monkeypatch, always_binned
):
    monkeypatch.setattr(learning, "FOREST_TREES", 2)
    constant_target_df = training.rows.withColumn("hours_until_next", lit(0.1))
    model = learning.fit_forest(replace(training, rows=constant_target_df))
    assert set(
        collect_sorted_rows(
            NEXT_CLEANING.predict(model, constant_target_df), "predicted"
        )
    ) == {(0.1,)}


def test_bootstrap_samples_with_replacement_independently_per_tree():
    params = forest._TreeParams(42, 12, 5, True, 8, 3, 32)
    sampling_keys = np.random.default_rng(0).integers(
        2**32, size=100_000, dtype=np.uint32
    )
    sample_counts = np.array(
        [
            forest._bootstrap_counts(params, tree_index, sampling_keys)
            for tree_index in range(20)
        ]
    )
    assert sample_counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert (sample_counts == 0).mean(axis=1) == pytest.approx(1 / np.e, abs=0.01)
    assert np.cov(sample_counts) == pytest.approx(np.eye(20), abs=0.03)


def test_task_count_scales_with_rows_and_task_size_stays_bounded(
    training, monkeypatch, always_binned
):
    monkeypatch.setattr(learning, "FOREST_TREES", 1)
    monkeypatch.setattr(forest, "_TASK_ROWS", 500)
    learner = replace(
        NEXT_CLEANING, layout=learning.PartitionLayout(spread=1, most_rows=250)
    )
    partition_sizes = []

    def record_partition_sizes(blocks, *_) -> None:
        partition_sizes.append(
            blocks.map(lambda block: len(block.lot)).glom().map(sum).collect()
        )
        raise InterruptedError

    monkeypatch.setattr(forest, "_grove", record_partition_sizes)
    for num_rows in (1000, 2000):
        train_df = (
            training.rows.filter("split = 'train'")
            .orderBy("timestamp_start")
            .limit(num_rows)
        )
        with pytest.raises(InterruptedError):
            learning.fit_forest(
                replace(training, learner=learner, rows=train_df, train_rows=num_rows)
            )
    assert [(len(sizes), sum(sizes)) for sizes in partition_sizes] == [
        (2, 1000),
        (4, 2000),
    ]
    assert max(map(max, partition_sizes)) < 600
