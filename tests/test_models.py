"""Tests for the forecast models: reproducibility, data leakage and early stopping."""

from __future__ import annotations

from dataclasses import replace
from statistics import mean
from unittest import mock

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr
from brewlake.operators import learning
from brewlake.operators.learning import DEMAND, NEXT_CLEANING
from brewlake.plans import history
from brewlake.queries import training
from brewlake.queries.inputs import Inputs
from brewlake.session import run_concurrently
from brewlake.sources.lake import Lake
from brewlake.sources.scratch import materialize
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def fleet(data_dir) -> str:
    """Return the path to a dataset with enough history for models to beat a constant baseline."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def trained(spark, fleet, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("trained")))
    run_concurrently(
        spark,
        lambda: training.product_model_train(spark, fleet, lake.root),
        lambda: training.cleaning_model_train(spark, fleet, lake.root),
    )
    return lake


@pytest.mark.parametrize(
    ("learner", "options"), [(DEMAND, {"patience": 3}), (NEXT_CLEANING, {})]
)
def test_model_is_independent_of_default_parallelism(spark, tables, learner, options):
    features_df = learner.with_tier(Inputs(spark, tables).features(learner)).filter(
        "split IS NOT NULL"
    )
    learner = replace(learner, layout=learning.PartitionLayout(fewest_row_trees=100))
    training_set = learning.build_training_sets(learner, materialize(features_df))[
        min(learner.tiers)
    ]
    assert training_set.partitions > 2

    def fit_and_predict(num_cores: int) -> list[float]:
        with mock.patch.object(SparkContext, "defaultParallelism", num_cores):
            model = learner.fit(training_set, **options)
        return [
            value
            for (value,) in collect_sorted_rows(
                learner.predict(model, training_set.rows), "predicted"
            )
        ]

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(64))


def test_held_out_labels_do_not_leak_into_forest(spark, tables):
    features_df = NEXT_CLEANING.with_tier(Inputs(spark, tables).features(NEXT_CLEANING))
    dataset_df = materialize(features_df.filter("split IS NOT NULL"))
    corrupted_label = expr("IF(split = 'test', 9999, hours_until_next)")
    corrupted_df = dataset_df.withColumn("hours_until_next", corrupted_label)

    def fit_and_predict(input_df):
        model = learning.fit_forest(
            learning.build_training_sets(NEXT_CLEANING, input_df)["ALL"]
        )
        return [
            value
            for (value,) in collect_sorted_rows(
                NEXT_CLEANING.predict(model, dataset_df), "predicted"
            )
        ]

    assert fit_and_predict(corrupted_df) == pytest.approx(fit_and_predict(dataset_df))


def test_early_stopping_selects_iteration_with_lowest_rmse(spark, tables):
    features_df = materialize(
        Inputs(spark, tables).features(DEMAND).filter("split IS NOT NULL")
    )
    high_tier = learning.build_training_sets(DEMAND, features_df)["HIGH"]
    rmse_curve = learning.compute_boosting_rmse_curve(high_tier, patience=3)
    predictions_df = DEMAND.predict(
        learning.fit_boosted_trees(high_tier, 3),
        high_tier.rows.filter("split = 'test'"),
    )
    (rmse,) = predictions_df.selectExpr(
        "sqrt(avg(pow(predicted - target_7d, 2)))"
    ).first()
    assert rmse == pytest.approx(min(rmse_curve))
