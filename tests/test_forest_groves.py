"""Tests for training a random forest in batches of trees on large datasets."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.ml.regression import RandomForestRegressor

from brewlake.operators import learning
from brewlake.operators.learning import NEXT_CLEANING
from brewlake.sources.scratch import materialize
from tests.support import collect_sorted_rows


def test_tree_batches_merge_into_one_forest_that_can_be_saved(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(learning, "MOST_ROW_TREES", 0)
    monkeypatch.setattr(learning, "GROVE_TREES", 50)
    cleaning_starts_df = spark.range(400).selectExpr(
        "id % 4 AS machine_id",
        "timestampadd(HOUR, int(id DIV 4 * 20 * (1 + id % 4) + id % 7), TIMESTAMP_NTZ '2020-01-01')"
        " AS timestamp_start",
    )
    features_df = materialize(
        NEXT_CLEANING.with_tier(NEXT_CLEANING.features(cleaning_starts_df))
    )
    original_fit = RandomForestRegressor.fit
    with mock.patch.object(
        RandomForestRegressor, "fit", autospec=True, side_effect=original_fit
    ) as mock_fit:
        forest = learning.fit_forest(
            learning.build_training_sets(NEXT_CLEANING, features_df)["ALL"]
        )
    assert [call.args[0].getNumTrees() for call in mock_fit.call_args_list] == [50] * 4
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getSeed()) == (200, 12, 42)
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 200
    assert sum(forest.featureImportances.toArray()) == pytest.approx(1)

    forest.save(str(tmp_path / "forest"))
    reloaded = NEXT_CLEANING.load(str(tmp_path / "forest"))
    predictions_df = NEXT_CLEANING.predict(forest, features_df)
    assert collect_sorted_rows(
        NEXT_CLEANING.predict(reloaded, features_df)
    ) == collect_sorted_rows(predictions_df)
    assert (
        predictions_df.selectExpr("avg(abs(predicted - hours_until_next))").first()[0]
        < 5
    )
