"""Queries that build the history tables and features, and train and evaluate the models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewlake.functions import clock
from brewlake.operators import features, learning
from brewlake.operators.frames import create_small_df
from brewlake.operators.learning import ModelSpec
from brewlake.plans import history, models
from brewlake.plans.history import CLEANINGS, DRINKS, KeyHistory
from brewlake.queries.inputs import MANIFEST_HISTORY_START, Inputs, open_lake
from brewlake.session import map_concurrently, run_concurrently
from brewlake.sources.lake import Lake
from brewlake.sources.scratch import materialize
from brewlake.sources.tables import read_valid_parts

log = logging.getLogger(__name__)

TOP_DEMAND_INPUTS = 8

_ERROR_RANGES = ("min_mae", "max_mae", "min_rmse", "max_rmse")


def product_history_merge(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the deduplicated drink history: merge the backlog, then append new keys."""
    return _merge_and_read_history(spark, sf_dir, lake_dir, DRINKS)


def cleaning_history_merge(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the deduplicated cleaning start history: merge the backlog, then append new keys."""
    return _merge_and_read_history(spark, sf_dir, lake_dir, CLEANINGS)


def history_merge_report(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge both histories and report the source, existing and new key counts for each run.

    Unreadable Parquet part files are skipped; the report includes their count and names.
    """
    lake = open_lake(spark, lake_dir)
    histories = {"product": DRINKS, "cleaning": CLEANINGS}
    merge_results = map_concurrently(
        spark, histories, lambda name: _merge_history(lake, sf_dir, histories[name])
    )
    count_fields = dict.fromkeys(
        ("source_keys", "known_keys", "new_keys", "parts_skipped"), "bigint"
    )
    schema = {
        "history": "string",
        "merge_run": "int",
        **count_fields,
        "skipped_parts": "array<string>",
    }
    rows = [
        (name, *report, len(skipped_parts), skipped_parts)
        for name, (reports, skipped_parts) in merge_results.items()
        for report in reports
    ]
    return create_small_df(spark, rows, schema)


def product_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count drinks per machine, product and day as input to the demand forecast."""
    return features.daily_counts(Inputs(spark, sf_dir).keys(DRINKS))


def product_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the lag, rolling and calendar features, target and split for the demand models."""
    return Inputs(spark, sf_dir).features(learning.DEMAND)


def product_scoring_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active machine-product pairs with their forecast week and last week's count."""
    return features.demand_scoring_rows(
        materialize(product_daily_counts(spark, sf_dir))
    ).select(
        *features.SERIES_KEY,
        "tier",
        "last_active_date",
        "days_since_active",
        "rolling_7d",
        "rolling_30d",
        "week_start",
        "week_end",
        "last_7d_actual",
    )


def cleaning_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cleaning intervals, their rolling means, calendar features and dataset split."""
    return Inputs(spark, sf_dir).features(learning.NEXT_CLEANING)


def cleaning_scoring_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recently cleaned machines with the features of their latest cleaning."""
    return features.cleaning_scoring_rows(Inputs(spark, sf_dir).keys(CLEANINGS))


def history_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile both histories: size, machine count, date range, split sizes and target range."""
    inputs = Inputs(spark, sf_dir)
    demand_profile_df, cleaning_profile_df = run_concurrently(
        spark,
        lambda: features.demand_profile(inputs.keys(DRINKS)),
        lambda: features.cleaning_profile(inputs.keys(CLEANINGS)),
    )
    return demand_profile_df.unionByName(cleaning_profile_df)


def product_model_train(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train and save both demand models and return their predictions for the test year."""
    lake = _train_model(spark, sf_dir, lake_dir, learning.DEMAND)
    return lake.read(models.TABLES[learning.DEMAND].test_predictions)


def cleaning_model_train(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train and save the cleaning model and return its predictions for the test year."""
    lake = _train_model(spark, sf_dir, lake_dir, learning.NEXT_CLEANING)
    return lake.read(models.TABLES[learning.NEXT_CLEANING].test_predictions).drop(
        "tier"
    )


def product_model_metrics(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return test error metrics for both demand models and a constant baseline."""
    lake = _ensure_models(spark, sf_dir, lake_dir, learning.DEMAND)
    return lake.read(models.TABLES[learning.DEMAND].metrics)


def cleaning_model_metrics(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return test error metrics for the cleaning model and a constant baseline."""
    lake = _ensure_models(spark, sf_dir, lake_dir, learning.NEXT_CLEANING)
    return lake.read(models.TABLES[learning.NEXT_CLEANING].metrics).drop("tier")


def product_pair_errors(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return demand model test errors per machine-product pair, with each tier's min and max."""
    lake = _ensure_models(spark, sf_dir, lake_dir, learning.DEMAND)
    return models.errors_with_ranges(lake, learning.DEMAND).selectExpr(
        *features.SERIES_KEY,
        "tier",
        "test_rows AS combo_test_weeks",
        "baseline_mae",
        "mae AS combo_mae",
        "rmse AS combo_rmse",
        *_ERROR_RANGES,
    )


def cleaning_machine_errors(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return cleaning model test errors per machine, with the fleet-wide min and max."""
    lake = _ensure_models(spark, sf_dir, lake_dir, learning.NEXT_CLEANING)
    return models.errors_with_ranges(lake, learning.NEXT_CLEANING).selectExpr(
        "machine_id",
        "test_rows AS machine_test_rows",
        "baseline_mae",
        "mae AS machine_mae",
        "rmse AS machine_rmse",
        *_ERROR_RANGES,
        "min_test_rows",
        "max_test_rows",
    )


def model_feature_importance(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return feature importances: the top eight per demand model and all for the cleaning model."""
    learners = (learning.DEMAND, learning.NEXT_CLEANING)
    lake = _ensure_models(spark, sf_dir, lake_dir, *learners)
    demand_df, cleaning_df = (
        models.ranked_inputs(lake, learner) for learner in learners
    )
    return demand_df.filter(col("rank") <= TOP_DEMAND_INPUTS).unionByName(cleaning_df)


def product_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each demand model's test error by tree count, until 50 trees bring no improvement."""
    return models.early_stopping_trace(product_features(spark, sf_dir))


def _train_model(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, learner: ModelSpec
) -> Lake:
    lake = open_lake(spark, lake_dir)
    models.train(lake, learner, Inputs(spark, sf_dir).features(learner))
    return lake


def _ensure_models(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, *learners: ModelSpec
) -> Lake:
    """Open the lake and train any requested models that are not already saved in it."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    untrained = [
        learner for learner in learners if not models.is_trained(lake, learner)
    ]
    map_concurrently(
        spark,
        untrained,
        lambda learner: models.train(lake, learner, inputs.features(learner)),
    )
    return lake


def _merge_and_read_history(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, kept: KeyHistory
) -> DataFrame:
    lake = open_lake(spark, lake_dir)
    _merge_history(lake, sf_dir, kept)
    return lake.read(kept.table).drop("month_key")


def _merge_history(
    lake: Lake, sf_dir: str, kept: KeyHistory
) -> tuple[list[history.MergeReport], list[str]]:
    """Merge all readable files into a history; return the merge reports and corrupt part names.

    For a new history table, the backlog is merged first in a separate run.
    """
    fields_ddl = ", ".join(
        f"{name} string" for name in sorted({*kept.cells, *kept.category.required})
    )
    schema = f"feed_id bigint, source_file string, line_no bigint, {fields_ddl}"
    lines_df, valid_parts, corrupt_parts = read_valid_parts(
        lake.spark, sf_dir, kept.category.history_table, schema
    )
    if corrupt_parts:
        log.warning(
            "read %d part(s) and skipped %d: %s",
            len(valid_parts),
            len(corrupt_parts),
            corrupt_parts,
        )
    keys_df = kept.key_columns(lines_df)
    backlog_df = keys_df.filter(
        col("file_timestamp") < clock.timestamp_literal(MANIFEST_HISTORY_START)
    )
    batches = [keys_df] if lake.exists(kept.table) else [backlog_df, keys_df]
    return [history.merge(lake, kept, batch_df) for batch_df in batches], corrupt_parts
