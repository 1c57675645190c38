"""Validate and publish forecast deliveries, and report on published forecasts.

A delivery is the set of rows sharing a ``delivered_at``. It may contain several runs, and a run
may be delivered more than once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
)

from brewlake.functions import clock
from brewlake.functions.values import finite_or_null, nan_to_null, translate
from brewlake.operators import dimensions
from brewlake.operators.features import MAX_GAP_SECONDS, SERIES_KEY, MIN_GAP_SECONDS
from brewlake.operators.frames import require_columns, union_all
from brewlake.operators.skew import lookup_join, with_global_row_number
from brewlake.operators.timeline import with_adjacent_cleanings
from brewlake.sources.scratch import materialize

# Maximum hours until the next cleaning for each urgency level, most urgent first.
URGENCY_HOURS = {"URGENT": 24, "SOON": 72, "OK": 168, "FINE": float("inf")}

_RUN_DATE_COLUMN = "prediction_run_date"


@dataclass(frozen=True, eq=False)
class ForecastSpec:
    """Definition of a forecast type.

    ``keys`` maps natural key columns to their surrogate keys. ``required`` is the subset of
    ``columns`` that a delivery must include. Accuracy is reported for each of ``tolerances``.
    """

    name: str
    keys: Mapping[str, str]
    columns: Mapping[str, str]
    required: tuple[str, ...]
    tolerances: tuple[int, ...]

    def __repr__(self) -> str:
        return self.name


DEMAND = ForecastSpec(
    name="product",
    keys={"machine_id": "machine_key", "prod_type": "product_key"},
    columns={
        "machine_id": "bigint",
        "prod_type": "int",
        "prod_type_name": "string",
        "tier": "string",
        "week_start": "date",
        "week_end": "date",
        "predicted_count": "bigint",
        "last_7d_actual": "bigint",
        "days_since_active": "int",
        "combo_mae": "double",
        "combo_rmse": "double",
        "combo_test_weeks": "int",
        _RUN_DATE_COLUMN: "timestamp_ntz",
    },
    required=(
        "machine_id",
        "prod_type",
        "week_start",
        "week_end",
        "predicted_count",
        _RUN_DATE_COLUMN,
    ),
    tolerances=(10, 25, 50, 100),
)

NEXT_CLEANING = ForecastSpec(
    name="cleaning",
    keys={"machine_id": "machine_key"},
    columns={
        "machine_id": "bigint",
        "last_cleaning_date": "timestamp_ntz",
        "days_since_last_cleaning": "int",
        "predicted_hours": "double",
        "predicted_days": "double",
        "next_cleaning_approx": "timestamp_ntz",
        "urgency": "string",
        _RUN_DATE_COLUMN: "timestamp_ntz",
        "machine_mae": "double",
        "machine_rmse": "double",
        "machine_test_rows": "int",
    },
    required=("machine_id", "last_cleaning_date", "predicted_hours", _RUN_DATE_COLUMN),
    tolerances=(6, 12, 24, 48),
)


def cleaning_forecast_columns(hours: Column) -> dict[str, Column]:
    """Derive forecast columns from the predicted hours after ``last_cleaning_date``.

    All columns are null unless ``hours`` is finite.
    """
    hours = finite_or_null(hours)
    seconds = F.round(hours * clock.SECONDS_PER_HOUR).try_cast("bigint")
    levels = (
        when(hours <= max_hours, level) for level, max_hours in URGENCY_HOURS.items()
    )
    return {
        "predicted_days": bround(hours / 24, 2),
        "next_cleaning_approx": clock.add_seconds("last_cleaning_date", seconds),
        "urgency": coalesce(*levels),
    }


def prepare_deliveries(
    deliveries_df: DataFrame,
    forecast: ForecastSpec,
    machines_df: DataFrame,
    codes_df: DataFrame | None,
) -> DataFrame:
    """Conform deliveries to the forecast schema, replace NaN with null and add dimension keys.

    Unresolved keys are null. ``codes_df`` is only required for demand forecasts.
    """
    require_columns(
        deliveries_df, [*forecast.required, "delivered_at"], f"{forecast.name} forecast"
    )

    def conform_column(name: str, dtype: str) -> Column:
        if name not in deliveries_df.columns:
            return lit(None).cast(dtype).alias(name)
        return (nan_to_null(name) if dtype == "double" else col(name)).alias(name)

    df = deliveries_df.select(
        *map(conform_column, *zip(*forecast.columns.items())), "delivered_at"
    )
    salt_cols = [*forecast.keys, _RUN_DATE_COLUMN, "delivered_at"]
    df = lookup_join(
        df, dimensions.machine_keys(machines_df), ["machine_id"], salt_cols
    )
    if forecast is DEMAND:
        attributes = ["code_key AS product_key"]
        product = col("prod_type")
        return dimensions.with_code_attributes(
            df, product, codes_df, "product", attributes, salt_cols
        )
    derived_cols = cleaning_forecast_columns(col("predicted_hours"))
    return df.withColumns(
        {name: coalesce(name, value) for name, value in derived_cols.items()}
    )


def find_missing_keys(prepared_df: DataFrame, forecast: ForecastSpec) -> DataFrame:
    """Return each delivery's unknown machines and products. A delivery with any is rejected."""
    unmatched_df = union_all(
        prepared_df.filter(f"{surrogate_key} IS NULL").selectExpr(
            f"'{forecast.name}' AS forecast",
            "delivered_at",
            f"'{natural_key}' AS key_name",
            f"bigint({natural_key}) AS missing_value",
        )
        for natural_key, surrogate_key in forecast.keys.items()
    )
    return unmatched_df.groupBy(*unmatched_df.columns).agg(
        count("*").alias("forecast_rows")
    )


def get_latest_accepted_rows(
    prepared_df: DataFrame, forecast: ForecastSpec
) -> DataFrame:
    """Return the rows of the latest accepted delivery for each run.

    Equivalent to applying the deliveries sequentially, but computed in one pass.
    """
    keys_resolved = F.expr(
        " AND ".join(f"{key} IS NOT NULL" for key in forecast.keys.values())
    )
    latest_df = materialize(
        prepared_df.groupBy("delivered_at", _RUN_DATE_COLUMN)
        .agg(F.min(keys_resolved).alias("resolves"))
        .withColumn(
            "accepted", F.min("resolves").over(Window.partitionBy("delivered_at"))
        )
        .filter("accepted")
        .groupBy(_RUN_DATE_COLUMN)
        .agg(F.max("delivered_at").alias("delivered_at"))
    )
    return lookup_join(
        prepared_df,
        latest_df,
        [_RUN_DATE_COLUMN, "delivered_at"],
        list(forecast.keys),
        "left_semi",
    )


def demand_summary(published_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Aggregate each published demand run by product and tier."""
    group_keys = [_RUN_DATE_COLUMN, "prod_type", "tier"]
    metrics = {
        "machines": count("*"),
        "total_pred": F.sum("predicted_count"),
        "avg_per_machine": avg("predicted_count"),
        "avg_combo_mae": avg("combo_mae"),
    }
    summary_df = published_df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return with_product_name(summary_df, catalog_df, [_RUN_DATE_COLUMN]).select(
        *group_keys, "prod_type_name", *metrics
    )


def with_product_name(
    df: DataFrame, catalog_df: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``prod_type_name`` from the catalog."""
    attributes = ["label AS prod_type_name"]
    product = col("prod_type")
    return dimensions.with_code_attributes(
        df, product, catalog_df, "product", attributes, salt_cols
    )


def urgency_summary(published_df: DataFrame) -> DataFrame:
    """Return the count and share of machines per urgency level for each published cleaning run."""
    level_ranks = {level: rank for rank, level in enumerate(URGENCY_HOURS, start=1)}
    run_total = F.sum("machines").over(Window.partitionBy(_RUN_DATE_COLUMN))
    return (
        published_df.filter("urgency IS NOT NULL")
        .groupBy(
            _RUN_DATE_COLUMN,
            "urgency",
            translate(col("urgency"), level_ranks).alias("urgency_order"),
        )
        .agg(count("*").alias("machines"))
        .withColumn("share_pct", 100 * col("machines") / run_total)
    )


def build_cleaning_worklist(
    published_df: DataFrame, machines_df: DataFrame
) -> DataFrame:
    """Rank all machines in the latest published cleaning run, most urgent first."""
    latest_df = published_df.filter(
        col(_RUN_DATE_COLUMN) == published_df.select(F.max(_RUN_DATE_COLUMN)).scalar()
    )
    enriched_df = latest_df.join(
        machines_df.select("machine_key", "machine_name", "location"), "machine_key"
    )
    sort_order = [asc_nulls_last("predicted_hours"), asc("machine_id")]
    return with_global_row_number(enriched_df, "priority", sort_order).select(
        "machine_id",
        "priority",
        "machine_name",
        "location",
        _RUN_DATE_COLUMN,
        "last_cleaning_date",
        "predicted_hours",
        "next_cleaning_approx",
        "urgency",
    )


def error_metrics(
    error: Column, actual: Column, tolerances: Sequence[int] = ()
) -> list[Column]:
    """Aggregate an absolute error into MAE, RMSE, MAPE and the percentage within each tolerance."""
    mae = avg(error)
    # Clamp RMSE to MAE: when all errors are equal, rounding could push it slightly below.
    rmse = greatest(sqrt(avg(F.pow(error, 2))), mae)
    return [
        mae.alias("mae"),
        rmse.alias("rmse"),
        (100 * avg(error / greatest(actual, lit(1)))).alias("mape_pct"),
        *(
            (100 * avg((error <= tolerance).cast("int"))).alias(
                f"within_{tolerance}_pct"
            )
            for tolerance in tolerances
        ),
    ]


def demand_accuracy(published_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute error metrics per series for published forecasts whose week has ended."""
    daily_df = materialize(daily_df)
    start = col("week_start")
    end = col("week_end")
    # Deduplicate forecast weeks across runs and look them up by day, so every join key is unique.
    completed_df = published_df.filter(
        end <= daily_df.select(F.max("event_date")).scalar()
    )
    week_keys = [*SERIES_KEY, "week_start", "week_end"]
    actuals_df = (
        completed_df.select(*week_keys)
        .distinct()
        .withColumn("event_date", explode(when(start <= end, sequence(start, end))))
        .join(daily_df, [*SERIES_KEY, "event_date"])
        .groupBy(*week_keys)
        .agg(F.sum("products").alias("actual"))
    )
    actual = coalesce("actual", lit(0))
    error = F.abs(actual.cast("double") - col("predicted_count"))
    return (
        completed_df.join(actuals_df, week_keys, "left")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("forecasts"),
            *error_metrics(error, actual, DEMAND.tolerances),
        )
    )


def cleaning_accuracy(published_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Compute per-machine errors in hours between published forecasts and actual next cleanings."""
    predictions_df = published_df.filter("next_cleaning_approx IS NOT NULL").selectExpr(
        "machine_id", "last_cleaning_date AS at", "next_cleaning_approx"
    )
    timeline_df = with_adjacent_cleanings(
        predictions_df.select("machine_id", "at"),
        starts_df.selectExpr("machine_id", "timestamp_start AS at"),
    )
    actual = clock.hours_between("at", "next_cleaning")
    error = F.abs(clock.hours_between("next_cleaning_approx", "next_cleaning"))
    is_valid_gap = actual.between(
        MIN_GAP_SECONDS / clock.SECONDS_PER_HOUR,
        MAX_GAP_SECONDS / clock.SECONDS_PER_HOUR,
    )
    metrics = error_metrics(error, actual, NEXT_CLEANING.tolerances)
    return (
        predictions_df.join(
            timeline_df.filter((col("events") > 0) & is_valid_gap), ["machine_id", "at"]
        )
        .groupBy("machine_id")
        .agg(count("*").alias("forecasts"), *metrics)
    )
