"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from brewlake.categories import CATEGORIES, LogCategory
from brewlake.functions.values import round_measure
from brewlake.operators import dimensions
from brewlake.operators.facts import ALERTS, PRODUCTION
from brewlake.operators.features import SERIES_KEY
from brewlake.operators.frames import union_all
from brewlake.operators.silver import LINEAGE_COLUMNS, silver_name
from brewlake.plans import silver, warehouse
from brewlake.queries.inputs import Inputs, open_lake
from brewlake.streaming import live_tables, loads


def stream_files_to_silver(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream raw files of all categories, including late files, to silver and return its rows."""
    lake = open_lake(spark, lake_dir)
    loads.files_to_silver(
        lake, Inputs(spark, sf_dir).stream("share_files")
    ).awaitTermination()

    def read_events(category: LogCategory) -> DataFrame:
        machine_col, time_col, code_col = (
            *map(silver_name, category.required),
            "NULL",
        )[:3]
        return lake.read(silver.ROWS[category]).selectExpr(
            *LINEAGE_COLUMNS,
            f"'{category.name}' AS category",
            machine_col,
            f"{time_col} AS event_time",
            f"string({code_col}) AS event_code",
            "file_timestamp",
        )

    return union_all(map(read_events, CATEGORIES))


def stream_production_load(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream production facts exactly once, even if files are redelivered or batches replayed."""
    inputs = Inputs(spark, sf_dir)
    lake = inputs.warehouse(lake_dir)
    loads.stream_lines_to_facts(
        lake, PRODUCTION, inputs.stream("product_history")
    ).awaitTermination()
    facts_df = lake.read(warehouse.FACT_TABLES[PRODUCTION]).select(
        *PRODUCTION.all_columns
    )
    rounded_measures = {name: round_measure(name) for name in PRODUCTION.measures}
    return facts_df.drop(*LINEAGE_COLUMNS).withColumns(rounded_measures)


def stream_alert_load(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream alert facts, adding new codes to the dimension, then aggregate the alerts by code."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    warehouse.set_up(lake, codes=inputs["dim_codes"])
    loads.stream_lines_to_facts(
        lake, ALERTS, inputs.stream("message_history")
    ).awaitTermination()
    aggregations = {
        "alerts": count("*"),
        "machines": count_distinct("machine_id"),
        "first_seen": F.min("source_timestamp"),
        "last_seen": F.max("source_timestamp"),
    }
    alert_stats_df = (
        lake.read(warehouse.FACT_TABLES[ALERTS])
        .groupBy(col("alert_type_key").alias("code_key"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    codes_df = dimensions.with_is_new(
        lake.read(warehouse.CODES), inputs["dim_codes"], dimensions.CODE_NATURAL_KEY
    )
    alert_codes_df = dimensions.select_dimension_codes(
        codes_df, "alert", "code AS alert_code", "code_key", "is_new"
    )
    return alert_codes_df.join(alert_stats_df, "code_key").select(
        *alert_codes_df.columns, *aggregations
    )


def stream_product_daily_counts(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily drink counts, correcting past days for late-arriving data."""
    lake = open_lake(spark, lake_dir)
    lines_df = Inputs(spark, sf_dir).stream("product_history")
    live_tables.start_daily_counts_stream(lake, lines_df).awaitTermination()
    return lake.read(live_tables.DAILY_COUNTS).select(
        *SERIES_KEY, "event_date", "products"
    )


def stream_last_cleaning(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update each machine's latest cleaning and recent cleaning intervals."""
    lake = open_lake(spark, lake_dir)
    lines_df = Inputs(spark, sf_dir).stream("cleaning_history")
    live_tables.start_last_cleanings_stream(lake, lines_df).awaitTermination()
    return lake.read(live_tables.LAST_CLEANINGS).drop("recent_starts")


def stream_ingest_progress(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the manifests to track ingestion progress and backlog per feed and category."""
    lake = open_lake(spark, lake_dir)
    manifests_df = Inputs(spark, sf_dir).stream("ingest_manifests")
    live_tables.start_ingest_progress_stream(lake, manifests_df).awaitTermination()
    return lake.read(live_tables.INGEST_PROGRESS)
