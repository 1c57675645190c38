"""Queries that clean landed files into the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.categories import CLEANING, MESSAGE, PRODUCT, RINSE, LogCategory
from brewlake.functions.clock import utc_now
from brewlake.operators import manifests
from brewlake.plans import silver
from brewlake.queries.inputs import Inputs, open_lake
from brewlake.sources import logfiles


def silver_product_clean(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed drink rows, deduplicated per file and with coffee and milk flags."""
    return _clean_and_read_category(spark, sf_dir, lake_dir, PRODUCT)


def silver_cleaning_clean(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed cleaning cycle rows, deduplicated per file and without composite fields."""
    return _clean_and_read_category(spark, sf_dir, lake_dir, CLEANING)


def silver_rinse_clean(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed rinse rows, setting unmeasured flows to null and adding the active side."""
    return _clean_and_read_category(spark, sf_dir, lake_dir, RINSE)


def silver_message_clean(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write typed alert rows, splitting each code into a prefix and a number."""
    return _clean_and_read_category(spark, sf_dir, lake_dir, MESSAGE)


def silver_full_scan(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean all raw files, parsing each by its own header, and return the outcome per file."""
    files = _run_full_scan(spark, sf_dir, lake_dir).files
    return files.filter("outcome != 'displaced'").selectExpr(
        "feed_id",
        "source_file AS file_name",
        "category",
        "file_date",
        "outcome",
        "missing",
        "lines_read",
        "rows_written",
    )


def silver_scan_summary(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean all raw files and return the cleaned, skipped and failed counts per category."""
    return _run_full_scan(spark, sf_dir, lake_dir).summary


def silver_incremental(
    spark: SparkSession, sf_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the files in pending manifests and mark manifests with no failures as done."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    report = silver.clean_pending(
        lake, inputs.lines(), utc_now(), inputs["ingest_manifests"]
    )
    return report.summary.drop("ingestion_timestamp")


def silver_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview incremental cleaning for each pending file without opening it or writing data."""
    manifests_df = Inputs(spark, sf_dir)["ingest_manifests"]
    return manifests.build_cleaning_plan(
        manifests_df, manifests.done_manifest_files(manifests_df)
    )


def _run_full_scan(
    spark: SparkSession, sf_dir: str, lake_dir: str | None
) -> silver.CleaningReport:
    inputs = Inputs(spark, sf_dir)
    files = logfiles.categorize_files(inputs["share_files"])
    processed_files = manifests.done_manifest_files(inputs["ingest_manifests"])
    return silver.clean_all(
        open_lake(spark, lake_dir), files, utc_now(), processed_files
    )


def _clean_and_read_category(
    spark: SparkSession, sf_dir: str, lake_dir: str | None, category: LogCategory
) -> DataFrame:
    lake = open_lake(spark, lake_dir)
    silver.clean_all(
        lake, {category: Inputs(spark, sf_dir)[category.history_table]}, utc_now()
    )
    return lake.read(silver.ROWS[category]).drop("ingestion_timestamp", "file_date")
