"""Operations on manifests, which list the files landed by each ingestion run of a feed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from brewlake.categories import CATEGORY_NAMES, LogCategory
from brewlake.functions import clock, filenames
from brewlake.operators.frames import union_all
from brewlake.operators.silver import FILE_KEY
from brewlake.operators.skew import lookup_join

MANIFEST_KEY = ("feed_id", "manifest_name")
LANDED_FILE_KEY = ("category", *FILE_KEY)
_ENTRY_ORDER = ("manifest_name", "entry_no")


def explode_entries(manifests_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per manifest entry, with its 1-based position, category and ``fields``."""
    # Exploding the whole array prevents nested column pruning, so zip the required fields first.
    zipped_fields = arrays_zip(
        *(col(f"files.{name}").alias(name) for name in ("category", *fields))
    )
    exploded_df = manifests_df.select(
        *MANIFEST_KEY, "is_done", posexplode(zipped_fields).alias("index", "entry")
    )
    return exploded_df.selectExpr(
        *MANIFEST_KEY, "is_done", "index + 1 AS entry_no", "entry.*"
    )


def listed_files(manifests_df: DataFrame) -> DataFrame:
    """Return manifest entries with ``bronze_name`` renamed to ``source_file``, as used downstream."""
    return explode_entries(manifests_df, "bronze_name").withColumnRenamed(
        "bronze_name", "source_file"
    )


def done_manifest_files(manifests_df: DataFrame) -> DataFrame:
    """Return the files that completed manifests mark as cleaned. May contain duplicates."""
    entries_df = listed_files(manifests_df.filter("is_done"))
    return entries_df.filter(
        filenames.parse_file_time("source_file").isNotNull()
    ).select(*LANDED_FILE_KEY)


def build_cleaning_plan(manifests_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Assign an ``action`` to each entry of the pending manifests without opening any files."""
    cleaned_keys_df = (
        cleaned_df.select(*LANDED_FILE_KEY)
        .distinct()
        .withColumn("is_cleaned", lit(True))
    )
    pending_df = listed_files(manifests_df.filter("NOT is_done"))
    pending_df = lookup_join(pending_df, cleaned_keys_df, LANDED_FILE_KEY, _ENTRY_ORDER)
    is_known_category = coalesce(col("category").isin(*CATEGORY_NAMES), lit(False))
    file_date = filenames.parse_file_date("source_file")
    action = (
        when(~is_known_category, "unknown_category")
        .when(file_date.isNull(), "error")
        .when(col("is_cleaned"), "skip")
        .otherwise("clean")
    )
    return pending_df.select(
        *MANIFEST_KEY,
        "entry_no",
        "category",
        col("source_file").alias("bronze_name"),
        action.alias("action"),
        when(is_known_category, file_date).alias("file_date"),
    )


def requested_files(plan_df: DataFrame) -> DataFrame:
    """Return each file the plan needs to read, with the ``first_entry`` that references it."""
    return (
        plan_df.filter("action IN ('clean', 'error') AND bronze_name IS NOT NULL")
        .groupBy(
            "category", "feed_id", col("bronze_name").alias("source_file"), "file_date"
        )
        .agg(F.min(struct(*_ENTRY_ORDER)).alias("first_entry"))
    )


def cleaning_results(
    manifests_df: DataFrame,
    plan_df: DataFrame,
    requested_df: DataFrame,
    outcomes_df: DataFrame,
) -> DataFrame:
    """Aggregate the outcomes of the requested files into one result per pending manifest.

    A file listed in several entries counts as cleaned for the first and skipped for the rest.
    """
    cleaned_df = requested_df.join(
        outcomes_df.filter("outcome = 'cleaned'"), list(LANDED_FILE_KEY)
    )
    cleaned_df = cleaned_df.select(*LANDED_FILE_KEY, "first_entry", "rows_written")
    entries_df = plan_df.withColumnRenamed("bronze_name", "source_file")
    result = (
        when(col("action") == "unknown_category", "unknown_category")
        .when(struct(*_ENTRY_ORDER) == col("first_entry"), "cleaned")
        .when((col("action") == "skip") | col("first_entry").isNotNull(), "skipped")
        .otherwise("errors")
    )
    results_df = lookup_join(
        entries_df, cleaned_df, LANDED_FILE_KEY, _ENTRY_ORDER
    ).withColumn("result", result)
    counters = ("cleaned", "skipped", "errors", "unknown_category")
    entry_rows_written = when(
        col("result") == "cleaned", col("rows_written")
    ).otherwise(0)
    return (
        union_all(
            [results_df, manifests_df.filter("NOT is_done").select(*MANIFEST_KEY)]
        )
        .groupBy(*MANIFEST_KEY)
        .agg(
            count("result").alias("total"),
            *(count_if(col("result") == name).alias(name) for name in counters),
            F.sum(entry_rows_written).alias("rows_written"),
        )
        .withColumn("marked_done", col("errors") == 0)
    )


def audit_manifests(
    manifests_df: DataFrame,
    lines_by_category: Mapping[LogCategory, DataFrame],
    retention_cutoff: datetime,
) -> DataFrame:
    """Find files that are listed but missing, listed more than once, or landed but unlisted.

    Files older than ``retention_cutoff`` are not reported as unlisted, as their manifests expired.
    """
    listed_df = listed_files(manifests_df).filter(
        col("category").isin(*CATEGORY_NAMES) & col("source_file").isNotNull()
    )
    landed_dfs = (
        df.selectExpr(f"'{category.name}' AS category", *FILE_KEY, "true AS is_line")
        for category, df in lines_by_category.items()
    )
    file_stats_df = (
        union_all([listed_df.select(*LANDED_FILE_KEY, "manifest_name"), *landed_dfs])
        .groupBy("feed_id", "category", col("source_file").alias("file_name"))
        .agg(
            count("manifest_name").alias("entries"),
            count("is_line").alias("lines"),
            F.min("manifest_name").alias("first_manifest"),
        )
    )
    is_recent = filenames.parse_file_time("file_name") >= clock.timestamp_literal(
        retention_cutoff
    )
    finding = (
        when(col("lines") == 0, "gone")
        .when(col("entries") > 1, "listed_again")
        .when((col("entries") == 0) & is_recent, "unlisted")
    )
    return file_stats_df.select(
        "feed_id",
        "category",
        "file_name",
        finding.alias("finding"),
        "entries",
        "lines",
        "first_manifest",
    ).filter("finding IS NOT NULL")


def summarize_progress(manifests_df: DataFrame) -> DataFrame:
    """Summarize progress and backlog per feed and category. Accepts batch or streaming input."""
    return (
        explode_entries(manifests_df, "source_name", "size_bytes", "copied_utc")
        .filter("category IS NOT NULL")
        .groupBy("feed_id", "category")
        .agg(
            count("*").alias("entries"),
            count_if(~col("is_done")).alias("pending_entries"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
            F.max(filenames.parse_file_time("source_name", strict=True)).alias(
                "watermark_time"
            ),
            F.max("copied_utc").alias("last_copied_utc"),
        )
    )
