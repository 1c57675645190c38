"""Queries on the source file shares and bronze ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewlake.functions import clock
from brewlake.operators import manifests, slots
from brewlake.plans import bronze
from brewlake.queries.inputs import (
    MANIFEST_HISTORY_START,
    SNAPSHOT_TIME,
    Inputs,
    open_lake,
)
from brewlake.sources import logfiles
from brewlake.sources.scratch import materialize


def bronze_ingest(
    spark: SparkSession,
    sf_dir: str,
    lake_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Ingest each feed's new log files into the bronze layer and list the copied files."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    bronze.ingest(lake, inputs["share_files"], now, inputs.bookkeeping())
    copied_files = lake.read(bronze.FILES).filter(
        col("copied_utc") == clock.timestamp_literal(now)
    )
    return copied_files.selectExpr(
        "feed_id",
        "category",
        "source_name",
        "bronze_name",
        "bronze_name != source_name AS renamed",
        "size_bytes",
        "modified_at",
    )


def bronze_catch_up(
    spark: SparkSession,
    sf_dir: str,
    lake_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Ingest the backlog reachable by repeated runs and count the files blocked by gaps."""
    inputs = Inputs(spark, sf_dir)
    lake = open_lake(spark, lake_dir)
    share = inputs["share_files"]
    legacy_state = inputs.bookkeeping()
    summary = bronze.ingest(lake, share, now, legacy_state, catch_up=True)
    return summary.select(
        *slots.CHANNEL_KEY, "runs", "hits", "watermark_time", "stranded"
    )


def ingest_start_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return where ingestion resumes for each feed and category, even if saved state is lost."""
    inputs = Inputs(spark, sf_dir)
    return slots.start_points(inputs["share_files"], *inputs.bookkeeping()).drop(
        "copied_before"
    )


def ingest_run_summary(
    spark: SparkSession, sf_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview the next ingestion run's counters, stop reason and new watermark without copying."""
    inputs = Inputs(spark, sf_dir)
    share, (manifests_df, state) = inputs["share_files"], inputs.bookkeeping()
    start_points = materialize(slots.start_points(share, manifests_df, state))
    due_files = materialize(
        slots.due_files(share, start_points, now, slots.SINGLE_RUN_LIMITS)
    )
    due_files = slots.with_change_status(due_files, slots.landed_versions(manifests_df))
    summary = slots.run_summary(due_files, start_points, now, slots.SINGLE_RUN_LIMITS)
    return summary.drop("errors", "runs", "hits", "stranded")


def slot_gap_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List gaps in the five-minute files and whether each interrupts or blocks ingestion."""
    return slots.find_slot_gaps(Inputs(spark, sf_dir)["share_files"])


def share_reconcile(
    spark: SparkSession, sf_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reconcile share files with landed files: new, changed or skipped by the watermark."""
    inputs = Inputs(spark, sf_dir)
    share, (manifests_df, state) = inputs["share_files"], inputs.bookkeeping()
    return slots.reconcile(
        share, manifests_df, slots.start_points(share, manifests_df, state), now
    )


def manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the manifests for unlisted landed files, missing files and duplicate entries."""
    inputs = Inputs(spark, sf_dir)
    return manifests.audit_manifests(
        inputs["ingest_manifests"], inputs.lines(), MANIFEST_HISTORY_START
    )


def share_files_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines of all readable share files, with their fields in schema order."""
    files = logfiles.parse_files(
        logfiles.categorize_files(Inputs(spark, sf_dir)["share_files"])
    )
    return logfiles.align_lines_to_schema(files).selectExpr(
        "feed_id", "source_file AS file_name", "line_no", "category", "cells"
    )


def unreadable_share_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List share files that fail to parse due to a missing header or a line with extra fields."""
    files = logfiles.parse_files(
        logfiles.categorize_files(Inputs(spark, sf_dir)["share_files"])
    )
    return logfiles.unreadable_files(files)
