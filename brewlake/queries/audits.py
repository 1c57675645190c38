"""Data quality queries, covering every layer from the raw files to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.categories import LogCategory
from brewlake.operators import (
    constraints,
    cycles,
    dimensions,
    profiling,
    reconciliation,
    silver,
)
from brewlake.operators.facts import CLEANING
from brewlake.queries.inputs import Inputs
from brewlake.session import map_concurrently
from brewlake.sources import logfiles


def header_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each header layout in the raw files, with its missing and extra columns."""
    return profiling.header_layouts(
        logfiles.categorize_files(Inputs(spark, sf_dir)["share_files"])
    )


def bad_timestamp_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the raw timestamp formats, including ambiguous and unparseable values."""
    return profiling.time_cell_report(Inputs(spark, sf_dir).lines())


def bad_number_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw values that cleaning converts to null, per numeric column and reason."""
    return profiling.number_cell_report(Inputs(spark, sf_dir).lines())


def silver_format_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cleaned files that have nulls in a required column."""
    lines = Inputs(spark, sf_dir).lines()

    def clean_suspect_files(category: LogCategory) -> DataFrame:
        suspect_lines = reconciliation.lines_of_suspect_files(lines[category], category)
        return silver.clean(suspect_lines, category)

    return reconciliation.files_with_nulls(
        map_concurrently(spark, lines, clean_suspect_files)
    )


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts from bronze to gold, per category and feed."""
    inputs = Inputs(spark, sf_dir)
    return reconciliation.reconcile_layer_counts(inputs.lines(), inputs.silver())


def gold_dropped_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the silver rows dropped from gold, with the reason and the row retained instead."""
    return reconciliation.dropped_rows(Inputs(spark, sf_dir).silver())


def foreign_key_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find machines and codes in the facts that have no match in the stored dimensions."""
    inputs = Inputs(spark, sf_dir)
    return constraints.find_orphan_keys(
        inputs.facts(), inputs["dim_machine"], inputs["dim_codes"]
    )


def machine_version_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find machines without exactly one current version, or with overlapping versions."""
    return dimensions.find_machine_version_violations(
        Inputs(spark, sf_dir)["dim_machine"]
    )


def cleaning_time_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cleaning cycles with implausible durations and repair any day/month swaps."""
    return cycles.find_implausible_cycles(
        Inputs(spark, sf_dir).silver([CLEANING])[CLEANING]
    )


def event_time_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each machine's event times against file times: on time, misparsed, early or late."""
    return reconciliation.event_delays(Inputs(spark, sf_dir).silver())
