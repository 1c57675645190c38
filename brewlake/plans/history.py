"""Narrow key history tables used to train the forecast models. Merges append only new keys."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, year

from brewlake.categories import CLEANING, PRODUCT, LogCategory
from brewlake.errors import FilesFailedError
from brewlake.functions import clock
from brewlake.operators import learning
from brewlake.operators.frames import isin_dates, is_on_dates
from brewlake.operators.silver import (
    LINEAGE_COLUMNS,
    filter_by_file,
    silver_name,
    typed_lines,
    value_columns,
)
from brewlake.plans import silver
from brewlake.sources.lake import Batch, Lake, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class KeyHistory:
    """A history table and the raw columns (``cells``) of a log category that form its key."""

    category: LogCategory
    cells: tuple[str, ...]
    time: str
    table: Table

    def keys(self, silver_rows: DataFrame) -> DataFrame:
        """Select the key columns and drop rows with nulls, without deduplicating."""
        return silver_rows.select(*map(silver_name, self.cells)).dropna()

    def key_columns(self, lines: DataFrame) -> DataFrame:
        """Cast only the key columns of raw lines, for use in place of silver rows."""
        return typed_lines(lines, self.category, self.cells)


def _define_history(
    name: str, category: LogCategory, machine_col: str, time_col: str, *extra_cols: str
) -> KeyHistory:
    key_cols = (machine_col, time_col, *extra_cols)
    key_schema = {
        silver_name(col): value_columns(category)[silver_name(col)] for col in key_cols
    }
    table = Table(
        f"history/{name}",
        {**key_schema, "merge_run": "int", "month_key": "int"},
        partition_by=("month_key",),
        sort_by=(silver_name(time_col),),
    )
    return KeyHistory(category, key_cols, silver_name(time_col), table)


DRINKS = _define_history("drinks", PRODUCT, "machine_id", "timestamp", "prod_type")
CLEANINGS = _define_history("cleanings", CLEANING, "machine_id", "timestamp_start")

# The training history for each forecast model.
HISTORY_BY_MODEL = {learning.DEMAND: DRINKS, learning.NEXT_CLEANING: CLEANINGS}

SKIPPED_FILES = {
    history: Table(
        f"{history.table.path}_skipped_files",
        {
            "category": "string",
            "feed_id": "bigint",
            "source_file": "string",
            "file_rows": "bigint",
            "rows_read": "bigint",
            "merge_run": "int",
        },
    )
    for history in (DRINKS, CLEANINGS)
}


class MergeReport(NamedTuple):
    """A merge's run number and its counts of distinct source, existing and appended keys."""

    merge_run: int
    source_keys: int
    known_keys: int
    new_keys: int


class SilverMergeReport(NamedTuple):
    """A silver merge's key counts, its read and skipped file counts, and the ``skipped`` files."""

    keys: MergeReport
    files_read: int
    files_skipped: int
    skipped: DataFrame

    def raise_on_errors(self) -> None:
        """Raise ``FilesFailedError`` if any file was skipped."""
        if self.files_skipped:
            raise FilesFailedError(
                f"{self.files_skipped} silver file(s) are damaged; repair them"
            )


def merge(lake: Lake, history: KeyHistory, silver_rows: DataFrame) -> MergeReport:
    """Append the keys in ``silver_rows`` that are not already in the history table."""
    with lake.batch(_job_name(history)) as batch:
        report = append_keys(batch, history, history.keys(silver_rows))
    log.info("%s: %s", history.table.path, report)
    return report


def merge_silver(lake: Lake, history: KeyHistory) -> SilverMergeReport:
    """Append new keys from the lake's valid silver files and record the corrupt files.

    A file with fewer readable rows than cleaning wrote for it is corrupt and is skipped entirely.
    """
    category = history.category
    skipped_table = SKIPPED_FILES[history]
    with lake.batch(_job_name(history)) as batch:
        # Read the log first so that a concurrently cleaned file cannot appear to be missing rows.
        cleaned_files = silver.cleaned_files(lake).filter(
            F.col("category") == category.name
        )
        silver_rows = lake.read(silver.ROWS[category], skip_unreadable=True)
        key_rows = batch.stage(
            silver_rows.select(*LINEAGE_COLUMNS, *map(silver_name, history.cells))
        )
        corrupt_files = silver.files_short_of_rows(cleaned_files, key_rows)
        batch.write(
            skipped_table, corrupt_files.withColumn("merge_run", lit(batch.run))
        )
        skipped = batch.written(skipped_table)
        key_report = append_keys(
            batch, history, history.keys(filter_by_file(key_rows, skipped, "left_anti"))
        )
    skipped_count = skipped.count()
    report = SilverMergeReport(
        key_report, cleaned_files.count() - skipped_count, skipped_count, skipped
    )
    log.info("%s: %s from %d files", history.table.path, key_report, report.files_read)
    if skipped_count:
        log.warning(
            "skipped %d damaged file(s), which %s names",
            skipped_count,
            skipped_table.path,
        )
    return report


def append_keys(batch: Batch, history: KeyHistory, keys: DataFrame) -> MergeReport:
    """Deduplicate ``keys`` and append the new ones, scanning only their dates in the history."""
    month_key = year(history.time) * 100 + month(history.time)
    source = batch.stage(keys.distinct()).withColumn("month_key", month_key)
    daily_counts = dict(source.groupBy(clock.date_of(history.time)).count().collect())
    months = {day.year * 100 + day.month for day in daily_counts}
    target = batch.lake.read(history.table)
    target = target.filter(
        isin_dates("month_key", months) & is_on_dates(history.time, daily_counts)
    )
    new_keys = source.join(target, keys.columns, "left_anti")
    batch.write(history.table, new_keys.withColumn("merge_run", lit(batch.run)))
    source_count = sum(daily_counts.values())
    new_count = batch.written(history.table).count()
    return MergeReport(batch.run, source_count, source_count - new_count, new_count)


def _job_name(history: KeyHistory) -> str:
    return f"merge_{history.category.history_table}"
