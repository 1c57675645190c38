"""Bronze ingestion: copy new log files unchanged from the shares into the bronze layer.

Each file is stored as one Parquet row, because a fleet delivers billions of tiny files.
Files, manifests and watermarks commit in one batch, so a crash cannot lose or duplicate entries.
An unreadable file does not block the others. It is recorded and retried on every later run.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from brewlake.errors import FilesFailedError
from brewlake.functions import clock
from brewlake.operators import slots
from brewlake.operators.frames import (
    isin_dates,
    collect_distinct_values,
    has_date_prefix,
)
from brewlake.operators.manifests import MANIFEST_KEY
from brewlake.operators.skew import lookup_join
from brewlake.session import run_concurrently
from brewlake.sources.lake import Batch, Lake, WriteMode, Table
from brewlake.sources.manifest_files import ENTRIES_SCHEMA

FILES = Table(
    "bronze/files",
    {
        "feed_id": "bigint",
        "source_name": "string",
        "bronze_name": "string",
        "source_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "copied_utc": "timestamp_ntz",
        "content": "string",
        "category": "string",
        "file_date": "date",
    },
    partition_by=("category", "file_date"),
    sort_by=("feed_id", "bronze_name"),
)

MANIFESTS = Table(
    "bronze/manifests",
    {
        "feed_id": "bigint",
        "manifest_name": "string",
        "created_utc": "timestamp_ntz",
        "file_count": "int",
        "files": ENTRIES_SCHEMA,
    },
)

DONE_MANIFESTS = Table(
    "bronze/done_manifests",
    {"feed_id": "bigint", "manifest_name": "string", "done_utc": "timestamp_ntz"},
)

STATE = Table(
    "bronze/state",
    {
        "feed_id": "bigint",
        "category": "string",
        "watermark_files": "array<string>",
        "copied_count": "bigint",
        "last_run_utc": "timestamp_ntz",
    },
    WriteMode.REPLACE_TABLE,
)

RUNS = Table(
    "bronze/runs",
    {
        "feed_id": "bigint",
        "category": "string",
        "probed": "bigint",
        "copied": "bigint",
        "skipped": "bigint",
        "renamed": "bigint",
        "stop_reason": "string",
        "watermark_time": "timestamp_ntz",
        "copied_count": "bigint",
        "errors": "bigint",
        "runs": "bigint",
        "hits": "bigint",
        "stranded": "bigint",
        "run_utc": "timestamp_ntz",
    },
)

# Files pending retry: those that were ``unreadable``, and those ``displaced`` by a name collision
# with a file in another folder. The next run ingests displaced files under an alternate name.
FAILED_FILES = Table(
    "bronze/failed_files",
    {
        "feed_id": "bigint",
        "category": "string",
        "source_path": "string",
        "reason": "string",
        "tried_utc": "timestamp_ntz",
    },
    WriteMode.REPLACE_TABLE,
)

# Above this many distinct file names, filter the scan by date prefix instead of by name.
_MAX_FILTER_NAMES = 2_000


class LegacyIngestionState(NamedTuple):
    """Manifests and saved state from ingestion runs that predate this lake."""

    manifests: DataFrame
    state: DataFrame


def ingest(
    lake: Lake,
    share: DataFrame,
    now: datetime,
    earlier: LegacyIngestionState | None = None,
    catch_up: bool = False,
) -> DataFrame:
    """Copy the files after each watermark and return the run summary per feed and category.

    ``now`` identifies the run. Repeating a run is a no-op, so a retry cannot advance to files that
    the first attempt would not have reached. Setting ``catch_up`` is equivalent to running
    ingestion repeatedly until no watermark advances.
    """
    return _run_ingestion(
        lake,
        share,
        now,
        earlier,
        slots.CATCH_UP_LIMITS if catch_up else slots.SINGLE_RUN_LIMITS,
    )


def retry_failed(
    lake: Lake,
    share: DataFrame,
    now: datetime,
    earlier: LegacyIngestionState | None = None,
) -> DataFrame:
    """Run ingestion only for the files in ``FAILED_FILES``, without advancing any watermark."""
    return _run_ingestion(lake, share, now, earlier, slots.NO_PROBE_LIMITS)


def raise_on_errors(summary: DataFrame) -> None:
    """Raise ``FilesFailedError`` if the run failed to copy any files."""
    error_count = summary.agg(F.sum("errors")).first()[0]
    if error_count:
        raise FilesFailedError(
            f"{error_count} file(s) could not be copied; see {FAILED_FILES.path}"
        )


def manifests(lake: Lake, manifests_df: DataFrame | None = None) -> DataFrame:
    """Return ``manifests_df`` (default: the lake's own) with ``is_done`` updated from the lake."""
    if manifests_df is None:
        manifests_df = lake.read(MANIFESTS).withColumn("is_done", lit(False))
    return _with_done_flag(manifests_df, lake.read(DONE_MANIFESTS))


def unread_manifests(batch: Batch) -> DataFrame:
    """Return the ``manifests`` written since the previous batch's incremental read."""
    manifests_df = batch.unread(MANIFESTS, "clean").withColumn("is_done", lit(False))
    oldest_name = manifests_df.select(F.min("manifest_name")).scalar()
    done_df = batch.lake.read(DONE_MANIFESTS).filter(
        col("manifest_name") >= oldest_name
    )
    return _with_done_flag(manifests_df, done_df)


def landed_files(lake: Lake) -> DataFrame:
    """Read the bronze files as input for cleaning, using the bronze name as ``source_file``."""
    return lake.read(FILES).withColumnRenamed("bronze_name", "source_file")


def _run_ingestion(
    lake: Lake,
    share: DataFrame,
    now: datetime,
    earlier: LegacyIngestionState | None,
    limits: slots.ProbeLimits,
) -> DataFrame:
    with lake.batch("ingest") as batch:
        if lake.exists(RUNS) and not _read_run_summary(lake, now).isEmpty():
            return _read_run_summary(lake, now)

        # Skip the lake's own manifests: its state and files tables hold the same information.
        legacy_manifests = (
            manifests(lake).limit(0) if earlier is None else earlier.manifests
        )
        state = (
            lake.read(STATE) if earlier is None or lake.exists(STATE) else earlier.state
        )
        prior_failures = lake.read(FAILED_FILES)
        start_points = batch.stage(slots.start_points(share, legacy_manifests, state))
        due_files = batch.stage(slots.due_files(share, start_points, now, limits))
        if has_retries := lake.exists(FAILED_FILES) and not prior_failures.isEmpty():
            due_files = batch.stage(
                slots.with_retries(due_files, share, prior_failures)
            )

        due_files = due_files.withColumn("file_date", clock.date_of("file_time"))
        dates = collect_distinct_values(due_files.filter("is_hit"), "file_date")
        landed_versions = (
            lake.read(FILES)
            .filter(isin_dates("file_date", dates))
            .select(*slots.FILE_VERSION_KEY)
        )
        landed_versions = landed_versions.unionByName(
            slots.landed_versions(legacy_manifests)
        )
        due_files = batch.stage(slots.with_change_status(due_files, landed_versions))

        files_to_copy = slots.files_to_copy(due_files)
        batch.write(FILES, _read_files_to_copy(share, files_to_copy, dates, now))
        due_files = batch.stage(slots.with_failures(due_files, batch.written(FILES)))

        def write_summary_and_state() -> None:
            summary = slots.run_summary(due_files, start_points, now, limits)
            batch.write(
                RUNS, summary.withColumn("run_utc", clock.timestamp_literal(now))
            )
            batch.write(STATE, slots.next_state(state, batch.written(RUNS), now))

        def write_failed_files() -> None:
            failures = slots.failed_files(due_files).withColumn(
                "tried_utc", clock.timestamp_literal(now)
            )
            if has_retries or not failures.isEmpty():
                pending = prior_failures.join(
                    due_files.filter("is_hit"), "source_path", "left_anti"
                )
                batch.write(
                    FAILED_FILES, pending.unionByName(failures.select(*pending.columns))
                )

        run_concurrently(
            lake.spark,
            lambda: batch.write(
                MANIFESTS, slots.new_manifests(due_files, start_points, now)
            ),
            write_summary_and_state,
            write_failed_files,
        )
    return batch.written(RUNS)


def _with_done_flag(manifests_df: DataFrame, done_df: DataFrame) -> DataFrame:
    joined = manifests_df.join(done_df, list(MANIFEST_KEY), "left")
    return joined.withColumn("is_done", expr("is_done OR done_utc IS NOT NULL")).drop(
        "done_utc"
    )


def _read_run_summary(lake: Lake, now: datetime) -> DataFrame:
    return lake.read(RUNS).filter(col("run_utc") == clock.timestamp_literal(now))


def _read_files_to_copy(
    share: DataFrame, wanted: DataFrame, dates: list[date], now: datetime
) -> DataFrame:
    """Load the readable files in ``wanted``.

    Feeds use the same few file names, so filtering by name prunes the scan.
    """
    file_names = [
        name
        for (name,) in wanted.select("file_name").distinct().take(_MAX_FILTER_NAMES + 1)
    ]
    scan_filter = has_date_prefix("file_name", dates)
    if 0 < len(file_names) <= _MAX_FILTER_NAMES:
        scan_filter = expr(f"file_name IN ({', '.join(map(repr, file_names))})")
    contents = share.filter(scan_filter).select("source_path", "content").dropna()
    files = lookup_join(contents, wanted, ["source_path"], ["source_path"], "inner")
    return files.withColumns(
        {"source_name": col("file_name"), "copied_utc": clock.timestamp_literal(now)}
    )
