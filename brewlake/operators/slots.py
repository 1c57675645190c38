"""Select the files that an ingestion run copies from the file shares.

A feed delivers at most one file per category and five-minute slot; a (feed, category) pair is a
channel. A run resumes from each channel's watermark and stops after too many consecutive empty slots.
Slots are not probed individually: the gaps between adjacent files determine where a run stops.
The date range bounds the number of files per channel, and therefore the window partition size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    get,
    greatest,
    lag,
    least,
    lit,
    minute,
    second,
    size,
    sort_array,
    struct,
    when,
)

from brewlake.categories import CATEGORY_NAMES
from brewlake.functions import clock, filenames
from brewlake.operators.manifests import explode_entries
from brewlake.operators.skew import lookup_join

CHANNEL_KEY = ("feed_id", "category")
FILE_VERSION_KEY = (*CHANNEL_KEY, "bronze_name", "size_bytes", "modified_at")
SLOT_SECONDS = 300

# Files newer than this may still be being written.
MIN_FILE_AGE = timedelta(minutes=1)

# Start time for a channel with no watermark and no landed files.
DEFAULT_START = datetime(2023, 2, 20)

_IS_COPIED = "is_hit AND NOT is_displaced AND status IN ('new', 'changed')"
_HAS_FAILED = f"is_hit AND status != 'unchanged' AND NOT ({_IS_COPIED})"


@dataclass(frozen=True)
class ProbeLimits:
    """Per-run limits on consecutive empty slots and on the total number of slots probed."""

    misses_before_hit: int
    misses_after_hit: int
    slots: int | None


SINGLE_RUN_LIMITS = ProbeLimits(misses_before_hit=96, misses_after_hit=24, slots=5_000)

# Equivalent to repeated single runs, since each new run starts with the higher miss limit.
CATCH_UP_LIMITS = ProbeLimits(
    SINGLE_RUN_LIMITS.misses_before_hit, SINGLE_RUN_LIMITS.misses_before_hit, slots=None
)

# Limits for a run that only retries files that earlier runs could not read.
NO_PROBE_LIMITS = ProbeLimits(
    SINGLE_RUN_LIMITS.misses_before_hit, SINGLE_RUN_LIMITS.misses_after_hit, slots=0
)


def slot_files(listing: DataFrame) -> DataFrame:
    """Filter the share listing to files that exactly match the regular delivery naming pattern."""
    return listing.select(
        "feed_id",
        filenames.parse_slot_category("file_name").alias("category"),
        "file_name",
        filenames.parse_file_time("file_name", strict=True).alias("file_time"),
        "source_path",
        "size_bytes",
        "modified_at",
    ).filter("category IS NOT NULL AND file_time IS NOT NULL")


def start_points(
    listing: DataFrame, manifests: DataFrame, state: DataFrame
) -> DataFrame:
    """Resolve each channel's start time: its watermark, else its latest landed file, else the default."""
    feeds = listing.select("feed_id").distinct()
    channels = feeds.withColumn("category", explode(lit(list(CATEGORY_NAMES))))
    watermarks = state.select(
        *CHANNEL_KEY, "copied_count", get("watermark_files", 0).alias("watermark")
    )
    landed = explode_entries(manifests, "bronze_name")
    latest_files = landed.groupBy(*CHANNEL_KEY).agg(
        F.max("bronze_name").alias("newest_file")
    )
    watermark_time = filenames.parse_file_time("watermark", strict=True)
    latest_file_time = filenames.parse_file_time("newest_file", strict=True)
    start_source = (
        when(watermark_time.isNotNull(), "state")
        .when(latest_file_time.isNotNull(), "local_folder")
        .otherwise("default_seed")
    )
    return (
        channels.join(watermarks, list(CHANNEL_KEY), "left")
        .join(latest_files, list(CHANNEL_KEY), "left")
        .select(
            *CHANNEL_KEY,
            coalesce(
                watermark_time, latest_file_time, clock.timestamp_literal(DEFAULT_START)
            ).alias("start_time"),
            start_source.alias("start_source"),
            "newest_file",
            coalesce("copied_count", lit(0)).alias("copied_before"),
        )
    )


def due_files(
    listing: DataFrame, starts: DataFrame, now: datetime, limits: ProbeLimits
) -> DataFrame:
    """Return the files in slots after each channel's start time that are old enough to ingest.

    ``is_hit`` marks files that the run reaches within ``limits``. If a file name appears in several
    folders of a share, the latest file fills the slot and the others are flagged ``is_displaced``.
    """
    offset = clock.seconds_between("start_time", "file_time")
    candidates = (
        slot_files(listing)
        .join(starts.select(*CHANNEL_KEY, "start_time"), list(CHANNEL_KEY))
        .filter(
            (offset > 0)
            & (offset % SLOT_SECONDS == 0)
            & (col("file_time") <= _cutoff(now))
        )
        .withColumn("slot", (offset / SLOT_SECONDS).cast("bigint"))
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy(
        "slot", desc("modified_at"), "source_path"
    )
    prev_slot = col("previous_slot")
    miss_limit = when(prev_slot == 0, limits.misses_before_hit).otherwise(
        limits.misses_after_hit
    )
    exceeds_limit = col("slot") - prev_slot - 1 >= miss_limit
    if limits.slots is not None:
        exceeds_limit |= col("slot") > limits.slots
    return candidates.withColumn(
        "previous_slot", lag("slot", 1, 0).over(channel_window)
    ).withColumns(
        {
            "is_hit": ~F.max(exceeds_limit).over(channel_window),
            "is_displaced": col("slot") == prev_slot,
        }
    )


def with_retries(
    candidates: DataFrame, listing: DataFrame, failed: DataFrame
) -> DataFrame:
    """Add the ``failed`` paths that are still in the share listing, as hits with a null slot."""
    retry_paths = failed.join(candidates.filter("is_hit"), "source_path", "left_anti")
    retries = slot_files(listing).join(retry_paths, "source_path", "left_semi")
    retries = retries.withColumns({"is_hit": lit(True), "is_displaced": lit(False)})
    return candidates.join(retry_paths, "source_path", "left_anti").unionByName(
        retries, True
    )


def landed_versions(manifests: DataFrame) -> DataFrame:
    """Return each manifest entry's channel, ``bronze_name``, ``size_bytes`` and ``modified_at``."""
    landed = explode_entries(
        manifests, "bronze_name", "size_bytes", "source_lastwrite_utc"
    )
    return landed.withColumnRenamed("source_lastwrite_utc", "modified_at").select(
        *FILE_VERSION_KEY
    )


def with_change_status(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Add each file's change ``status`` and target ``bronze_name``.

    A file is ``new`` if its name is not in ``landed``, ``unchanged`` if a landed version has the same
    name, size and modification time, and ``changed`` otherwise. A regular run has few files, so they
    are broadcast to avoid shuffling the landed versions.
    """
    join_keys = [*CHANNEL_KEY, "file_name"]
    landed = landed.select(*FILE_VERSION_KEY).toDF(
        *join_keys, "landed_bytes", "source_lastwrite_utc"
    )
    is_same_version = F.expr(
        "landed_bytes = size_bytes AND source_lastwrite_utc = modified_at"
    )
    source_versions = files.select(
        *join_keys, "source_path", "size_bytes", "modified_at"
    )
    statuses = (
        lookup_join(
            landed, source_versions, join_keys, ["source_lastwrite_utc"], "inner"
        )
        .groupBy("source_path")
        .agg(
            when(bool_or(is_same_version), "unchanged")
            .otherwise("changed")
            .alias("status")
        )
    )
    versioned_name = filenames.build_versioned_filename("file_name", "source_path")
    bronze_name = when(col("status") == "changed", versioned_name).otherwise(
        col("file_name")
    )
    classified = files.join(statuses, "source_path", "left").fillna("new", ["status"])
    return classified.withColumn("bronze_name", bronze_name)


def files_to_copy(candidates: DataFrame) -> DataFrame:
    """Return the hits that are new or changed and have not failed."""
    return candidates.filter(_IS_COPIED)


def with_failures(candidates: DataFrame, copied: DataFrame) -> DataFrame:
    """Set the status to ``unreadable`` for files selected for copying but missing from ``copied``."""
    joined = candidates.join(
        copied.selectExpr("source_path", "true AS is_there"), "source_path", "left"
    )
    status_sql = f"IF({_IS_COPIED} AND is_there IS NULL, 'unreadable', status)"
    return joined.withColumn("status", F.expr(status_sql)).drop("is_there")


def failed_files(candidates: DataFrame) -> DataFrame:
    """Return the hits that should have been copied but were not, with the failure ``reason``."""
    reason = F.expr("IF(is_displaced, 'displaced', status)")
    return candidates.filter(_HAS_FAILED).withColumn("reason", reason)


def run_summary(
    candidates: DataFrame, starts: DataFrame, now: datetime, limits: ProbeLimits
) -> DataFrame:
    """Return each channel's run metrics, stop reason and new watermark.

    A failed file still fills its slot, but the watermark only advances to the last successful file.
    ``runs`` is the number of single runs needed to reach all hits, and ``stranded`` counts the files
    that were not reached. Counting runs collects each channel's slot numbers into a sorted array;
    at 288 slots a day, it stays small even with years of backlog.
    """
    is_slot_hit = F.expr("is_hit AND NOT is_displaced AND slot IS NOT NULL")
    is_copied = F.expr(_IS_COPIED)
    has_failed = F.expr(_HAS_FAILED)
    agg_exprs = {
        "hits": count_if(is_slot_hit),
        "copied": count_if(is_copied),
        "skipped": count_if(is_slot_hit & (col("status") == "unchanged")),
        "renamed": count_if(is_copied & (col("status") == "changed")),
        "errors": count_if(has_failed),
        "stranded": count_if(F.expr("NOT is_hit AND NOT is_displaced")),
        "last_hit": F.max(when(is_slot_hit, col("slot"))),
        "last_landed": F.max(when(is_slot_hit & ~has_failed, col("slot"))),
        "runs": _count_required_runs(
            sort_array(collect_list(when(is_slot_hit, col("slot"))))
        ),
    }
    metrics = candidates.groupBy(*CHANNEL_KEY).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    channels = starts.join(metrics, list(CHANNEL_KEY), "left").fillna(
        0, list(agg_exprs)
    )

    has_no_hits = col("hits") == 0
    miss_limit = when(has_no_hits, limits.misses_before_hit).otherwise(
        limits.misses_after_hit
    )
    miss_limit_slot = col("last_hit") + miss_limit
    elapsed_slots = floor(
        clock.seconds_between("start_time", _cutoff(now)) / SLOT_SECONDS
    )
    available_slots = greatest(elapsed_slots, lit(0))
    probed_slots = least(miss_limit_slot, available_slots, lit(limits.slots))
    stop_reason = (
        when(
            probed_slots == miss_limit_slot,
            when(has_no_hits, "no_hit").otherwise("gap"),
        )
        .when(probed_slots == available_slots, "cutoff")
        .otherwise("cap")
    )
    watermark = clock.add_seconds("start_time", col("last_landed") * SLOT_SECONDS)
    return channels.select(
        *CHANNEL_KEY,
        probed_slots.alias("probed"),
        "copied",
        "skipped",
        "renamed",
        stop_reason.alias("stop_reason"),
        watermark.alias("watermark_time"),
        (col("copied_before") + col("copied")).alias("copied_count"),
        "errors",
        "runs",
        "hits",
        "stranded",
    )


def new_manifests(candidates: DataFrame, starts: DataFrame, now: datetime) -> DataFrame:
    """Build the run's manifest for each feed, including feeds with no files to copy.

    A backlog is split into one manifest per single-run slot range to bound the file array size.
    """
    entry = struct(
        "category",
        col("file_name").alias("source_name"),
        col("modified_at").alias("source_lastwrite_utc"),
        "size_bytes",
        "bronze_name",
        clock.timestamp_literal(now).alias("copied_utc"),
    )
    part = F.expr(f"coalesce(slot - 1, 0) DIV {SINGLE_RUN_LIMITS.slots} AS part")
    entries = files_to_copy(candidates).select("feed_id", part, entry.alias("entry"))
    all_feeds = starts.select("feed_id", lit(0).alias("part"))
    suffix = when(col("part") > 0, format_string("_%05d", "part")).otherwise("")
    return (
        entries.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed_id", "part")
        .agg(sort_array(collect_list("entry")).alias("files"))
        .select(
            "feed_id",
            format_string(f"batch_{now:%Y%m%d_%H%M%S}%s.json", suffix).alias(
                "manifest_name"
            ),
            clock.timestamp_literal(now).alias("created_utc"),
            size("files").alias("file_count"),
            "files",
        )
    )


def next_state(state: DataFrame, summary: DataFrame, now: datetime) -> DataFrame:
    """Upsert the run summary into the saved state. Watermarks only advance for channels with hits."""
    last_file = filenames.build_slot_filename(col("watermark_time"), col("category"))
    updates = summary.select(
        *CHANNEL_KEY,
        when(col("hits") > 0, array(last_file)).alias("watermark_files"),
        "copied_count",
        clock.timestamp_literal(now).alias("last_run_utc"),
    )
    joined = updates.alias("new").join(state.alias("old"), list(CHANNEL_KEY), "full")
    value_cols = (name for name in updates.columns if name not in CHANNEL_KEY)
    return joined.selectExpr(
        *CHANNEL_KEY, *(f"coalesce(new.{n}, old.{n}) AS {n}" for n in value_cols)
    )


def find_slot_gaps(listing: DataFrame) -> DataFrame:
    """Find each range of empty slots between a channel's files and classify its effect on a run."""
    is_aligned = (minute("file_time") % (SLOT_SECONDS // 60) == 0) & (
        second("file_time") == 0
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy("file_time")
    missing_slots = (
        clock.seconds_between("previous", "file_time") / SLOT_SECONDS
    ).cast("bigint") - 1
    effect = (
        when(missing_slots >= SINGLE_RUN_LIMITS.misses_before_hit, "blocks")
        .when(missing_slots >= SINGLE_RUN_LIMITS.misses_after_hit, "interrupts")
        .otherwise("none")
    )
    return (
        slot_files(listing)
        .filter(is_aligned)
        .withColumn("previous", lag("file_time").over(channel_window))
        .filter(missing_slots > 0)
        .select(
            *CHANNEL_KEY,
            clock.add_seconds("previous", lit(SLOT_SECONDS)).alias("first_missing"),
            clock.add_seconds("file_time", lit(-SLOT_SECONDS)).alias("last_missing"),
            missing_slots.alias("missing_slots"),
            effect.alias("effect"),
        )
    )


def reconcile(
    listing: DataFrame, manifests: DataFrame, starts: DataFrame, now: datetime
) -> DataFrame:
    """Reconcile regular share files with landed versions. No run will fetch the ``missed`` files."""
    is_behind_start = col("file_time") <= col("start_time")
    timing = (
        when(is_behind_start, "behind")
        .when(col("file_time") > _cutoff(now), "too_young")
        .otherwise("ahead")
    )
    return (
        with_change_status(slot_files(listing), landed_versions(manifests))
        .join(starts, list(CHANNEL_KEY))
        .select(
            "feed_id",
            "file_name",
            "category",
            "file_time",
            "status",
            timing.alias("timing"),
            (is_behind_start & (col("status") != "unchanged")).alias("missed"),
        )
    )


def _cutoff(now: datetime) -> Column:
    return clock.timestamp_literal(now - MIN_FILE_AGE)


def _count_required_runs(hit_slots: Column) -> Column:
    """Count the runs needed to cover the sorted slots, with each run resuming from the last hit."""

    def make_state(runs: Column, start_slot: Column, last_slot: Column) -> Column:
        return struct(
            runs.alias("runs"), start_slot.alias("origin"), last_slot.alias("last")
        )

    def update_state(acc: Column, slot: Column) -> Column:
        needs_new_run = (
            (acc["runs"] == 0)
            | (slot - acc["last"] - 1 >= SINGLE_RUN_LIMITS.misses_after_hit)
            | (slot - acc["origin"] > SINGLE_RUN_LIMITS.slots)
        )
        same_run = make_state(acc["runs"], acc["origin"], slot)
        return when(
            needs_new_run, make_state(acc["runs"] + 1, acc["last"], slot)
        ).otherwise(same_run)

    zero = lit(0).cast("bigint")
    return aggregate(hit_slots, make_state(zero, zero, zero), update_state)["runs"]
