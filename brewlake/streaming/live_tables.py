"""Tables maintained by streams: daily drink counts, cleaning intervals and ingestion progress."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from brewlake.operators import features, manifests
from brewlake.operators.frames import isin_dates, collect_distinct_values
from brewlake.plans import history
from brewlake.sources.lake import Batch, Lake, WriteMode, Table
from brewlake.streaming import runner

DAILY_COUNTS = Table(
    "live/daily_counts",
    {
        "machine_id": "bigint",
        "prod_type": "int",
        "products": "bigint",
        "event_date": "date",
    },
    WriteMode.REPLACE_PARTITIONS,
    partition_by=("event_date",),
    sort_by=features.SERIES_KEY,
)

LAST_CLEANINGS = Table(
    "live/last_cleanings",
    {
        "machine_id": "bigint",
        "last_cleaning_date": "timestamp_ntz",
        "last_gap_hours": "double",
        "rolling_avg_3": "double",
        "rolling_avg_5": "double",
        "recent_starts": "array<timestamp_ntz>",
    },
    WriteMode.REPLACE_TABLE,
)

INGEST_PROGRESS = Table(
    "live/ingest_progress",
    {
        "feed_id": "bigint",
        "category": "string",
        "entries": "bigint",
        "pending_entries": "bigint",
        "total_bytes": "bigint",
        "watermark_time": "timestamp_ntz",
        "last_copied_utc": "timestamp_ntz",
    },
    WriteMode.REPLACE_TABLE,
)

# Deduplication state for drinks already counted. The weekly merge must not write to this table.
COUNTED_DRINKS = replace(
    history.DRINKS, table=replace(history.DRINKS.table, path="live/counted_drinks")
)


def start_daily_counts_stream(
    lake: Lake, lines_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count deduplicated drinks by event date from a stream of raw lines, with no lateness limit.

    A micro-batch deduplicates against only the dates it contains, and rewrites those with new rows.
    """

    def process_batch(lake: Lake, batch_df: DataFrame) -> None:
        drinks_df = features.filter_demand_drinks(
            COUNTED_DRINKS.keys(COUNTED_DRINKS.key_columns(batch_df))
        )
        with lake.batch("stream") as batch:
            if not history.append_keys(batch, COUNTED_DRINKS, drinks_df).new_keys:
                return
            new_drinks_df = batch.written(COUNTED_DRINKS.table)
            group_keys = [*features.SERIES_KEY, "event_date"]
            increments_df = new_drinks_df.selectExpr(
                "*", "date(event_time) AS event_date", "1L AS products"
            )
            date_filter = isin_dates(
                "event_date", collect_distinct_values(increments_df, "event_date")
            )
            existing_df = lake.read(DAILY_COUNTS).filter(date_filter)
            combined_df = existing_df.unionByName(
                increments_df.select(*existing_df.columns)
            )
            batch.write(
                DAILY_COUNTS,
                combined_df.groupBy(*group_keys).agg(
                    F.sum("products").alias("products")
                ),
            )

    return runner.start(lake, "daily_counts", lines_df, process_batch, trigger_interval)


def start_last_cleanings_stream(
    lake: Lake, lines_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each machine's latest cleaning and recent intervals from a stream of raw lines.

    Each row stores the machine's last few start times. Late arrivals are merged in by event time.
    """

    def process_batch(lake: Lake, batch_df: DataFrame) -> None:
        keys_df = history.CLEANINGS.keys(history.CLEANINGS.key_columns(batch_df))
        with lake.batch("stream") as batch:
            starts_df = batch.stage(keys_df)
            existing_df = (
                lake.read(LAST_CLEANINGS)
                .join(
                    starts_df.select("machine_id").distinct(), "machine_id", "left_semi"
                )
                .select("machine_id", explode("recent_starts").alias("timestamp_start"))
            )
            recent_df = features.recent_starts(
                starts_df.unionByName(existing_df).distinct()
            )
            _upsert(
                batch,
                LAST_CLEANINGS,
                features.with_cleaning_intervals(recent_df),
                ["machine_id"],
            )

    return runner.start(
        lake, "last_cleanings", lines_df, process_batch, trigger_interval
    )


def start_ingest_progress_stream(
    lake: Lake, manifests_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track progress and backlog per feed and category from a stream of manifests.

    The totals are held in Spark's state store, one small row per feed and category.
    """

    def process_batch(lake: Lake, updates_df: DataFrame) -> None:
        with lake.batch("stream") as batch:
            _upsert(batch, INGEST_PROGRESS, updates_df, ["feed_id", "category"])

    return runner.start(
        lake,
        "ingest_progress",
        manifests.summarize_progress(manifests_df),
        process_batch,
        trigger_interval,
        "update",
    )


def _upsert(
    batch: Batch, table: Table, updates_df: DataFrame, merge_keys: list[str]
) -> None:
    updates_df = batch.stage(updates_df)
    unchanged_df = batch.lake.read(table).join(updates_df, merge_keys, "left_anti")
    batch.write(table, unchanged_df.unionByName(updates_df))
