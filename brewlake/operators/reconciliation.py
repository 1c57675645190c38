"""Silver layer reconciliation: missing values, timestamp anomalies and rows that produce no fact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from brewlake.categories import LogCategory, ColumnType
from brewlake.functions import clock, filenames
from brewlake.functions.values import category_column
from brewlake.operators import facts
from brewlake.operators.facts import LOAD_ORDER, Fact
from brewlake.operators.frames import require_columns, union_all
from brewlake.operators.silver import (
    FILE_KEY,
    LINEAGE_COLUMNS,
    count_per_file,
    filter_by_file,
    silver_name,
    typed_lines,
)
from brewlake.operators.skew import lookup_join
from brewlake.sources.scratch import materialize


def lines_of_suspect_files(lines_df: DataFrame, category: LogCategory) -> DataFrame:
    """Return the raw lines of the files that ``files_with_nulls`` would report after cleaning.

    Only the required columns are parsed to find them, which avoids cleaning all the valid files.
    """
    has_null = " OR ".join(f"{silver_name(name)} IS NULL" for name in category.required)
    suspect_files_df = (
        typed_lines(lines_df, category, category.required)
        .filter(has_null)
        .select(*FILE_KEY)
    )
    return filter_by_file(
        lines_df, materialize(suspect_files_df.distinct()), "left_semi"
    )


def files_with_nulls(silver_dfs: Mapping[LogCategory, DataFrame]) -> DataFrame:
    """Find cleaned files with nulls in required columns. Raise if a required column is missing."""

    def count_nulls_per_file(category: LogCategory) -> DataFrame:
        required_cols = [silver_name(name) for name in category.required]
        require_columns(
            silver_dfs[category],
            [*required_cols, *LINEAGE_COLUMNS, "file_timestamp"],
            category.name,
        )
        machine_is_null, time_is_null, *code_is_null = (
            col(name).isNull() for name in required_cols
        )
        code_is_null = code_is_null[0] if code_is_null else lit(False)
        return (
            silver_dfs[category]
            .groupBy(category_column(category), *FILE_KEY)
            .agg(
                count("*").alias("silver_rows"),
                count_if(machine_is_null).alias("null_machine"),
                count_if(time_is_null).alias("null_time"),
                count_if(code_is_null).alias("null_code"),
                count_if(machine_is_null | time_is_null | code_is_null).alias(
                    "failing_rows"
                ),
            )
        )

    return union_all(map(count_nulls_per_file, silver_dfs)).filter("failing_rows > 0")


def event_delays(silver_dfs: Mapping[Fact, DataFrame]) -> DataFrame:
    """Summarize the delay from event time to file timestamp per category, feed and machine.

    A row is ``on_time`` if its file timestamp is within a day after the event, and ``exchanged`` if
    that would hold with the event's day and month swapped. Any other row is ``ahead`` (negative
    delay) or ``late``. Cycles use their end time as the event time.
    """

    def compute_delay(event_time: Column) -> Column:
        return clock.seconds_between(event_time, "file_timestamp")

    def classify_delays(fact: Fact) -> DataFrame:
        timestamp_cols = [
            silver_name(name) for name in fact.category.columns_of(ColumnType.TIME)
        ]
        event_time = coalesce(*reversed(timestamp_cols))
        delay = compute_delay(event_time)
        swapped_delay = compute_delay(clock.swap_day_and_month(event_time))
        timing_status = (
            when(delay.between(0, clock.SECONDS_PER_DAY), "on_time")
            .when(swapped_delay.between(0, clock.SECONDS_PER_DAY), "exchanged")
            .when(delay < 0, "ahead")
            .otherwise("late")
        )
        events_df = silver_dfs[fact].filter(
            col("machine_id").isNotNull() & event_time.isNotNull()
        )
        machine_key = category_column(fact.category), "feed_id", "machine_id"
        return events_df.select(
            *machine_key, delay.alias("delay"), timing_status.alias("timing")
        )

    timing_statuses = ("on_time", "exchanged", "ahead", "late")
    return (
        union_all(map(classify_delays, silver_dfs))
        .groupBy("category", "feed_id", "machine_id")
        .agg(
            count("*").alias("timed_rows"),
            *(count_if(col("timing") == name).alias(name) for name in timing_statuses),
            F.min("delay").alias("min_delay_sec"),
            F.max("delay").alias("max_delay_sec"),
        )
    )


def dropped_rows(silver_dfs: Mapping[Fact, DataFrame]) -> DataFrame:
    """Return rejected and duplicate silver rows, with the reason and any row retained instead."""
    lineage_df = _hashed_lineage(silver_dfs)
    event_key = ["category", "source_row_hash"]
    duplicate_keys_df = (
        _summarize_duplicates(lineage_df)
        .filter("copies > 1")
        .select(*event_key, "kept")
    )
    duplicates_df = lookup_join(
        facts.accepted(lineage_df),
        duplicate_keys_df,
        event_key,
        LINEAGE_COLUMNS,
        "inner",
    ).filter(struct(*LOAD_ORDER) != col("kept"))
    is_same_file = expr("kept.feed_id = feed_id AND kept.source_file = source_file")
    duplicate_reason = when(is_same_file, "duplicate_in_file").otherwise(
        "duplicate_across_files"
    )
    return union_all(
        [lineage_df.filter("rejection IS NOT NULL"), duplicates_df]
    ).select(
        "category",
        *LINEAGE_COLUMNS,
        "machine_id",
        coalesce("rejection", duplicate_reason).alias("reason"),
        col("kept.feed_id").alias("kept_feed_id"),
        col("kept.source_file").alias("kept_source_file"),
        col("kept.source_row_number").alias("kept_row_number"),
    )


def reconcile_layer_counts(
    lines_by_category: Mapping[LogCategory, DataFrame],
    silver_dfs: Mapping[Fact, DataFrame],
) -> DataFrame:
    """Reconcile row counts across the raw, silver and fact layers per category and feed."""
    feed_key = ["category", "feed_id"]
    line_counts_df = count_per_file(lines_by_category)
    invalid_name_lines = when(
        filenames.parse_file_time("source_file").isNull(), col("count")
    )
    lineage_df = _hashed_lineage(silver_dfs)
    layer_counts_df = union_all(
        [
            line_counts_df.select(
                *feed_key,
                col("count").alias("raw"),
                invalid_name_lines.alias("bad_name"),
            ),
            lineage_df.selectExpr(
                *feed_key, "1 AS silver", "int(rejection IS NOT NULL) AS rejected"
            ),
            _summarize_duplicates(lineage_df).selectExpr(
                "category", "kept.feed_id", "1 AS facts"
            ),
        ]
    )
    counters = ("raw", "bad_name", "silver", "rejected", "facts")
    return (
        layer_counts_df.groupBy(*feed_key)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in counters))
        .selectExpr(
            *feed_key,
            "raw AS raw_lines",
            "bad_name AS bad_name_lines",
            "raw - bad_name - silver AS repeated_lines",
            "silver AS silver_rows",
            "rejected AS rejected_rows",
            "silver - rejected - facts AS duplicate_rows",
            "facts",
        )
    )


def _hashed_lineage(silver_dfs: Mapping[Fact, DataFrame]) -> DataFrame:
    """Materialize the lineage, machine ID, rejection reason and event hash of every silver row."""
    columns = (*LINEAGE_COLUMNS, "machine_id", "rejection", "source_row_hash")
    return materialize(
        union_all(
            facts.build_hashed_candidates(df, fact).select(
                category_column(fact.category), *columns
            )
            for fact, df in silver_dfs.items()
        )
    )


def _summarize_duplicates(lineage_df: DataFrame) -> DataFrame:
    """Return each event's row count (``copies``) and the lineage of its warehouse row (``kept``)."""
    return (
        facts.accepted(lineage_df)
        .groupBy("source_row_hash", "category")
        .agg(count("*").alias("copies"), F.min(struct(*LOAD_ORDER)).alias("kept"))
    )
