"""Repair cleaning cycles whose timestamps were logged with the day and month swapped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from brewlake.functions import clock
from brewlake.operators.frames import with_pushdown_barrier
from brewlake.operators.silver import LINEAGE_COLUMNS

MAX_CYCLE_SECONDS = 4 * clock.SECONDS_PER_HOUR


def with_repair(silver: DataFrame, also_too_long: bool = False) -> DataFrame:
    """Add ``repair``, ``repaired_start``, ``repaired_end`` and ``duration_sec``.

    If a cycle ends before it starts, swap the day and month of its end, or failing that its start,
    provided the resulting duration is plausible. ``also_too_long`` extends this to cycles longer
    than ``MAX_CYCLE_SECONDS``. ``duration_sec`` is null if the duration remains implausible.
    """
    start = col("timestamp_start")
    end = col("timestamp_end")
    swapped_start = clock.swap_day_and_month(start)
    swapped_end = clock.swap_day_and_month(end)
    needs_repair = ~_is_plausible_duration(start, end) if also_too_long else end < start
    repair = (
        when(needs_repair & _is_plausible_duration(start, swapped_end), "end")
        .when(needs_repair & _is_plausible_duration(swapped_start, end), "start")
        .otherwise("none")
    )
    repaired = silver.withColumn("repair", repair).withColumns(
        {
            "repaired_start": when(col("repair") == "start", swapped_start).otherwise(
                start
            ),
            "repaired_end": when(col("repair") == "end", swapped_end).otherwise(end),
        }
    )
    timestamp_columns = ("repaired_start", "repaired_end")
    duration = when(
        _is_plausible_duration(*timestamp_columns),
        clock.seconds_between(*timestamp_columns).cast("int"),
    )
    return with_pushdown_barrier(repaired, timestamp_columns).withColumn(
        "duration_sec", duration
    )


def find_implausible_cycles(silver: DataFrame) -> DataFrame:
    """Return cycles with implausible durations and their repairs.

    ``missed_by_load`` flags repairs that the regular load does not apply.
    """
    start = col("timestamp_start")
    end = col("timestamp_end")
    return with_repair(
        silver.filter(~_is_plausible_duration(start, end)), also_too_long=True
    ).select(
        *LINEAGE_COLUMNS,
        "machine_id",
        start,
        end,
        "repair",
        "repaired_start",
        "repaired_end",
        "duration_sec",
        ((col("repair") != "none") & (end > start)).alias("missed_by_load"),
    )


def _is_plausible_duration(start: Column | str, end: Column | str) -> Column:
    return clock.seconds_between(start, end).between(0, MAX_CYCLE_SECONDS)
