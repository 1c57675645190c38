"""Match each machine's events to the previous and next cleaning without a range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, when

from brewlake.functions import clock
from brewlake.operators.frames import union_all
from brewlake.sources.scratch import materialize

_MACHINE_DAY = ["machine_id", "day"]


def with_adjacent_cleanings(
    events: DataFrame, cleanings: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return one row per machine and event or cleaning timestamp, with the adjacent cleanings.

    Both inputs have ``machine_id`` and ``at``, and may contain duplicates. The result has ``events``
    (the event count), the ``agg_exprs`` aggregates, ``is_cleaning``, ``last_cleaning`` (at or before
    the timestamp) and ``next_cleaning`` (strictly after it).

    Events can be heavily skewed toward one machine, so its history is never sorted in a single task.
    Each day is processed independently, and daily aggregates propagate cleaning times across days.
    """
    combined = union_all(
        [
            events.withColumn("is_event", lit(True)),
            cleanings.selectExpr("machine_id", "at"),
        ]
    )
    timeline = materialize(
        combined.filter("at IS NOT NULL")
        .groupBy("machine_id", "at")
        .agg(
            count("is_event").alias("events"),
            F.max(when(col("is_event").isNull(), col("at"))).alias("cleaning"),
            *agg_exprs,
        )
    ).withColumn("day", clock.date_of("at"))

    def running_window(
        partition_cols: list[str], order: Column, frame_end: int
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    daily_bounds = (
        timeline.groupBy(*_MACHINE_DAY)
        .agg(F.min("cleaning").alias("first"), F.max("cleaning").alias("last"))
        .select(
            *_MACHINE_DAY,
            F.max("last")
            .over(running_window(["machine_id"], asc("day"), -1))
            .alias("before_day"),
            F.min("first")
            .over(running_window(["machine_id"], desc("day"), -1))
            .alias("after_day"),
        )
    )
    prev_in_day = F.max("cleaning").over(running_window(_MACHINE_DAY, asc("at"), 0))
    next_in_day = F.min("cleaning").over(running_window(_MACHINE_DAY, desc("at"), -1))
    return (
        timeline.join(daily_bounds, _MACHINE_DAY)
        .withColumns(
            {
                "is_cleaning": col("cleaning").isNotNull(),
                "last_cleaning": coalesce(prev_in_day, "before_day"),
                "next_cleaning": coalesce(next_in_day, "after_day"),
            }
        )
        .drop("day", "cleaning", "before_day", "after_day")
    )
