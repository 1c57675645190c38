"""Size checks based on file statistics, which do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Input up to this size fits in a single task, so key skew is not a concern.
SMALL_INPUT_BYTES = 32 * 1024**2

# Up to this size, a single task finishes in less time than a shuffle takes to start.
_TINY_INPUT_BYTES = 512 * 1024


def input_bytes(rows: DataFrame) -> int:
    """Return the total input size of ``rows``, before any filtering."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimated_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is 0 only if provably empty."""
    return _estimated_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast ``rows``. Its size estimate can be far too low."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is at most ``SMALL_INPUT_BYTES``."""
    return input_bytes(rows) <= SMALL_INPUT_BYTES


def may_underutilize_cores(rows: DataFrame) -> bool:
    """Return whether the input is worth parallelizing but may be one row group read by one task."""
    return _TINY_INPUT_BYTES < input_bytes(rows) <= SMALL_INPUT_BYTES


def repartition_small_input(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to one partition per core, as Spark would run small input in one or two tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def _estimated_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
