"""Start streaming queries that write to a lake.

Spark may replay a micro-batch after a restart. Every stream here writes a micro-batch's rows in a
single commit and skips data already in the lake, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brewlake.errors import ConcurrentWriteError
from brewlake.sources.lake import Lake
from brewlake.sources.scratch import scratch_scope

# A micro-batch is retried on a write conflict with another application, such as a compaction.
_MAX_ATTEMPTS = 3


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Lake, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints to the lake.

    With a ``trigger_interval``, such as ``"5 minutes"``, it runs until stopped. Otherwise it
    processes the available data and terminates. Scratch data is deleted after each micro-batch.
    """

    def process_with_retry(batch_df: DataFrame, _batch_id: int) -> None:
        for attempt in range(1, _MAX_ATTEMPTS + 1):
            try:
                with scratch_scope(batch_df.sparkSession):
                    process_batch(Lake(batch_df.sparkSession, lake.root), batch_df)
                return
            except ConcurrentWriteError:
                if attempt == _MAX_ATTEMPTS:
                    raise

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_with_retry)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
