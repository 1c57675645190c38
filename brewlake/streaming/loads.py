"""Streaming loads into the silver and fact tables.

Lines arrive days late and files can be redelivered at any time, so no watermark could bound the
state of a streaming deduplication. Rows are deduplicated against the stored tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brewlake.functions.clock import utc_now
from brewlake.operators.facts import Fact, accepted, build_fact_candidates
from brewlake.operators.silver import readings
from brewlake.plans import gold, silver, warehouse
from brewlake.sources import logfiles
from brewlake.sources.lake import Lake
from brewlake.streaming import runner


def files_to_silver(
    lake: Lake, files_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean a stream of whole files and load the four silver tables. Failed files are logged."""

    def process_batch(lake: Lake, batch_df: DataFrame) -> None:
        silver.clean_all(lake, logfiles.categorize_files(batch_df), utc_now())

    return runner.start(
        lake, "files_to_silver", files_df, process_batch, trigger_interval
    )


def stream_lines_to_facts(
    lake: Lake, fact: Fact, lines_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load deduplicated facts from a stream of raw lines, committing their dimension rows first.

    A file may span micro-batches, so a fact's lineage refers to its line in the raw file.
    """

    def process_batch(lake: Lake, batch_df: DataFrame) -> None:
        now = utc_now()
        with lake.batch("stream") as batch:
            valid_df = accepted(
                batch.stage(
                    build_fact_candidates(readings(batch_df, fact.category), fact)
                )
            )
            dimension_keys = warehouse.commit_dimensions(lake, {fact: valid_df}, now)
            gold.append_facts(batch, fact, valid_df, dimension_keys, now)

    return runner.start(
        lake, f"{fact.name}_facts", lines_df, process_batch, trigger_interval
    )
