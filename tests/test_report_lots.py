"""Reports deduplicate rows in buckets whose count scales with the input size."""

from __future__ import annotations

from brewlake.operators import facts
from brewlake.operators.facts import PRODUCTION
from brewlake.sources import sizes
from brewlake.sources.scratch import materialize
from tests.support import collect_sorted_rows
from tests.test_load_layout import make_silver_drinks


def test_bucketed_deduplication_limits_rows_per_task(spark, monkeypatch):
    times = [str(time) for time in range(1_000)]
    silver_df = materialize(
        make_silver_drinks(
            spark, {1: times, 2: [f"{time}.00000000001" for time in times]}
        )
    )
    expected = collect_sorted_rows(facts.distinct_facts(silver_df, PRODUCTION))

    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(
        facts, "INPUT_BYTES_PER_LOT", sizes.input_bytes(silver_df) // 20
    )
    deduplicated_df = facts.distinct_facts(silver_df, PRODUCTION)
    task_counts_df = (
        deduplicated_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(collect_sorted_rows(task_counts_df, "count")) < (100,)
    assert collect_sorted_rows(deduplicated_df) == expected and len(expected) == 1_000
