"""Tests that deduplication and file layout share one shuffle, which excludes the row hash."""

from __future__ import annotations

from brewlake.operators import facts, silver
from brewlake.operators.facts import PRODUCTION
from brewlake.plans.warehouse import FACT_TABLES
from brewlake.sources.scratch import materialize
from tests.support import make_raw_lines, collect_sorted_rows
from tests.test_scale import make_session, count_shuffles


def make_silver_drinks(spark, grind_times_by_feed):
    drink = {"machine_id": "7", "timestamp": "2022-05-01 09:00:00", "prod_type": "2"}
    lines = [
        {**drink, "feed_id": feed_id, "grind_time": grind_time}
        for feed_id, grind_times in grind_times_by_feed.items()
        for grind_time in grind_times
    ]
    return silver.clean(
        make_raw_lines(spark, PRODUCTION.category, lines), PRODUCTION.category
    )


def test_dedup_balances_skewed_machine_and_timestamp_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_LOT", 100)
    df = make_silver_drinks(
        make_session(spark, adaptive_enabled=False), {1: map(str, range(1_000))}
    )
    df = materialize(facts.accepted(facts.build_fact_candidates(df, PRODUCTION)))
    flagged_df = facts.with_dedup_flags(df, df.limit(0), PRODUCTION, {20220501: 1_000})
    partition_ids_df = flagged_df.filter("is_new").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(partition_ids_df.groupBy("task").count())
    ]
    assert (
        count_shuffles(flagged_df) == 1
        and sum(partition_sizes) == 1_000
        and max(partition_sizes) < 150
    )
