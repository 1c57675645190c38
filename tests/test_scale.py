"""Scalability tests for large and skewed data: balanced joins and sorts, and efficient query plans."""

from __future__ import annotations

import random
import re
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, expr, spark_partition_id

from brewlake import queries
from brewlake.operators import dimensions, facts, silver, skew
from brewlake.operators.facts import ALERTS, FACTS, PRODUCTION
from brewlake.queries import cleaning, ingestion, training
from brewlake.queries.inputs import Inputs
from brewlake.session import map_concurrently
from brewlake.sources import sizes
from brewlake.sources.scratch import ScratchFolder, materialize
from tests.support import NOW, file_name, make_raw_lines, collect_sorted_rows, table

# HotSpot never JIT-compiles methods above this size, which makes a stage about five times slower.
JIT_LIMIT_BYTES = 8_000

READ_ONLY_QUERIES = [
    name
    for name, query in queries.get_queries_by_name().items()
    if not queries.accepts_parameter(query, "lake_dir")
    and query is not training.product_early_stopping
]


def make_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats every table as large, with AQE disabled to expose the full plan."""
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    return make_session(spark, autoBroadcastJoinThreshold=-1, adaptive_enabled=False)


def get_query_plan(df: DataFrame) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def make_skewed_rows(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame in which a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 1000 END AS key"
    return spark.range(0, num_rows, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large, how):
    skewed_df = make_skewed_rows(large, 9_000)
    lookup_df = large.range(0, 1_000, 7).selectExpr("id AS key", "-id AS name")
    salted_df = skew.lookup_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert "Broadcast" not in get_query_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(large):
    joined_df = skew.lookup_join(
        make_skewed_rows(large, 300_000),
        large.range(1_000).toDF("key"),
        ["key"],
        ["id"],
    )
    (max_partition_rows,) = max(
        collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    )
    assert max_partition_rows < 300_000 / 5


def test_aqe_splits_skewed_lookup_join_with_large_aggregate(spark):
    aqe_session = make_session(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_skewJoin_skewedPartitionFactor=2,
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    skewed_df = make_skewed_rows(aqe_session, 100_000)
    joined_df = skew.lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], ["id"]
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_query_plan(joined_df)


def test_small_file_that_explodes_to_millions_of_rows_is_not_broadcast(spark):
    names_expr = "transform(sequence(1, 2000), n -> concat('slot ', n)) AS names"
    state_df = materialize(
        spark.range(0, 1_000, numPartitions=1).selectExpr("id AS key", names_expr)
    )
    exploded_df = state_df.selectExpr("key", "explode(names) AS name")
    df = spark.range(10**9).selectExpr("id", "id % 1000 AS key", "'slot 1' AS name")
    assert sizes.is_estimated_broadcastable(exploded_df)
    assert "Broadcast" not in get_query_plan(
        skew.lookup_join(df, exploded_df, ["key", "name"], ["id"], "left_semi")
    )
    small_df = exploded_df.where("key < 10")
    assert "Broadcast" in get_query_plan(
        skew.lookup_join(df, small_df, ["key", "name"], ["id"], "left_semi")
    )


def test_clean_partitions_by_date_and_splits_skewed_date_in_one_shuffle(
    large, monkeypatch
):
    monkeypatch.setattr(silver, "LINES_PER_LOT", 20)
    lines_per_date = {date(2022, 5, 1): 200, date(2022, 5, 2): 20}
    lines = [
        {
            "feed_id": feed_id,
            "source_file": file_name(ALERTS.category, f"{day}_10_00_00"),
        }
        for day, count in lines_per_date.items()
        for feed_id in range(count)
    ]
    lines = materialize(make_raw_lines(large, ALERTS.category, lines))
    cleaned_df = silver.clean(
        lines, ALERTS.category, longest_file=1, lines_per_date=lines_per_date
    )
    tasks_df = cleaned_df.selectExpr(
        "day(file_timestamp) AS day", "spark_partition_id() AS task"
    ).distinct()
    (_, skewed_date_tasks), (_, small_date_tasks) = collect_sorted_rows(
        tasks_df.groupBy("day").count()
    )
    assert (
        count_shuffles(cleaned_df) == 1
        and skewed_date_tasks > 3
        and small_date_tasks == 1
    )


def test_only_oversized_files_are_numbered_with_running_total(spark, monkeypatch):
    captured_feed_ids = []
    original_running_total = silver.running_total

    def running_total_spy(df, *args):
        captured_feed_ids.extend(collect_sorted_rows(df, "feed_id"))
        return original_running_total(df, *args)

    monkeypatch.setattr(silver, "running_total", running_total_spy)
    lines = [{"feed_id": 1 + (n > 1), "number": f"W-{n}"} for n in range(9)]
    cleaned_df = silver.clean(
        make_raw_lines(spark, ALERTS.category, lines), ALERTS.category, lines_per_task=3
    )
    assert cleaned_df.count() == 9 and captured_feed_ids == [(2,)] * 7


def test_running_total_across_blocks(spark):
    rng = random.Random(3)
    values = {0: [4], 1: [rng.randint(-5, 5) for _ in range(200)]}
    rows = [
        (group, 3 * n, value)
        for group in values
        for n, value in enumerate(values[group])
    ]
    df = table(spark, "group int; step int; value int", rng.sample(rows, len(rows)))
    block_expr = expr("step DIV 20")
    totals_df = skew.running_total(
        df, "sum", col("value"), ["group"], ["step"], block_expr
    )
    expected = [total for group in values for total in accumulate(values[group])]
    assert [
        total for *_, total in collect_sorted_rows(totals_df, "group", "step", "sum")
    ] == expected


def test_global_row_number_handles_ties_across_range_partitions(large):
    skewed_df = make_skewed_rows(large, 3_000)
    sort_order = [asc_nulls_last("key"), asc("id")]
    actual = collect_sorted_rows(
        skew.with_global_row_number(skewed_df, "number", sort_order), "number", "id"
    )
    assert actual == list(
        enumerate((row.id for row in skewed_df.sort(*sort_order).collect()), start=1)
    )


def test_new_surrogate_keys_are_unique_and_stable_after_shuffle_output_loss(
    large, tables
):
    existing_df = Inputs(large, tables)["dim_machine"]
    machine_ids_df = large.range(-20_000, 0).toDF("machine_id")
    new_df = dimensions.build_missing_machines(existing_df, machine_ids_df, NOW).select(
        "machine_key", "machine_id"
    )
    ids_by_key = dict(new_df.collect())
    assert (
        len(ids_by_key) == 20_000
        and min(ids_by_key) > max(collect_sorted_rows(existing_df, "machine_key"))[0]
    )

    spark_env = large._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert dict(new_df.collect()) == ids_by_key


def test_plans_avoid_cartesian_joins_and_python_udfs(large, tables, monkeypatch):
    monkeypatch.setattr(ScratchFolder, "keep", lambda _, df: df)
    plans = map_concurrently(
        large,
        READ_ONLY_QUERIES,
        lambda name: get_query_plan(queries.get_queries_by_name()[name](large, tables)),
    )
    forbidden_operators = re.compile("CartesianProduct|NestedLoop|Python|Pandas|Arrow")
    assert [
        name for name, plan in plans.items() if forbidden_operators.search(plan)
    ] == []


def test_cleaning_and_deriving_facts_take_one_shuffle_each(large, tables):
    inputs = Inputs(large, tables)
    assert count_shuffles(inputs.silver([PRODUCTION])[PRODUCTION]) == 1
    assert count_shuffles(inputs.facts_of(PRODUCTION)) == 1


def test_all_demand_features_share_one_window(large, tables):
    plan = get_query_plan(training.product_features(large, tables))
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) == 1


def test_scans_prune_unused_columns(large, tables):
    plan = get_query_plan(training.product_daily_counts(large, tables))
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == [
        "source_file",
        "machine_id",
        "timestamp",
        "prod_type",
    ]
    assert "content" not in get_query_plan(ingestion.share_reconcile(large, tables))
    entry_schemas = re.findall(
        "files:array<(.*?>)", get_query_plan(cleaning.silver_dry_run(large, tables))
    )
    assert set(entry_schemas) == {"struct<category:string,bronze_name:string>"}


@pytest.mark.parametrize("fact", FACTS, ids=repr)
def test_generated_methods_stay_below_jit_limit(large, tables, fact):
    raw_df = Inputs(large, tables)[fact.category.history_table]
    debug_package = getattr(large._jvm, "org.apache.spark.sql.execution.debug.package$")
    debug_module = getattr(debug_package, "MODULE$")
    readings_df = silver.readings(raw_df, fact.category)
    for df in (
        facts.build_hashed_candidates(silver.clean(raw_df, fact.category), fact),
        facts.build_hashed_candidates(readings_df, fact),
        facts.distinct_facts(readings_df, fact),
    ):
        stages = debug_module.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        for stage_index in range(stages.size()):
            assert (
                0 < stages.apply(stage_index)._3().maxMethodCodeSize() < JIT_LIMIT_BYTES
            )
