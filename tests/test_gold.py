"""Tests for gold loading: deduplication hashes, timestamp repair and stable surrogate keys."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from brewlake.categories import MESSAGE
from brewlake.operators import facts
from brewlake.operators.facts import ALERTS, CLEANING, PRODUCTION
from brewlake.operators.silver import LINEAGE_COLUMNS, clean
from brewlake.plans import warehouse
from brewlake.plans.warehouse import CODES, FACT_TABLES, MACHINES
from brewlake.queries import loading
from brewlake.queries.inputs import Inputs
from tests.support import file_name, make_raw_lines, collect_sorted_rows

COUNT_COLUMNS = ("silver_rows", "rejected", "known", "repeated", "inserted")


def make_alert(code: str, day: int = 1, machine_id: str = "7") -> dict:
    source_file = file_name(MESSAGE, f"2022-05-{day:02}_10_00_00")
    cells = {
        "machine_id": machine_id,
        "timestamp": "2022-05-01 09:00:00",
        "number": code,
    }
    return {**cells, "source_file": source_file}


def make_silver_alerts(spark, *lines: dict) -> dict:
    return {ALERTS: clean(make_raw_lines(spark, MESSAGE, lines), MESSAGE)}


def make_fact_candidates(spark, fact, lines):
    return facts.build_fact_candidates(
        clean(make_raw_lines(spark, fact.category, lines), fact.category), fact
    )


def assert_no_constraint_violations(lake):
    assert (
        collect_sorted_rows(warehouse.check_constraints(lake).filter("violations > 0"))
        == []
    )


def test_row_hash_distinguishes_columns_and_ignores_floating_point_noise(spark):
    drink = {"machine_id": "7", "timestamp": "2022-05-01 09:00:00"}
    lines = [
        {**drink, "press_before": "1.5"},
        {**drink, "press_before": "1.500000000001"},
        {**drink, "press_after": "1.5"},
        {**drink, "press_before": "1.50000001"},
    ]
    df = make_fact_candidates(spark, PRODUCTION, lines)
    hashed_rows = collect_sorted_rows(
        facts.with_row_hash(df, PRODUCTION), "source_row_number", "source_row_hash"
    )
    baseline, noisy, shifted, different = (digest for _, digest in hashed_rows)
    assert baseline == noisy
    assert len({baseline, shifted, different}) == 3


def test_only_cycles_with_negative_duration_are_repaired(spark):
    cycles = [
        ("2022-08-01 20:00:00", "2022-01-08 20:10:00"),
        ("2022-12-01 23:55:00", "2022-01-13 00:05:00"),
        ("2022-01-08 20:00:00", "2022-08-01 20:10:00"),
        ("2022-01-20 20:00:00", None),
    ]
    lines = [
        {"machine_id": "7", "timestamp_start": start, "timestamp_end": end}
        for start, end in cycles
    ]
    columns = (
        "source_row_number",
        "source_timestamp_start",
        "duration_sec",
        "date_key",
    )
    assert collect_sorted_rows(
        make_fact_candidates(spark, CLEANING, lines), *columns
    ) == [
        (1, datetime(2022, 8, 1, 20), 600, 20220801),
        (2, datetime(2022, 1, 12, 23, 55), 600, 20220113),
        (3, datetime(2022, 1, 8, 20), None, 20220801),
        (4, datetime(2022, 1, 20, 20), None, 20220120),
    ]


@pytest.mark.parametrize(
    ("query", "dimension", "source", "key", "natural_key"),
    [
        (
            loading.dim_machine_upsert,
            MACHINES,
            "dim_machine",
            "machine_key",
            "machine_id",
        ),
        (loading.dim_code_upsert, CODES, "dim_codes", "code_key", "dimension || code"),
        (loading.dim_alert_upsert, CODES, "dim_codes", "code_key", "dimension || code"),
        (loading.gold_bootstrap, CODES, "dim_codes", "code_key", "dimension || code"),
    ],
)
def test_surrogate_keys_are_unique_and_stable(
    spark, lake, tables, query, dimension, source, key, natural_key
):
    returned_keys = collect_sorted_rows(query(spark, tables, lake.root), key)
    first_run_df = lake.read(dimension)
    keys = collect_sorted_rows(first_run_df, key)
    assert (
        len(set(keys)) == len(keys)
        and (None,) not in keys
        and set(returned_keys) <= set(keys)
    )
    original_keys = collect_sorted_rows(Inputs(spark, tables)[source], key, natural_key)
    assert set(original_keys) < set(collect_sorted_rows(first_run_df, key, natural_key))

    query(spark, tables, lake.root)
    assert collect_sorted_rows(lake.read(dimension)) == collect_sorted_rows(
        first_run_df
    )
