"""Tests for silver-layer cleaning: which rows are retained and how files and manifests are processed."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import xxhash64

from brewlake.categories import CATEGORIES, MESSAGE, PRODUCT, RINSE
from brewlake.errors import MissingColumnsError
from brewlake.operators import reconciliation
from brewlake.operators.silver import clean
from brewlake.sources.tables import read_table
from tests.support import file_name, make_raw_lines, collect_sorted_rows, share

HEADER = "machine_id;timestamp;number\n"
LINE = "7;2023-02-20 00:01:00;W-059\n"
GOOD, HEADER_ONLY, LACKING, OVERRUN = (
    file_name(MESSAGE, f"2023-02-20_00_{minute:02}_00") for minute in (5, 10, 15, 20)
)

# The data quality issues in these files are synthetic.
FILES = {
    GOOD: HEADER + LINE + LINE,
    HEADER_ONLY: HEADER,
    LACKING: "Machine_id;timestamp\n7;2023-02-20 00:01:00\n",
    OVERRUN: HEADER + "1;2;3;4\n",
    f"copy of {GOOD}": HEADER + LINE,
}


def test_deduplicates_normalized_rows_within_each_file(spark):
    drink = {"machine_id": "7", "timestamp": "2022-04-03 10:00:00", "water_qnty": "24"}
    reformatted = {
        "machine_id": " 7.0",
        "timestamp": "3/4/2022 10:0:0",
        "water_qnty": "2.4e1",
    }
    lines = [
        drink,
        {**reformatted, "milk_temp": "NULL"},
        {**drink, "press_after": "1", "steam_pressure": "0.1"},
        {**drink, "feed_id": 2},
        {**drink, "source_file": "undated.dat"},
    ]
    cleaned_df = clean(make_raw_lines(spark, PRODUCT, lines), PRODUCT)
    columns = (
        "feed_id",
        "source_row_number",
        "event_time",
        "is_coffee_extraction",
        "is_milk_event",
    )
    event_time = datetime(2022, 4, 3, 10)
    assert collect_sorted_rows(cleaned_df, *columns) == [
        (1, 1, event_time, 0, 0),
        (1, 2, event_time, 1, 1),
        (2, 1, event_time, 0, 0),
    ]


def test_sentinel_flow_rates_become_null_before_deduplication(spark):
    lines = [
        {"flow_rate_left": "65535", "flow_rate_right": "3", "pump_pressure": "65535"},
        {"flow_rate_left": "", "flow_rate_right": "3", "pump_pressure": "65535.0"},
        {"flow_rate_left": "0"},
    ]
    cleaned_df = clean(make_raw_lines(spark, RINSE, lines), RINSE)
    columns = ("source_row_number", "flow_rate_left", "pump_pressure", "side_active")
    assert collect_sorted_rows(cleaned_df, *columns) == [
        (1, None, 65535.0, "right"),
        (2, 0.0, None, "none"),
    ]


def test_splits_alert_numbers_into_prefix_and_code(spark):
    expected_parts = {
        "404": (None, None),
        "E--4": ("E", None),
        "W59": ("W", 59),
        "nan-7": (None, 7),
    }
    cleaned_df = clean(
        make_raw_lines(spark, MESSAGE, [{"number": code} for code in expected_parts]),
        MESSAGE,
    )
    actual = collect_sorted_rows(cleaned_df, "number", "message_prefix", "message_code")
    assert actual == [(code, *parts) for code, parts in expected_parts.items()]


@pytest.mark.parametrize("category", CATEGORIES, ids=repr)
def test_oversized_files_produce_same_rows_regardless_of_input_order(
    spark, tables, category
):
    raw_df = read_table(spark, tables, category.history_table)
    shuffled_df = raw_df.orderBy(xxhash64(*raw_df.columns)).repartition(5)
    assert collect_sorted_rows(
        clean(shuffled_df, category, lines_per_task=2)
    ) == collect_sorted_rows(clean(raw_df, category))


def test_missing_columns_raise_only_when_required(spark):
    raw_df = make_raw_lines(spark, MESSAGE, [{"number": "W-1"}])
    cleaned_df = clean(raw_df.drop("typography"), MESSAGE)
    assert collect_sorted_rows(cleaned_df, "number", "typography") == [("W-1", None)]
    with pytest.raises(MissingColumnsError, match="timestamp, number"):
        clean(raw_df.drop("number", "timestamp"), MESSAGE)
    with pytest.raises(MissingColumnsError, match="source_file"):
        reconciliation.files_with_nulls({MESSAGE: cleaned_df.drop("source_file")})
