"""Tests for cell and file name parsing, using pure Python reference implementations."""

from __future__ import annotations

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewlake.functions import cells, filenames
from brewlake.functions.values import round_measure
from tests.awkward_tables import EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS
from tests.support import table

LARGE_BATCH_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def evaluate(spark, values, expression, data_type="string"):
    df = table(spark, f"place int; cell {data_type}", enumerate(values))
    return (
        df.select("place", expression).orderBy("place").toArrow().column(1).to_pylist()
    )


def reference_clean_text(cell, stray_quotes):
    text = (cell or "").strip(WHITESPACE_CHARS)
    text = text.strip('"').strip(WHITESPACE_CHARS) if stray_quotes else text
    return None if text in ("", "nan", "None", "NULL", "null") else text


def reference_parse_number(cell, stray_quotes):
    text = reference_clean_text(cell, stray_quotes) or ""
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def reference_parse_timestamp(cell, stray_quotes):
    text = reference_clean_text(cell, stray_quotes) or ""
    time_pattern = r" (\d\d?):(\d\d?):(\d\d?)"
    iso_date = r"(\d{4})-(\d\d?)-(\d\d?)"
    slash_date = r"(\d\d?)/(\d\d?)/(\d{4})"
    for date_pattern, group_order in (
        (iso_date, (1, 2, 3)),
        (slash_date, (3, 2, 1)),
        (slash_date, (3, 1, 2)),
    ):
        if match := re.fullmatch(date_pattern + time_pattern, text, re.ASCII):
            try:
                return datetime(*map(int, match.group(*group_order, 4, 5, 6)))
            except ValueError:
                continue
    return None


@pytest.mark.parametrize("stray_quotes", [False, True])
@LARGE_BATCH_SETTINGS
@given(
    st.lists(
        st.text('0123456789.+-eEd" \t\n\xa0', max_size=6), min_size=150, max_size=200
    )
)
def test_number_and_text_parsing_matches_reference(spark, stray_quotes, random_cells):
    raw = [*EDGE_CASE_NUMBERS, *random_cells]
    numbers = evaluate(spark, raw, cells.number("cell", stray_quotes))
    assert numbers == [reference_parse_number(cell, stray_quotes) for cell in raw]
    texts = evaluate(spark, raw, cells.text("cell", stray_quotes))
    assert texts == [reference_clean_text(cell, stray_quotes) for cell in raw]


@pytest.mark.parametrize("stray_quotes", [False, True])
def test_timestamp_parsing_matches_reference_for_all_days_and_months(
    spark, stray_quotes
):
    dates = [
        template.format(year=year, a=a, b=b)
        for placeholders in (("{a}", "{b}"), ("{a:02}", "{b:02}"))
        for template in (
            "-".join(("{year}", *placeholders)),
            "/".join((*placeholders, "{year}")),
        )
        for year in ("0000", "2020", "2021")
        for a in range(33)
        for b in range(33)
    ]
    raw = [*EDGE_CASE_TIMESTAMPS, *(f"{date} 02:30:07" for date in dates)]
    timestamps = evaluate(spark, raw, cells.time("cell", stray_quotes))
    assert timestamps == [reference_parse_timestamp(cell, stray_quotes) for cell in raw]


def test_negative_zero_is_normalized(spark):
    values = evaluate(spark, ["-0", "-0.0", " -0e5"], cells.number("cell"))
    assert [math.copysign(1, value) for value in values] == [1, 1, 1]


def test_integers_truncate_toward_zero_and_overflow_to_null(spark):
    raw = [
        "6.0",
        "-2.9",
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "9223372036854775808",
    ]
    assert evaluate(spark, raw, cells.integer("cell")) == [
        6,
        -2,
        2**31 - 1,
        None,
        -(2**31),
        None,
    ]
    bigints = evaluate(spark, raw, cells.identifier("cell"))
    assert bigints == [6, -2, 2**31 - 1, 2**31, -(2**31), None]


def test_cell_parsing_is_independent_of_ansi_mode(spark):
    parsers = (cells.number, cells.integer, cells.identifier, cells.time)
    raw = [*EDGE_CASE_NUMBERS, *EDGE_CASE_TIMESTAMPS]
    ansi_results = [evaluate(spark, raw, parse("cell")) for parse in parsers]
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    assert [
        evaluate(non_ansi_session, raw, parse("cell")) for parse in parsers
    ] == ansi_results


def test_round_measure_removes_floating_point_noise(spark):
    values = [20.6, 20.600000000001, 0.123456789, -1e-10, 1e300, 123456789012.5, None]
    rounded = evaluate(spark, values, round_measure("cell"), "double")
    assert rounded == [20.6, 20.6, 0.12345679, 0.0, 1e300, 123456789012.5, None]
    assert math.copysign(1, rounded[3]) == 1


def test_parses_timestamp_and_category_from_file_name(spark):
    timestamp = datetime(2022, 3, 13, 2, 30)
    expected = {
        "2022-03-13_02_30_00-Rinse_History.dat": (
            timestamp,
            timestamp,
            "Rinse_History",
        ),
        "2022-03-13 02_30_00-Rinse_History.dat": (timestamp, None, "Rinse_History"),
        "2022-03-13_02_30_00-Rinse_History__0123abcd.dat": (
            timestamp,
            timestamp,
            "Rinse_History",
        ),
        "2022-03-13_02_30_00-Rinse_History__0123ABCD.dat": (timestamp, timestamp, None),
        "2022-03-13_02_30_00-Rinse_History.dat\n": (timestamp, timestamp, None),
        "2022-02-30_02_30_00-Rinse_History.dat": (None, None, "Rinse_History"),
        "2022-03-13_02_30_60-rinse_history.dat": (None, None, None),
        "copy of 2022-03-13_02_30_00-Product_History.dat": (
            None,
            None,
            "Product_History",
        ),
    }
    expressions = (
        filenames.parse_file_time("cell"),
        filenames.parse_file_time("cell", strict=True),
        filenames.category("cell"),
    )
    actual = zip(*(evaluate(spark, expected, expression) for expression in expressions))
    assert list(actual) == list(expected.values())
