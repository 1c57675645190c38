"""Tests for raw log file parsing and discovery. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import os
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from brewlake.categories import MESSAGE
from brewlake.sources import logfiles
from brewlake.sources.tables import read_table
from tests.awkward_tables import BYTE_ORDER_MARK
from tests.support import file_name, collect_sorted_rows, share

FILE_NAME = file_name(MESSAGE)
COLUMNS = list(MESSAGE.columns)


def inspect_files(spark, files):
    return logfiles.parse_files(logfiles.categorize_files(share(spark, files)))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    lines=st.lists(
        st.tuples(*[st.text('a1;" é\\', max_size=4)] * len(COLUMNS)), min_size=20
    ),
    header=st.permutations(COLUMNS),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
    mark=st.sampled_from(["", BYTE_ORDER_MARK]),
)
def test_csv_writer_output_round_trips(spark, lines, header, quoting, line_end, mark):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, delimiter=";", quoting=quoting, lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(dict(zip(COLUMNS, line)) for line in lines)
    parsed_df = logfiles.category_lines(
        inspect_files(spark, {FILE_NAME: mark + buffer.getvalue()}), MESSAGE
    )
    assert collect_sorted_rows(parsed_df, "line_no", *COLUMNS) == [
        (n, *line) for n, line in enumerate(lines, 1)
    ]


def test_handles_schema_drift_in_header(spark):
    content = "\n number ;site;machine_id;number\n\nW-1;hall; 7 ;ignored\nW-2\n"
    parsed_df = logfiles.category_lines(
        inspect_files(spark, {FILE_NAME: content}), MESSAGE
    )
    assert collect_sorted_rows(
        parsed_df, "line_no", "machine_id", "timestamp", "number", "extra_cells['site']"
    ) == [
        (1, " 7 ", None, "W-1", "hall"),
        (2, None, None, "W-2", None),
    ]


def test_parses_very_long_quoted_cells(spark):
    cell = 'say "no"; ' * 20_000
    content = 'number;machine_id\n"' + cell.replace('"', '""') + '";7\n'
    parsed_df = logfiles.category_lines(
        inspect_files(spark, {FILE_NAME: content}), MESSAGE
    )
    assert collect_sorted_rows(parsed_df, "number", "machine_id") == [(cell, "7")]


def test_large_file_lines_are_repartitioned(spark):
    files_df = inspect_files(
        spark, {FILE_NAME: "number\n" + "".join(f"W-{n}\n" for n in range(500))}
    )
    lines_df = logfiles.align_lines_to_schema(files_df, bytes_per_task=1_000)
    assert (
        "RepartitionByExpression"
        in lines_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert collect_sorted_rows(lines_df, "line_no", "cells[2]") == [
        (n + 1, f"W-{n}") for n in range(500)
    ]


def test_unreadable_files_are_reported_and_skipped(spark):
    contents = {
        f"a-{FILE_NAME}": "",
        f"b-{FILE_NAME}": "\r\n",
        f"c-{FILE_NAME}": "number\nW-1\nW-2;surplus\n",
    }
    files_df = inspect_files(spark, {**contents, f"d-{FILE_NAME}": 'number\n"W;3"\n'})
    assert collect_sorted_rows(
        logfiles.unreadable_files(files_df), "left(source_file, 1)", "reason"
    ) == [
        ("a", "no_header"),
        ("b", "no_header"),
        ("c", "too_many_cells"),
    ]
    assert collect_sorted_rows(
        logfiles.align_lines_to_schema(files_df), "cells[2]"
    ) == [("W;3",)]


def test_read_folder_matches_share_table_format(spark, tmp_path):
    content = f"{BYTE_ORDER_MARK}number\r\nÉ-9\r\n"
    modified_at = datetime(2022, 5, 1, 10, 0, 20)
    for path in (
        f"feed-12/{FILE_NAME}",
        f"feed-12/{FILE_NAME}.tmp",
        f"old files/{FILE_NAME}",
    ):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
        os.utime(tmp_path / path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    files_df = logfiles.read_folder(spark, str(tmp_path)).drop("source_path")
    size = len(content.encode())
    assert collect_sorted_rows(files_df) == [
        (feed_id, FILE_NAME, modified_at, size, content) for feed_id in (0, 12)
    ]


def test_read_folder_includes_empty_files(spark, tmp_path):
    folder = tmp_path / "café, 100% + more" / "feed-3"
    folder.mkdir(parents=True)
    (folder / f"a {FILE_NAME}").touch()
    (folder / f"b {FILE_NAME}").write_text("x")
    files_df = logfiles.read_folder(spark, str(tmp_path))
    assert collect_sorted_rows(
        files_df, "source_path", "feed_id", "size_bytes", "content"
    ) == [
        (f"file:{folder}/a {FILE_NAME}", 3, 0, ""),
        (f"file:{folder}/b {FILE_NAME}", 3, 1, "x"),
    ]


def test_share_table_round_trips_through_folder(spark, tables, tmp_path):
    columns = ("feed_id", "file_name", "size_bytes", "content")
    files = collect_sorted_rows(read_table(spark, tables, "share_files"), *columns)
    for feed_id, name, _, content in files:
        (tmp_path / f"feed-{feed_id}").mkdir(exist_ok=True)
        (tmp_path / f"feed-{feed_id}" / name).write_bytes(content.encode())
    assert (
        collect_sorted_rows(
            logfiles.read_folder(spark, str(tmp_path), pattern="*"), *columns
        )
        == files
    )


def test_file_name_filter_prunes_files_from_scan(spark, tmp_path):
    for name in ("a b+c.dat", "d.dat", "e.dat"):
        (tmp_path / name).write_text(name)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    files_df = logfiles.read_folder(session, str(tmp_path))
    filtered_df = files_df.filter("file_name = 'a b+c.dat'").select("content")
    assert [row.content for row in filtered_df.collect()] == ["a b+c.dat"]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
