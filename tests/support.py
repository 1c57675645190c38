"""Test helpers for comparing results and building small input DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from brewlake.categories import LogCategory
from brewlake.operators.frames import create_small_df
from brewlake.sources.lake import Batch, Lake, Table

NOW = datetime(2023, 3, 12, 12)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run SQL in DuckDB, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting SQL expressions first."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a schema such as ``"id bigint; name string"``."""
    columns = dict(column.strip().split(" ", 1) for column in schema.split(";"))
    return create_small_df(spark, list(rows), columns)


def file_name(category: LogCategory, timestamp: str = "2022-05-01_10_00_00") -> str:
    """Build a log file name in the standard format."""
    return f"{timestamp}-{category.name}.dat"


def make_raw_lines(
    spark: SparkSession, category: LogCategory, lines: Iterable[dict]
) -> DataFrame:
    """Build raw log lines from partial rows, defaulting to a single file in feed 1."""
    columns = {"feed_id": "bigint", "source_file": "string", "line_no": "bigint"}
    columns |= dict.fromkeys(category.columns, "string")
    lines_with_defaults = (
        {"feed_id": 1, "source_file": file_name(category), "line_no": line_no, **line}
        for line_no, line in enumerate(lines, start=1)
    )
    return create_small_df(
        spark, [tuple(map(line.get, columns)) for line in lines_with_defaults], columns
    )


def share(spark: SparkSession, files: dict[str, str], feed_id: int = 1) -> DataFrame:
    """Build a DataFrame for a feed's file share from a mapping of file names to contents."""
    schema = (
        "source_path string; feed_id bigint; file_name string; modified_at timestamp_ntz;"
        "size_bytes bigint; content string"
    )
    rows = (
        (
            f"/shares/feed-{feed_id}/{name}",
            feed_id,
            name,
            NOW,
            len(content.encode()),
            content,
        )
        for name, content in files.items()
    )
    return table(spark, schema, rows)


def count_table_commits(lake: Lake, target: Table) -> int:
    """Count the committed batches that wrote to the target table."""
    root = Path(lake.root)
    markers = (root / "_commits").iterdir()
    return sum(
        (root / target.path / f"batch={marker.name}").exists() for marker in markers
    )


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_after_writing(last: Table) -> Iterator[None]:
    """Inject a crash after ``last`` is written but before commit, and expect the block to raise."""
    original_write = Batch.write

    def write_and_crash(
        batch: Batch, target: Table, rows: DataFrame, **options: bool
    ) -> None:
        original_write(batch, target, rows, **options)
        if target is last:
            raise Stop("stopped on purpose")

    with mock.patch.object(Batch, "write", write_and_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _schema_signature(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in arrow_table.schema]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, list | dict):
            return True, repr(value)
        return value is not None, round(value, 9) if isinstance(value, float) else value

    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-12)
    return ours == theirs
