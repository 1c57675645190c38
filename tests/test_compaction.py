"""Tests that large tables are compacted one partition at a time, without a shuffle."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import DataFrameWriter

from brewlake.sources import sizes
from brewlake.sources.lake import REPAIR, Table
from tests.support import collect_sorted_rows
from tests.test_scale import count_shuffles

READINGS = Table(
    "readings", {"id": "bigint", "day": "int"}, partition_by=("day",), sort_by=("id",)
)


def test_partitions_are_compacted_without_shuffle(spark, lake, monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    all_days_expr = "nullif(id % 3, 0)"
    for run, (job, day_expr) in enumerate(
        [("load", all_days_expr), (REPAIR, "1"), ("load", all_days_expr)]
    ):
        with lake.batch(job) as batch:
            batch.write(
                READINGS, spark.range(run, 90, 4).selectExpr("id", f"{day_expr} AS day")
            )
    expected = collect_sorted_rows(lake.read(READINGS))

    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        lake.compact(READINGS)
    assert [count_shuffles(call.args[0]._df) for call in mock_write.call_args_list] == [
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(lake.read(READINGS)) == expected
    assert len(lake.read(READINGS).inputFiles()) == 3
