"""Tests that fact loads and constraint checks keep shuffle and write volume low."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, xxhash64

from brewlake.operators import silver
from brewlake.operators.facts import ALERTS
from brewlake.plans import warehouse
from brewlake.plans.warehouse import FACT_TABLES
from tests.support import file_name, make_raw_lines, collect_sorted_rows


def make_alerts_for_days(spark, days):
    lines = [
        {
            "source_file": file_name(ALERTS.category, f"2022-05-{day:02d}_10_00_00"),
            "machine_id": str(day),
            "timestamp": f"2022-05-{day:02d} 09:58:00",
            "number": "W-1",
        }
        for day in days
    ]
    return silver.clean(make_raw_lines(spark, ALERTS.category, lines), ALERTS.category)


def store_hashes(lake, num_rows: int, sql_expr: str) -> None:
    """Write synthetic alert facts containing only the hash of ``sql_expr`` and a month key."""
    table = FACT_TABLES[ALERTS]
    values = {name: lit(None) for name in table.columns}
    values |= {
        "source_row_hash": expr(f"unhex(sha2({sql_expr}, 256))"),
        "month_key": lit(202205),
    }
    with lake.batch("test") as batch:
        batch.write(table, lake.spark.range(num_rows).withColumns(values))


def get_hash_check_results(lake) -> list[tuple]:
    report = collect_sorted_rows(
        warehouse.check_constraints(lake), "column_name", "checked", "violations"
    )
    return [row[1:] for row in report if row[0] == "source_row_hash"]


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_uniqueness_check_shuffles_less_than_half_the_hash_bytes(spark, lake):
    store_hashes(lake, 50_000, "string(id % 49990)")
    bytes_before = get_shuffle_write_bytes(spark)
    assert get_hash_check_results(lake) == [(50_000, 10)]
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 50_000 * 16


@pytest.mark.parametrize("fingerprints", [2, 2**62])
def test_uniqueness_check_ignores_fingerprint_collisions(
    lake, monkeypatch, fingerprints
):
    store_hashes(lake, 103, "IF(id < 100, string(id % 95), NULL)")
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: original_xxhash64(*columns) % fingerprints
    )
    assert get_hash_check_results(lake) == [(103, 5 + 2)]


def test_silver_rows_are_sorted_by_time_within_partitions(spark):
    alerts_df = make_alerts_for_days(spark, range(31, 0, -1))
    rows = [
        tuple(row)
        for row in alerts_df.select(
            spark_partition_id(), *silver.LINEAGE_COLUMNS
        ).collect()
    ]
    assert len(rows) == 31 and rows == sorted(rows)
