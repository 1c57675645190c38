"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brewlake.categories import MESSAGE, PRODUCT
from brewlake.plans import warehouse
from brewlake.queries import sql, streams
from brewlake.streaming import live_tables, loads
from tests.support import (
    make_raw_lines,
    collect_sorted_rows,
)


class IncrementalInput:
    """A copy of the input tables in which one table arrives in two randomly split batches."""

    def __init__(self, tables: str, name: str, folder: Path):
        self.folder = str(folder)
        self.target = folder / f"{name}.parquet"
        self.target.mkdir(parents=True)
        for path in Path(tables).glob("*.parquet"):
            if path.stem != name:
                (folder / path.name).symlink_to(path)
        self.rows = pq.read_table(f"{tables}/{name}.parquet")
        self.order = random.Random(1).sample(range(len(self.rows)), len(self.rows))

    def deliver(self, batch_index: int) -> None:
        pq.write_table(
            self.rows.take(self.order[batch_index::2]),
            self.target / f"{batch_index}.parquet",
        )


def force_micro_batch_replay(lake_root: str) -> None:
    """Force a micro-batch replay by simulating a crash between the sink and checkpoint commits."""
    latest_commit = max(Path(lake_root).glob("_streams/*/commits/[0-9]*"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def test_late_event_rewrites_only_its_date_partition(spark, lake, tmp_path):
    def append_and_run_stream(*times: str) -> list[tuple]:
        lines = [
            {"machine_id": "7", "prod_type": "1", "timestamp": f"2022-05-{t}:00:00"}
            for t in times
        ]
        make_raw_lines(spark, PRODUCT, lines).write.parquet(
            f"{tmp_path}/product_history.parquet", "append"
        )
        counts_df = streams.stream_product_daily_counts(spark, str(tmp_path), lake.root)
        return collect_sorted_rows(counts_df, "day(event_date)", "products")

    assert append_and_run_stream("01 09", "02 09", "03 09") == [(1, 1), (2, 1), (3, 1)]
    assert append_and_run_stream("02 10", "03 09") == [(1, 1), (2, 2), (3, 1)]
    rewritten_partitions = Path(lake.folder(live_tables.DAILY_COUNTS)).glob("*=*")
    assert [path.name for path in rewritten_partitions] == ["event_date=2022-05-02"]
