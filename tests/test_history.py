"""Tests for merging keys into the history tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from brewlake.categories import PRODUCT
from brewlake.plans import history
from brewlake.plans.history import DRINKS
from brewlake.queries import training
from tests.support import make_raw_lines, collect_sorted_rows, stopped_after_writing

DRINK = {"machine_id": "7", "timestamp": "2022-05-01 09:00:00", "prod_type": "2"}


def test_merge_appends_only_new_keys(spark, lake):
    def merge(*lines):
        return history.merge(
            lake, DRINKS, DRINKS.key_columns(make_raw_lines(spark, PRODUCT, lines))
        )

    late_record = {**DRINK, "timestamp": "2020-01-01 09:00:00"}
    assert merge(DRINK, {**DRINK, "water_temp": "90"}, {**DRINK, "prod_type": ""}) == (
        1,
        1,
        0,
        1,
    )
    with stopped_after_writing(DRINKS.table):
        merge(late_record)
    assert merge({**DRINK, "prod_type": "2.0"}, late_record) == (2, 2, 1, 1)
    assert merge(DRINK, late_record) == (3, 2, 2, 0)
    history_df = lake.read(DRINKS.table)
    assert collect_sorted_rows(history_df, "year(event_time)", "merge_run") == [
        (2020, 2),
        (2022, 1),
    ]


def test_merge_report_lists_corrupt_part_files(spark, tables, tmp_path):
    (tmp_path / "cleaning_history.parquet").symlink_to(
        f"{tables}/cleaning_history.parquet"
    )
    product_history = pq.read_table(f"{tables}/product_history.parquet")
    folder = tmp_path / "product_history.parquet"
    folder.mkdir()
    pq.write_table(product_history[:100], folder / "b.parquet")
    pq.write_table(product_history[:0], folder / "c.parquet")
    # Simulate a corrupt part file.
    (folder / "a.parquet").write_bytes(b"not a Parquet file")
    report_df = training.history_merge_report(spark, str(tmp_path)).filter(
        "merge_run = 2"
    )
    assert collect_sorted_rows(
        report_df, "history", "source_keys > 0", "parts_skipped", "skipped_parts"
    ) == [
        ("cleaning", True, 0, []),
        ("product", True, 1, [(folder / "a.parquet").as_uri()]),
    ]
