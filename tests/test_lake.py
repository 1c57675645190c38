"""Tests for atomic batch commits, compaction and scratch storage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Barrier
from unittest import mock

import pytest
from pyspark.sql.functions import collect_set, input_file_name

from brewlake.errors import ConcurrentWriteError
from brewlake.session import map_concurrently
from brewlake.sources import scratch, sizes
from brewlake.sources.folders import Folder
from brewlake.sources.lake import REPAIR, Lake, WriteMode, Table
from brewlake.sources.tables import stream_table
from brewlake.streaming import runner
from tests.support import Stop, collect_sorted_rows, stopped_after_writing, table

LOG_TABLE = Table("log", {"value": "int", "day": "int"}, partition_by=("day",))
OTHER_TABLE = replace(LOG_TABLE, path="other")


def rows(lake, *values):
    return table(lake.spark, "value int; day int", values)


def commit(lake, target, *values):
    with lake.batch("test") as batch:
        batch.write(target, rows(lake, *values))


def test_missing_table_reads_as_empty_with_schema(lake):
    assert not lake.exists(LOG_TABLE)
    assert lake.read(LOG_TABLE).dtypes == [("value", "int"), ("day", "int")]
    assert collect_sorted_rows(lake.read(LOG_TABLE)) == []


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (WriteMode.APPEND, [(1, 1), (2, 2), (3, 2)]),
        (WriteMode.REPLACE_PARTITIONS, [(1, 1), (3, 2)]),
        (WriteMode.REPLACE_TABLE, [(3, 2)]),
    ],
)
def test_write_modes_and_compaction(lake, mode, expected):
    target = replace(LOG_TABLE, mode=mode)
    commit(lake, target, (1, 1), (2, 2))
    snapshot_df = lake.read(target)
    commit(lake, target, (3, 2))
    assert collect_sorted_rows(lake.read(target)) == expected

    lake.compact(target)
    assert collect_sorted_rows(lake.read(target)) == expected
    batch_folders = {Path(path).parents[1] for path in lake.read(target).inputFiles()}
    assert len(batch_folders) == 1
    assert collect_sorted_rows(snapshot_df) == [(1, 1), (2, 2)]
    replaced = {Path(path).name for path in lake.replaced_folders(target)}
    written = {path.name for path in Path(lake.root, target.path).iterdir()}
    assert written - replaced == {path.name for path in batch_folders}


def test_compaction_skips_already_compacted_files(lake):
    for value in (1, 2, 3, 4):
        commit(lake, LOG_TABLE, (value, 1))
        lake.compact(LOG_TABLE)
    commit(lake, LOG_TABLE, (5, 1))
    per_file_df = (
        lake.read(LOG_TABLE)
        .groupBy(input_file_name())
        .agg(collect_set("value").alias("all"))
    )
    assert collect_sorted_rows(per_file_df, "sort_array(all)") == [
        ([1, 2],),
        ([3, 4],),
        ([5],),
    ]


def test_aborted_batch_is_not_visible_in_any_table(lake):
    commit(lake, LOG_TABLE, (1, 1))
    with stopped_after_writing(OTHER_TABLE), lake.batch("test") as batch:
        batch.write(LOG_TABLE, rows(lake, (2, 1)))
        batch.write(OTHER_TABLE, rows(lake, (2, 1)))
    commit(lake, LOG_TABLE, (3, 1))
    assert collect_sorted_rows(lake.read(LOG_TABLE)) == [(1, 1), (3, 1)]
    assert not lake.exists(OTHER_TABLE)


def test_concurrent_writes_conflict_only_on_same_table(lake):
    with lake.batch("slow") as batch:
        batch.write(LOG_TABLE, rows(lake, (1, 1)))
        commit(lake, OTHER_TABLE, (2, 1))
    with pytest.raises(ConcurrentWriteError), lake.batch("slow") as batch:
        batch.write(LOG_TABLE, rows(lake, (3, 1)))
        commit(lake, LOG_TABLE, (4, 1))
    assert collect_sorted_rows(lake.read(LOG_TABLE)) == [(1, 1), (4, 1)]


def test_only_one_writer_commits_when_both_pass_conflict_check(lake, monkeypatch):
    original_claim = Folder.claim
    barrier = Barrier(2, timeout=60)
    monkeypatch.setattr(
        Folder, "claim", lambda *args: (barrier.wait(), original_claim(*args))
    )
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(commit, Lake(lake.spark, lake.root), LOG_TABLE, (n, 1))
            for n in range(2)
        ]
    errors = [future.exception() for future in futures]
    assert {type(error) for error in errors} == {type(None), ConcurrentWriteError}
    assert collect_sorted_rows(lake.read(LOG_TABLE)) == [(errors.index(None), 1)]


def test_claimed_commit_survives_failure_before_marker_is_written(lake):
    with mock.patch.object(Folder, "mark", side_effect=Stop), pytest.raises(Stop):
        commit(lake, LOG_TABLE, (1, 1))
    commit(Lake(lake.spark, lake.root), LOG_TABLE, (2, 1))
    assert collect_sorted_rows(lake.read(LOG_TABLE)) == [(1, 1), (2, 1)]


def test_commit_log_is_listed_only_once(lake):
    with mock.patch.object(
        Folder, "names", autospec=True, side_effect=Folder.names
    ) as mock_names:
        for value in range(3):
            commit(lake, LOG_TABLE, (value, 1))
            lake.read(LOG_TABLE)
    assert (
        sum(
            call.args[0].path.endswith("_commits") for call in mock_names.call_args_list
        )
        == 1
    )


def test_repair_overwrites_previously_compacted_partitions(lake):
    commit(lake, LOG_TABLE, (1, 1))
    commit(lake, LOG_TABLE, (2, 2))
    lake.compact(LOG_TABLE)
    with lake.batch(REPAIR) as batch:
        batch.write(LOG_TABLE, rows(lake, (3, 1)))
    commit(lake, LOG_TABLE, (4, 1))
    for _ in range(2):
        assert collect_sorted_rows(lake.read(LOG_TABLE)) == collect_sorted_rows(
            lake.spark.sql(lake.as_sql(LOG_TABLE))
        )
        assert collect_sorted_rows(lake.read(LOG_TABLE)) == [(2, 2), (3, 1), (4, 1)]
        lake.compact(LOG_TABLE)


def test_large_input_is_written_as_one_file_per_partition(lake, monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    values = [(value, value % 3) for value in range(30)]
    commit(lake, LOG_TABLE, *values)
    assert collect_sorted_rows(lake.read(LOG_TABLE)) == values
    assert len(lake.read(LOG_TABLE).inputFiles()) == 3


def test_batch_stages_rows_in_scratch_folder_and_cleans_up_on_exit(lake):
    with lake.batch("test") as batch:
        assert collect_sorted_rows(batch.stage(rows(lake, (1, 1)))) == [(1, 1)]
        assert batch.scratch.path.startswith(scratch.scratch_root(lake.spark))
        folder = Path(batch.scratch.path.removeprefix("file:"))
        assert folder.exists()
    assert not folder.exists()
    assert folder.parent.exists()


def materialize_and_get_path(df) -> Path:
    return Path(scratch.materialize(df).inputFiles()[0].removeprefix("file:"))


def test_scratch_scope_removes_only_its_own_files_across_threads_and_on_error(spark):
    df = spark.range(3).coalesce(1)
    unscoped_path = materialize_and_get_path(df)
    with scratch.scratch_scope(spark):
        outer_path = materialize_and_get_path(df)
        with pytest.raises(Stop), scratch.scratch_scope(spark):
            inner_paths = map_concurrently(
                spark, "ab", lambda _: materialize_and_get_path(df)
            ).values()
            assert all(path.exists() for path in inner_paths)
            raise Stop
        assert outer_path.exists() and not any(path.exists() for path in inner_paths)
    assert (
        unscoped_path.exists()
        and materialize_and_get_path(df).exists()
        and not outer_path.exists()
    )


def test_streaming_query_cleans_up_scratch_files(lake, tables):
    paths = []
    stream_df = stream_table(lake.spark, tables, "ingest_state")
    query = runner.start(
        lake,
        "copies",
        stream_df,
        lambda _, df: paths.append(materialize_and_get_path(df)),
    )
    query.awaitTermination()
    assert paths and not any(path.exists() for path in paths)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_root(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch/"
    assert scratch.scratch_root(mock_spark) == "hdfs:///scratch"
