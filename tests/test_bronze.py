"""Tests for bronze ingestion: slot probing, copied files, manifests and state."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit

from brewlake.categories import RINSE
from brewlake.errors import FilesFailedError
from brewlake.operators import slots
from brewlake.operators.frames import union_all
from brewlake.plans import bronze
from brewlake.sources import logfiles
from brewlake.sources.manifest_files import read_manifests
from brewlake.sources.scratch import materialize
from tests.support import (
    NOW,
    file_name,
    collect_sorted_rows,
    share,
    stopped_after_writing,
    table,
)

SLOT_INTERVAL = timedelta(minutes=5)


def slot_file_name(slot: int) -> str:
    return file_name(
        RINSE, f"{slots.DEFAULT_START + slot * SLOT_INTERVAL:%Y-%m-%d_%H_%M_%S}"
    )


def make_slot_files(*filled_slots: int) -> dict[str, str]:
    return {
        slot_file_name(slot): f"machine_id\r\n{slot} é\r\n" for slot in filled_slots
    }


def reference_probe_slots(
    filled_slots: set[int], start: int, available: int
) -> tuple[int, str, int]:
    """Simulate one run slot by slot and return its probe count, stop reason and last hit."""
    probed, misses, last_hit = 0, 0, start
    while start + probed < available and probed < 5_000:
        probed += 1
        if start + probed in filled_slots:
            misses, last_hit = 0, start + probed
        else:
            misses += 1
        if misses == (96 if last_hit == start else 24):
            return probed, "no_hit" if last_hit == start else "gap", last_hit
    return probed, "cutoff" if start + probed >= available else "cap", last_hit


@pytest.mark.parametrize("available", [0, 96, 300, 5_000, 11_000])
def test_run_summary_matches_sequential_probing(spark, lake, available):
    rng = random.Random(available)
    steps = [(1, 24, 25, 96, 97), (1, 24, 25, 96), (23, 24), (20,), (97,), (96,)] * 2
    feeds = [
        set(accumulate(rng.choices(step, k=rng.choice((4, 550))))) for step in steps
    ]
    share_dfs = (
        share(spark, make_slot_files(*filled_slots), feed_id)
        for feed_id, filled_slots in enumerate(feeds)
    )
    files_df = materialize(union_all(share_dfs).coalesce(1))
    now = slots.DEFAULT_START + available * SLOT_INTERVAL + timedelta(minutes=2)
    manifests_df = bronze.manifests(lake)
    starts_df = slots.start_points(files_df, manifests_df, lake.read(bronze.STATE))

    def collect_summary(limits, *columns):
        due_df = slots.due_files(files_df, starts_df, now, limits)
        due_df = slots.with_change_status(due_df, slots.landed_versions(manifests_df))
        summary_df = slots.run_summary(due_df, starts_df, now, limits)
        return collect_sorted_rows(
            summary_df.filter(col("category") == RINSE.name), "feed_id", *columns
        )

    expected_single_run, expected_catch_up = [], []
    for feed_id, filled_slots in enumerate(feeds):
        probed, reason, last_hit = reference_probe_slots(filled_slots, 0, available)
        expected_single_run.append(
            (feed_id, probed, reason, slots.DEFAULT_START + last_hit * SLOT_INTERVAL)
        )
        runs, watermark = 0, 0
        while (
            next_watermark := reference_probe_slots(filled_slots, watermark, available)[
                2
            ]
        ) > watermark:
            runs, watermark = runs + 1, next_watermark
        backlog = sum(watermark < slot <= available for slot in filled_slots)
        expected_catch_up.append(
            (feed_id, runs, slots.DEFAULT_START + watermark * SLOT_INTERVAL, backlog)
        )

    assert (
        collect_summary(
            slots.SINGLE_RUN_LIMITS, "probed", "stop_reason", "watermark_time"
        )
        == expected_single_run
    )
    assert (
        collect_summary(slots.CATCH_UP_LIMITS, "runs", "watermark_time", "stranded")
        == expected_catch_up
    )


def test_ingest_is_atomic_and_idempotent_on_retry(spark, lake):
    files_df = share(spark, make_slot_files(1, 2, 40)).union(
        share(spark, {"notes.txt": ""}, feed_id=2)
    )
    with stopped_after_writing(bronze.STATE):
        bronze.ingest(lake, files_df, NOW)
    assert not lake.exists(bronze.FILES)

    for _ in range(2):
        bronze.ingest(lake, files_df, NOW)
        bronze_df = lake.read(bronze.FILES)
        assert collect_sorted_rows(bronze_df, "bronze_name", "content") == list(
            make_slot_files(1, 2).items()
        )
    assert all(f"/category={RINSE.name}/" in path for path in bronze_df.inputFiles())
    columns = ("feed_id", "is_done", "file_count", "files.bronze_name")
    assert collect_sorted_rows(bronze.manifests(lake), *columns) == [
        (1, False, 2, list(make_slot_files(1, 2))),
        (2, False, 0, []),
    ]

    bronze.ingest(lake, files_df, NOW + SLOT_INTERVAL)
    state_df = lake.read(bronze.STATE).filter("watermark_files IS NOT NULL")
    assert collect_sorted_rows(state_df, "watermark_files", "copied_count") == [
        ([slot_file_name(40)], 3)
    ]
    assert lake.read(bronze.FILES).count() == 3


def test_ingest_keeps_both_versions_of_changed_file(spark, lake):
    bronze.ingest(lake, share(spark, make_slot_files(1, 2)), NOW)
    reset_state_df = lake.read(bronze.STATE).withColumn(
        "watermark_files", lit([slot_file_name(0)])
    )
    with lake.batch("test") as batch:
        batch.write(bronze.STATE, reset_state_df)

    changed_df = share(
        spark, {**make_slot_files(1, 2), slot_file_name(2): "written again"}
    )
    summary_df = bronze.ingest(lake, changed_df, NOW + SLOT_INTERVAL).filter("hits > 0")
    assert collect_sorted_rows(summary_df, "copied", "skipped", "renamed") == [
        (1, 1, 1)
    ]
    digest = hashlib.sha1(f"/shares/feed-1/{slot_file_name(2)}".encode()).hexdigest()
    assert dict(
        collect_sorted_rows(lake.read(bronze.FILES), "bronze_name", "content")
    ) == {
        **make_slot_files(1, 2),
        slot_file_name(2).replace(".dat", f"__{digest[:8]}.dat"): "written again",
    }


def test_catch_up_copies_backlog_and_preserves_inactive_feed_state(spark, lake):
    schema = "; ".join(
        f"{name} {data_type}" for name, data_type in bronze.STATE.columns.items()
    )
    state_df = table(spark, schema, [(9, RINSE.name, ["as it was"], 4, NOW)])
    legacy_state = bronze.LegacyIngestionState(bronze.manifests(lake), state_df)
    bronze.ingest(
        lake,
        share(spark, make_slot_files(1, 60, 150, 300)),
        NOW,
        legacy_state,
        catch_up=True,
    )
    assert collect_sorted_rows(lake.read(bronze.FILES), "bronze_name") == [
        (n,) for n in make_slot_files(1, 60, 150)
    ]
    saved_state_df = lake.read(bronze.STATE).filter(col("category") == RINSE.name)
    watermarks = dict(collect_sorted_rows(saved_state_df, "feed_id", "watermark_files"))
    assert watermarks == {1: [slot_file_name(150)], 9: ["as it was"]}


def test_file_with_name_collision_is_reported_and_ingested_on_next_run(spark, lake):
    files_df = share(spark, make_slot_files(1))
    older_df = files_df.withColumns(
        {
            "source_path": lit("/backup"),
            "modified_at": expr("modified_at - INTERVAL 1 DAY"),
        }
    )
    bronze.ingest(lake, older_df.union(files_df), NOW)
    assert collect_sorted_rows(lake.read(bronze.FILES), "modified_at") == [(NOW,)]
    actual = collect_sorted_rows(
        lake.read(bronze.FAILED_FILES), "source_path", "reason"
    )
    assert actual == [("/backup", "displaced")]

    bronze.raise_on_errors(
        bronze.ingest(lake, older_df.union(files_df), NOW + SLOT_INTERVAL)
    )
    ingested = collect_sorted_rows(
        lake.read(bronze.FILES), "source_path = '/backup'", "bronze_name = source_name"
    )
    assert (
        ingested == [(False, True), (True, False)]
        and lake.read(bronze.FAILED_FILES).isEmpty()
    )


def test_unreadable_file_does_not_block_others_and_can_be_retried(
    spark, lake, tmp_path
):
    folder = tmp_path / "shares"
    for feed_id in (1, 2):
        (folder / f"feed-{feed_id}").mkdir(parents=True)
        for name, content in make_slot_files(1, 2, 3).items():
            (folder / f"feed-{feed_id}" / name).write_bytes(content.encode())
    # Write deliberately invalid checksums: Hadoop lists the data files but fails to read them.
    checksum_paths = [
        folder / "feed-1" / f".{slot_file_name(slot)}.crc" for slot in (1, 3)
    ]
    for path in checksum_paths:
        path.write_bytes(b"crc\0" + (512).to_bytes(4) + b"junk")

    def run_job(job, now):
        summary_df = job(lake, logfiles.read_folder(spark, str(folder)), now)
        columns = ("feed_id", "copied", "skipped", "errors", "minute(watermark_time)")
        return summary_df, collect_sorted_rows(
            summary_df.filter(col("category") == RINSE.name), *columns
        )

    summary_df, counters = run_job(bronze.ingest, NOW)
    assert counters == [(1, 1, 0, 2, 10), (2, 3, 0, 0, 15)]
    with pytest.raises(FilesFailedError, match="2 file"):
        bronze.raise_on_errors(summary_df)
    expected_failures = [
        (f"file:{folder}/feed-1/{name}", "unreadable") for name in make_slot_files(1, 3)
    ]
    assert (
        collect_sorted_rows(lake.read(bronze.FAILED_FILES), "source_path", "reason")
        == expected_failures
    )
    actual = collect_sorted_rows(
        bronze.manifests(lake).filter("feed_id = 1"), "files.bronze_name"
    )
    assert actual == [([slot_file_name(2)],)]

    for path in checksum_paths:
        path.unlink()
    assert run_job(bronze.retry_failed, NOW + SLOT_INTERVAL)[1] == [
        (1, 2, 0, 0, 10),
        (2, 0, 0, 0, 15),
    ]
    assert run_job(bronze.ingest, NOW + 2 * SLOT_INTERVAL)[1] == [
        (1, 0, 1, 0, 15),
        (2, 0, 0, 0, 15),
    ]
    stored_rows = collect_sorted_rows(lake.read(bronze.FILES), "bronze_name", "content")
    assert stored_rows == sorted([*make_slot_files(1, 2, 3).items()] * 2)
    assert lake.read(bronze.FAILED_FILES).isEmpty()


def test_ingest_resumes_from_json_manifests(spark, lake, tmp_path):
    entry = {
        "category": RINSE.name,
        "bronze_name": slot_file_name(500),
        "size_bytes": 3,
    }
    manifest = {
        "created_utc": "2022-03-13T02:30:00.1234567Z",
        "file_count": 1,
        "files": [
            {**entry, "copied_utc": "2022-03-13T02:29:59.0000000Z", "unused": "field"}
        ],
    }
    (tmp_path / "feed-1").mkdir()
    (tmp_path / "feed-1/batch_1.json.done").write_text(
        json.dumps(manifest, indent=2), "utf-8-sig"
    )
    (tmp_path / "feed-1/batch_2.json").write_text('{"file_count": 0, "files": []}')

    manifests_df = read_manifests(spark, str(tmp_path))
    created_at = datetime(2022, 3, 13, 2, 30, 0, 123456)
    copied_at = datetime(2022, 3, 13, 2, 29, 59)
    assert collect_sorted_rows(
        manifests_df, "manifest_name", "is_done", "created_utc", "files.copied_utc"
    ) == [
        ("batch_1.json", True, created_at, [copied_at]),
        ("batch_2.json", False, None, []),
    ]
    legacy_state = bronze.LegacyIngestionState(manifests_df, lake.read(bronze.STATE))
    bronze.ingest(lake, share(spark, make_slot_files(500, 501)), NOW, legacy_state)
    assert collect_sorted_rows(lake.read(bronze.FILES), "bronze_name") == [
        (slot_file_name(501),)
    ]
