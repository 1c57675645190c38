"""Edge-case tests for reports, using small synthetic inputs and hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest

from brewlake.categories import CATEGORIES, MESSAGE
from brewlake.queries import audits, fleet, ingestion, training
from tests import awkward_tables
from tests.support import file_name, collect_sorted_rows

MONDAY = datetime(2022, 5, 2, 8)
MAY = date(2022, 5, 1)


def timestamp_at(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def event(moment: datetime | str, **cells: object) -> dict:
    return {"timestamp": moment, **cells}


def cycle(start: datetime, minutes: int = 10, **cells: object) -> dict:
    return {
        "timestamp_start": start,
        "timestamp_end": start + timedelta(minutes=minutes),
        **cells,
    }


def code(dimension: str, value: object, **attributes: object) -> dict:
    return {"dimension": dimension, "code": str(value), "label": "any", **attributes}


def make_machine(machine_key: int, machine_id: int = 7, **attributes: object) -> dict:
    defaults = {
        "is_active": True,
        "is_current": True,
        "valid_from": timestamp_at(days=-99),
    }
    return {
        "machine_key": machine_key,
        "machine_id": machine_id,
        **defaults,
        **attributes,
    }


def make_delivery(run_time: datetime, **values: object) -> dict:
    return {
        "machine_id": 7,
        "prediction_run_date": run_time,
        "delivered_at": run_time,
        **values,
    }


def alert_file(stamp: str) -> str:
    return file_name(MESSAGE, f"{stamp}_00_00_00")


@pytest.fixture
def result(spark, tables, tmp_path):
    """Return a function that runs a query on given rows. Raw lines default to machine 7 and one file."""

    def run_query(query, *columns: str, **rows_by_table: list[dict]) -> list[tuple]:
        for category in CATEGORIES:
            defaults = {"machine_id": 7, "source_file": file_name(category)}
            rows_by_table[category.history_table] = [
                {name: str(value) for name, value in (defaults | line).items()}
                | {"feed_id": line.get("feed_id", 1), "line_no": line_no}
                for line_no, line in enumerate(
                    rows_by_table.get(category.history_table, ()), start=1
                )
            ]
        return collect_sorted_rows(
            query(spark, awkward_tables.write(tmp_path, tables, rows_by_table)),
            *columns,
        )

    return run_query


def test_cleaning_spanning_midnight_counts_on_end_date(result):
    drinks = [event(timestamp_at(), water_qnty=9, press_after=1)] * 2 + [
        event(timestamp_at(hours=1), milk_temp=60)
    ]
    assert result(
        fleet.machine_daily_activity,
        product_history=drinks,
        cleaning_history=[cycle(timestamp_at(hours=15, minutes=55))],
        rinse_history=[event(timestamp_at())],
        message_history=[
            event(timestamp_at(), typography="E"),
            event(timestamp_at(seconds=1), typography="e"),
        ],
    ) == [
        (7, 20220502, 2, 1, 1, 1, 0, 0, 2, 1),
        (7, 20220503, 0, 0, 0, 0, 1, 600, 0, 0),
    ]


def test_rollup_sums_consumption_and_counts_distinct_machines(result):
    drinks = [
        event(timestamp_at(), prod_type=1, double_prod=1),
        event(timestamp_at(days=31), prod_type=1),
    ]
    assert result(
        fleet.ingredient_consumption,
        *(
            "depth",
            "location",
            "month",
            "product_category",
            "products",
            "machines",
            "coffee_total",
        ),
        product_history=[*drinks, event(timestamp_at(), prod_type=99)],
        dim_machine=[make_machine(1)],
        code_catalog=[
            code("product", 1, detail="Coffee", coffee_amount=Decimal("7.25"))
        ],
    ) == [
        (0, "ALL", "ALL", "ALL", 3, 1, 14.5),
        (1, "Unknown", "ALL", "ALL", 3, 1, 14.5),
        (2, "Unknown", "2022-05", "ALL", 2, 1, 7.25),
        (2, "Unknown", "2022-06", "ALL", 1, 1, 7.25),
        (3, "Unknown", "2022-05", "Coffee", 1, 1, 7.25),
        (3, "Unknown", "2022-05", "Unknown", 1, 1, 0),
        (3, "Unknown", "2022-06", "Coffee", 1, 1, 7.25),
    ]


def test_peak_demand_breaks_ties_by_earliest_half_hour(result):
    timestamps = (
        timestamp_at(),
        timestamp_at(seconds=1_799),
        timestamp_at(seconds=1_800),
        timestamp_at(days=1, minutes=45),
        timestamp_at(days=5, hours=1),
    )
    assert result(
        fleet.peak_demand_profile, product_history=list(map(event, timestamps))
    ) == [
        (7, False, "08:00:00", 2, 1.0, True),
        (7, False, "08:30:00", 2, 1.0, False),
        (7, True, "09:00:00", 1, 1.0, True),
    ]


def test_fleet_abort_rate_is_weighted_by_product_count(result):
    drinks = [event(timestamp_at(), stopped=stop_code) for stop_code in (0, 1, 2, "")]
    assert result(
        fleet.machine_abort_rates,
        product_history=[*drinks, event(timestamp_at(), stopped=2, machine_id=8)],
        code_catalog=[code("stop", 1, flag=True), code("stop", 2, flag=True)],
        dim_codes=[code("stop", 1, flag=False, code_key=1)],
    ) == [(7, MAY, 3, 2, 1, 1 / 3, 0.5), (8, MAY, 1, 1, 1, 1.0, 0.5)]


def test_single_sided_machine_compliance_ignores_missing_side(result):
    left_statuses = {"tabs_status_left": 1, "detergent_status_left": 1}
    cycles = [
        cycle(timestamp_at(), 10, **left_statuses, tabs_status_right=4),
        cycle(
            timestamp_at(days=1),
            20,
            **left_statuses,
            tabs_status_right=1,
            milk_pump_error_right=2,
        ),
        cycle(timestamp_at(days=2), 241),
    ]
    catalog = [code("tabs", 1, flag=True), code("detergent", 1, flag=True)]
    actual = result(
        fleet.cleaning_compliance, cleaning_history=cycles, code_catalog=catalog
    )
    assert actual == [(7, MAY, 3, 2, 1, 1, 1, 900.0)]


def test_rinse_flow_health_includes_zero_and_excludes_unmeasured_flows(result):
    rinses = [
        event(timestamp_at(), flow_rate_left=0, status_left=1, flow_rate_right=65535),
        event(timestamp_at(days=1), flow_rate_left=9),
        event(timestamp_at(days=100), flow_rate_left=3, status_left=1),
    ]
    catalog = [code("flow", 1, flag=True)]
    assert result(
        fleet.rinse_flow_health, rinse_history=rinses, code_catalog=catalog
    ) == [
        (7, "left", MAY, 2, 1, 4.5, 0.0, None),
        (7, "left", date(2022, 8, 1), 1, 0, 3.0, 3.0, 4.5),
    ]


def test_top_alerts_break_ties_by_code_point_and_compute_share_over_all_codes(result):
    codes = ["W-9", "W-9", "W-9", "e-1", "S-1", "E-3", "E-2", "E-1", ""]
    alerts = [
        event(timestamp_at(hours=12 * n), number=alert_code)
        for n, alert_code in enumerate(codes)
    ]
    columns = ("place", "alert_code", "severity", "alerts", "alert_days", "share_pct")
    assert result(fleet.top_alerts_per_machine, *columns, message_history=alerts) == [
        (1, "W-9", "Medium", 3, 2, 37.5),
        (2, "E-1", "High", 1, 1, 12.5),
        (3, "E-2", "High", 1, 1, 12.5),
        (4, "E-3", "High", 1, 1, 12.5),
        (5, "S-1", "Low", 1, 1, 12.5),
    ]


def test_gap_over_300_seconds_starts_new_alert_episode(result):
    first, second, third = (
        timestamp_at(hours=15, minutes=58, seconds=s) for s in (0, 300, 601)
    )
    alerts = [
        event(first, number="E-1", typography="E"),
        event(second),
        event(third, number="W-1"),
    ]
    actual = result(fleet.alert_episodes, message_history=alerts)
    assert actual == [(7, first, second, 2, 1, 1), (7, third, third, 1, 1, 0)]


def test_product_at_cleaning_start_counts_in_following_interval(result):
    timestamps = (
        timestamp_at(seconds=-1),
        timestamp_at(),
        timestamp_at(days=2, seconds=-1),
        timestamp_at(days=2),
        timestamp_at(days=400),
    )
    assert result(
        fleet.products_between_cleanings,
        product_history=[
            event(ts, milk_temp=int(ts == timestamp_at())) for ts in timestamps
        ],
        cleaning_history=[
            cycle(timestamp_at()),
            cycle(timestamp_at(), 20),
            cycle(timestamp_at(days=2)),
        ],
    ) == [
        (7, timestamp_at(), timestamp_at(days=2), 2, 1),
        (7, timestamp_at(days=2), None, 2, 0),
    ]


def test_prompt_matches_first_cleaning_at_or_after_it(result):
    prompts = [
        event(ts, number="S-017")
        for ts in (timestamp_at(days=-3), timestamp_at(), timestamp_at(seconds=1))
    ]
    assert result(
        fleet.cleaning_prompt_response,
        message_history=[*prompts, event(timestamp_at(days=-1), number="s-017")],
        cleaning_history=[cycle(timestamp_at()), cycle(timestamp_at(), 20)],
    ) == [
        (7, timestamp_at(days=-3), timestamp_at(), 259_200),
        (7, timestamp_at(), timestamp_at(), 0),
        (7, timestamp_at(seconds=1), None, None),
    ]


def test_demand_target_requires_seven_subsequent_active_days(result):
    # Active days are two days apart, starting 2021-12-25; each has one more drink than the last.
    days = [datetime(2021, 12, 25) + timedelta(days=2 * n) for n in range(12)]
    drinks = [
        event(day.replace(hour=h), prod_type=9)
        for n, day in enumerate(days)
        for h in range(n + 1)
    ]
    columns = (
        "products",
        "lag_1",
        "lag_7",
        "rolling_7d",
        "last_7d_total",
        "trend",
        "week_of_year",
    )
    actual = result(
        training.product_features,
        *columns,
        "target_7d",
        "split",
        product_history=drinks,
    )
    assert [actual[n] for n in (0, 4, 5, 8)] == [
        (1, None, None, None, None, None, 51, 35, "train"),
        (5, 4, None, 2.5, 10, 1.5, 52, 63, "test"),
        (6, 5, None, 3.0, 15, 2.0, 1, None, None),
        (9, 8, 2, 5.0, 35, 3.0, 2, None, None),
    ]


def test_cleaning_features_include_only_gaps_from_360_seconds_to_1440_hours(result):
    start_times = [
        timestamp_at(seconds=s)
        for s in accumulate((0, 359, 360, 5_184_001, 5_184_000, 7_200))
    ]
    columns = ("timestamp_start", "hours_until_next", "rolling_avg_3", "cleaning_count")
    actual = result(
        training.cleaning_features,
        *columns,
        cleaning_history=list(map(cycle, start_times)),
    )
    assert actual == [
        (start_times[1], 0.1, None, 0),
        (start_times[3], 1_440.0, 0.1, 1),
        (start_times[4], 2.0, 720.05, 2),
    ]


def test_adjacent_machine_versions_are_not_flagged_as_overlapping(result):
    versions = [
        make_machine(1, 7, valid_to=timestamp_at(), is_current=False),
        make_machine(2, 7, valid_from=timestamp_at()),
        make_machine(3, 8, valid_to=timestamp_at(seconds=1), is_current=False),
        make_machine(4, 8, valid_from=timestamp_at()),
        make_machine(5, 9, valid_from=timestamp_at(), valid_to=timestamp_at()),
        make_machine(6, 9),
        make_machine(7, 10, is_current=False),
    ]
    actual = result(audits.machine_version_audit, dim_machine=versions)
    assert actual == [(8, 2, 1, 1, 4), (9, 2, 2, 0, 6), (10, 1, 0, 0, None)]


def test_manifest_is_required_only_for_files_from_2023_onward(result):
    legacy, unlisted, valid, duplicated, missing = map(
        alert_file,
        ("2022-12-31", "2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04"),
    )
    manifest_entries = [
        {"category": MESSAGE.name, "bronze_name": name}
        for name in (valid, duplicated, duplicated, missing, missing)
    ]
    assert result(
        ingestion.manifest_audit,
        *("file_name", "finding", "entries", "lines", "first_manifest"),
        message_history=[
            {"source_file": name} for name in (legacy, unlisted, valid, duplicated)
        ],
        ingest_manifests=[
            {
                "feed_id": 1,
                "manifest_name": "m",
                "is_done": True,
                "files": manifest_entries,
            }
        ],
    ) == [
        (unlisted, "unlisted", 0, 1, None),
        (duplicated, "listed_again", 2, 1, "m"),
        (missing, "gone", 2, 0, "m"),
    ]


ALL_OUTCOME_EVENTS = [
    event(timestamp_at(), water_temp="90"),
    event(timestamp_at(), water_temp="90.0"),
    event(timestamp_at(), water_temp="90.000000000001"),
    event("", machine_id=""),
    event("never"),
    event(timestamp_at(), water_temp="90", feed_id=2),
    event(timestamp_at(), source_file="undated.dat"),
]


def test_dropped_duplicates_reference_retained_row(result):
    columns = (
        "feed_id",
        "source_row_number",
        "reason",
        "kept_feed_id",
        "kept_row_number",
    )
    assert result(
        audits.gold_dropped_rows, *columns, product_history=ALL_OUTCOME_EVENTS
    ) == [
        (1, 2, "duplicate_in_file", 1, 1),
        (1, 3, "no_machine", None, None),
        (1, 4, "no_time", None, None),
        (2, 1, "duplicate_across_files", 1, 1),
    ]


def test_row_counts_reconcile_across_layers(result):
    actual = result(
        audits.layer_reconciliation,
        "* EXCEPT (category)",
        product_history=ALL_OUTCOME_EVENTS,
    )
    assert actual == [(1, 6, 1, 1, 4, 2, 1, 1), (2, 1, 0, 0, 1, 0, 1, 0)]


def test_events_delayed_by_at_most_one_day_are_on_time(result):
    times = (
        "05-02 00:00:00",
        "05-01 00:00:00",
        "04-30 23:59:59",
        "05-02 00:00:01",
        "01-05 12:00:00",
    )
    alerts = [
        event(f"2022-{time}", source_file=alert_file("2022-05-02")) for time in times
    ]
    actual = result(audits.event_time_audit, message_history=alerts)
    assert actual == [(MESSAGE.name, 1, 7, 5, 2, 1, 1, 1, -1, 116.5 * 86_400)]
