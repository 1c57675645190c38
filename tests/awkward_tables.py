"""Small input tables packed with the edge cases most likely to break a query.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brewlake.categories import (
    CATEGORIES,
    CLEANING,
    MESSAGE,
    RINSE,
    LogCategory,
    ColumnType,
)
from tests.support import NOW

TABLES = (
    *(category.history_table for category in CATEGORIES),
    "share_files",
    "ingest_manifests",
    "ingest_state",
    "dim_machine",
    "code_catalog",
    "dim_codes",
    "product_forecasts",
    "cleaning_forecasts",
)

SLOT_INTERVAL = timedelta(minutes=5)
MACHINE_IDS = (1, 2, 3, 10_000, 5_000_000_001)
NO_BREAK_SPACE = "\xa0"
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)

EDGE_CASE_NUMBERS = (
    *(None, "", " ", "nan", "NaN", "None", "null", "<NA>"),
    *("inf", "1d", "0x1p3", "3,5", "1e999", "--"),
    *(
        "-0",
        "-0.0",
        ".5",
        "5.",
        "+3",
        "3e0",
        "2.9",
        "-2.9",
        "1e-10",
        "-1e-10",
        "2.000000000001",
    ),
    *("2147483647.9", "2147483648", "-2147483648.9", "1e18", "1e19"),
    *("65535", "65535.0", "255", "4"),
    *(" 2 ", f"\t2{NO_BREAK_SPACE}", f"{WIDE_SPACE}1", '"4"', '" 4 "', '""1'),
    *("\x012", "٣", "9" * 400),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "NULL",
        "2022-03-13",
        "2022-03-13T02:30:00",
        "13.03.2022 02:30:00",
        "x" * 3_000,
    ),
    *(
        "0000-01-01 00:00:00",
        "2022-02-30 10:00:00",
        "31/04/2022 10:00:00",
        "13/13/2022 10:00:00",
    ),
    *(
        "2022-01-01 24:00:00",
        "2022-01-01 10:00:60",
        "2022-01-01  10:00:00",
        "0/5/2022 1:1:1",
    ),
    *(
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "2000-1-1 0:0:5",
    ),
    *(
        "2022-03-13 02:30:00",
        "2022-11-06 01:30:00",
        "29/02/2020 1:2:3",
        "02/29/2020 1:2:3",
    ),
    *(" 2021-01-01 00:00:00\t", '"2021-01-03 23:59:59"'),
    *("05/05/2022 10:00:00", "3/4/2022 10:00:00"),
)
ALERT_CODES = (
    *("S-017", "S-017", "S-017", "W-059", "E-001"),
    *("e-001", "W59", "E--4", "404", "12-7", "-5", "É-9"),
    *(
        "nan7",
        "NONE",
        "Null-3",
        "<na>",
        "X-99999999999",
        "7 DBG-9b",
        "𝒳-1",
        "Ａ-1",
        "TRACE " * 300,
    ),
)


def write(folder: Path, schema_dir: str, rows: dict[str, list[dict]]) -> str:
    """Write ``rows`` as input tables with schemas from ``schema_dir``. Omitted tables are empty."""
    for name in TABLES:
        schema = pq.ParquetDataset(f"{schema_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = {category: _generate_history(rng, category) for category in CATEGORIES}
    share_files = _generate_share_files(rng)
    return {
        **{category.history_table: lines for category, lines in history.items()},
        "share_files": share_files,
        "ingest_manifests": _generate_manifests(rng, history, share_files),
        "ingest_state": _generate_ingest_state(rng, history),
        "dim_machine": _generate_machines(rng),
        "code_catalog": _generate_codes(rng, always_labelled=True),
        "dim_codes": [
            {"code_key": -3 + 2 * n, **row}
            for n, row in enumerate(_generate_codes(rng))
        ],
        "product_forecasts": _generate_deliveries(
            rng, _generate_demand_row, products=(1, 9)
        ),
        "cleaning_forecasts": _generate_deliveries(
            rng, _generate_cleaning_row, products=(None,)
        ),
    }


def _make_file_name(timestamp: datetime, category: LogCategory) -> str:
    return f"{timestamp:%Y-%m-%d_%H_%M_%S}-{category.name}.dat"


def _generate_timestamp(dice: random.Random) -> datetime:
    """Generate a timestamp near one of a few base dates to produce ties and boundary-value gaps."""
    base_date = dice.choice(
        (datetime(2021, 12, 12), datetime(2022, 3, 4), datetime(2023, 2, 10))
    )
    seconds = dice.choice((0, 0, 1, 300, 301, 360, 601, 719, 9_000, 86_100, 86_399))
    return base_date + timedelta(
        days=dice.randrange(dice.choice((3, 28))), seconds=seconds
    )


def _generate_cells(
    dice: random.Random, category: LogCategory
) -> dict[str, str | None]:
    start = _generate_timestamp(dice)
    end = start + timedelta(seconds=dice.choice((-1, 0, 700, 700, 14_400, 14_401)))
    formats = ("%Y-%m-%d %X",) * 4 + ("%d/%m/%Y %X",)
    if category is CLEANING and start.year < 2023:
        formats += ("%m/%d/%Y %X", "%Y-%d-%m %X")

    def generate_cell(name: str, column_type: ColumnType) -> str | None:
        if dice.random() < 0.06:
            return dice.choice(
                EDGE_CASE_TIMESTAMPS
                if column_type is ColumnType.TIME
                else EDGE_CASE_NUMBERS
            )
        if column_type is ColumnType.TIME:
            return (end if name == "timestamp_end" else start).strftime(
                dice.choice(formats)
            )
        typical_values = {
            "machine_id": MACHINE_IDS,
            "prod_type": (1, 1, 1, 9, 9, 9, 4, 18),
            "number": ALERT_CODES,
            "typography": ("E", "W", "S", "e", "", "none"),
        }
        return str(dice.choice(typical_values.get(name, (0, 0, 0, 1, 2, 4, 65_535))))

    return {
        name: generate_cell(name, column_type)
        for name, column_type in category.columns.items()
    }


def _generate_lines(
    dice: random.Random, category: LogCategory, count: int, all_lines: list[dict]
) -> list[dict]:
    """Append and return ``count`` lines: new, duplicated, or duplicated with one cell altered."""
    for _ in range(count):
        line = _generate_cells(dice, category)
        if all_lines and dice.random() < 0.3:
            line = dict(dice.choice(all_lines[-dice.choice((3, 60)) :]))
            name = dice.choice(list(line))
            perturbed = f"{line[name]}.000000000001"
            line[name] = dice.choice(
                (line[name], perturbed, perturbed, dice.choice(EDGE_CASE_NUMBERS))
            )
        all_lines.append(line)
    return all_lines[len(all_lines) - count :]


def _generate_history(dice: random.Random, category: LogCategory) -> list[dict]:
    names = [
        _make_file_name(datetime(2023, 1, 1) + SLOT_INTERVAL * slot, category)
        for slot in range(-6, 7)
    ]
    names += [
        names[0].replace("_", " ", 1),
        names[1].replace(".dat", "__0123abcd.dat"),
        f"copy of {names[2]}",
        f"2023-02-30_00_00_00-{category.name}.dat",
        f"0001-01-01_00_00_00-{category.name}.dat",
        "2022-03-13_02_30_00-anything",
    ]
    all_lines: list[dict] = []
    return [
        {"feed_id": feed_id, "source_file": name, "line_no": line_no, **line}
        for feed_id in (1, 2, 3)
        for name in dice.sample(names, 14)
        for line_no, line in enumerate(
            _generate_lines(dice, category, dice.randint(1, 50), all_lines), start=1
        )
    ]


def _generate_file_content(
    dice: random.Random, category: LogCategory, all_lines: list[dict]
) -> str:
    header = dice.sample(
        list(category.columns), len(category.columns) - dice.choice((0, 0, 1, 2))
    )
    header += dice.choice(
        ([], [], ["extra"], ["machine_id"], ["Machine_ID", "", "a;b", ""])
    )

    def format_cell(cell: str | None) -> str:
        cell = cell or ""
        should_quote = ";" in cell or cell.startswith('"') or dice.random() < 0.1
        return '"' + cell.replace('"', '""') + '"' if should_quote else cell

    padded_header = (
        dice.choice(("", "", " ", NO_BREAK_SPACE)) + name for name in header
    )
    lines = [";".join(map(format_cell, padded_header))]
    for line in _generate_lines(dice, category, dice.randint(0, 6), all_lines):
        cells = [format_cell(line.get(name, 'x;"y"')) for name in header] + ["surplus"]
        lines.append(
            ";".join(cells[: len(header) + dice.choice((0,) * 25 + (-2, -1, 1))])
        )
    newline = dice.choice(("\n", "\r\n", "\n\r\n"))
    content = (
        dice.choice(("", BYTE_ORDER_MARK))
        + dice.choice(("", "", newline))
        + newline.join(lines)
    )
    return dice.choice(
        (content, content + newline) * 12 + ("", BYTE_ORDER_MARK, "\r\n\n", " ")
    )


def _generate_share_files(dice: random.Random) -> list[dict]:
    files = {}
    for category in CATEGORIES:
        all_lines: list[dict] = []
        for feed_id in (1, 2, 3):
            slot = _make_watermark(feed_id, category)
            for gap in dice.choices((-2, 0, 0, 0, 1, 23, 24, 95, 96), k=8):
                slot += SLOT_INTERVAL * (gap + 1)
                name = _make_file_name(slot, category)
                resent_name = name.replace(".dat", "__0123abcd.dat")
                variants = (
                    name.replace("_", " ", 1),
                    resent_name,
                    f"x{name}",
                    f"{name}~",
                )
                for variant in (name, dice.choice(variants))[: dice.choice((1, 1, 2))]:
                    files[feed_id, variant] = _generate_file_content(
                        dice, category, all_lines
                    )
    # Backlogs too large for a single run, with and without a file in the run's last slot.
    for category, step in ((RINSE, 20), (MESSAGE, 24)):
        for slot in range(step, 5_900, step):
            files[
                4,
                _make_file_name(datetime(2023, 2, 20) + SLOT_INTERVAL * slot, category),
            ] = "machine_id\n"
    files[5, "2023-03-01_00_00_00-Grinder_History.dat"] = "machine_id\n1\n"
    return [
        {
            "source_path": f"/shares/café-{feed_id}/{name}",
            "feed_id": feed_id,
            "file_name": name,
            "modified_at": NOW,
            "size_bytes": len(content.encode()),
            "content": content,
        }
        for (feed_id, name), content in files.items()
    ]


def _make_watermark(feed_id: int, category: LogCategory) -> datetime:
    """Return a feed's watermark: days old, not aligned to a five-minute slot, or near ``NOW``."""
    lag = {
        1: timedelta(days=2),
        2: timedelta(days=1, seconds=77),
        3: SLOT_INTERVAL * 25,
    }[feed_id]
    return NOW - lag + SLOT_INTERVAL * 9 * CATEGORIES.index(category)


def _generate_manifests(
    dice: random.Random, history: dict[LogCategory, list[dict]], share_files: list[dict]
) -> list[dict]:
    def generate_entry(feed_id: int) -> dict | None:
        category = dice.choice(CATEGORIES)
        file = dice.choice(
            [
                f
                for f in share_files
                if f["feed_id"] == feed_id and category.name in f["file_name"]
            ]
        )
        ingested_name = dice.choice(history[category])["source_file"]
        name = dice.choice((file["file_name"],) * 4 + (ingested_name,) * 8 + (None,))
        entry = {
            "category": dice.choice(
                (category.name,) * 12 + (category.name.lower(), None)
            ),
            "source_name": name,
            "source_lastwrite_utc": dice.choice((NOW, NOW, NOW - SLOT_INTERVAL, None)),
            "size_bytes": dice.choice((file["size_bytes"],) * 3 + (7, None)),
            "bronze_name": name,
            "copied_utc": dice.choice((_generate_timestamp(dice), None)),
        }
        return None if dice.random() < 0.02 else entry

    return [
        {
            "feed_id": feed_id,
            "manifest_name": f"batch_{batch_no:03d}.json",
            "created_utc": NOW,
            "is_done": dice.random() < 0.3,
            "file_count": 1,
            "files": (
                [generate_entry(feed_id) for _ in range(dice.randrange(7))]
                if batch_no
                else None
            ),
        }
        for feed_id in (1, 2, 3)
        for batch_no in range(25)
    ]


def _generate_ingest_state(
    dice: random.Random, history: dict[LogCategory, list[dict]]
) -> list[dict]:
    def generate_state_row(feed_id: int, category: LogCategory) -> dict:
        name = _make_file_name(_make_watermark(feed_id, category), category)
        malformed_watermarks = (None, [], [None, name], [name.replace("_", " ", 1)])
        loaded_files = [
            line["source_file"] for line in dice.sample(history[category], 12)
        ]
        return {
            "feed_id": feed_id,
            "category": category.name,
            "watermark_files": dice.choice(([name],) * 14 + malformed_watermarks),
            "copied_count": dice.choice((5, None)),
            "loaded_files": dice.choice(
                (loaded_files, loaded_files, [*loaded_files, None], None)
            ),
        }

    return [
        generate_state_row(feed_id, category)
        for feed_id in (1, 2, 3)
        for category in CATEGORIES
    ][1:]


def _generate_machines(dice: random.Random) -> list[dict]:
    timestamps = [datetime(2022, 1, 1) + timedelta(hours=9 * step) for step in range(7)]
    versions = [(1, True), (1, True), (2, True), (3, False), (5_000_000_001, True)]
    versions += [(dice.randint(20, 26), dice.random() < 0.2) for _ in range(40)]
    return [
        {
            "machine_key": 3 * index,
            "machine_id": machine_id,
            "machine_name": dice.choice((f"Bar {index}", None)),
            "location": dice.choice(("Hall", "hall ", "ALL", None)),
            "is_active": True,
            "valid_from": dice.choice(timestamps),
            "valid_to": dice.choice([*timestamps, None, None]),
            "is_current": is_current,
        }
        for index, (machine_id, is_current) in enumerate(versions)
    ]


def _generate_codes(dice: random.Random, always_labelled: bool = False) -> list[dict]:
    numeric_dims = (
        "product",
        "hopper",
        "stop",
        "rinse",
        "flow",
        "tabs",
        "detergent",
        "powder",
        "Stop",
    )
    codes = [
        (name, code)
        for name in numeric_dims
        for code in ("0", "2", "4", "04", " 2", "255")
    ]
    codes = dice.sample(codes, 35) + [("product", "1"), ("product", "9")]
    codes += [("alert", code) for code in dice.sample(sorted(set(ALERT_CODES)), 5)]
    return [
        {
            "dimension": dimension,
            "code": code,
            "label": dice.choice(
                ("Listed",) if always_labelled else ("Edited", "", None)
            ),
            "detail": dice.choice(("Black", "White", None)),
            "flag": dice.choice((True, True, False, None)),
            "coffee_amount": dice.choice((Decimal("9.25"), Decimal("0"), None)),
            "typography": dice.choice(("E", None)),
            "type_number": dice.choice((0, None)),
            "severity": dice.choice(("Critical", None)),
        }
        for dimension, code in codes
    ]


def _generate_deliveries(
    dice: random.Random, row_factory, products: tuple
) -> list[dict]:
    rows = []
    for delivery_no in range(12):
        unmatched_keys = dice.choice(((), (), (), ((3, products[0]),), ((77, 77),)))
        known_keys = [
            (machine_id, product)
            for machine_id in (1, 2, 5_000_000_001)
            for product in products
        ]
        for run in dice.sample(range(7), dice.choice((1, 2))):
            timestamps = {
                "prediction_run_date": datetime(2023, 3, 6, 2, 30, 0, 250)
                + timedelta(days=run),
                "delivered_at": NOW - SLOT_INTERVAL * delivery_no,
            }
            for machine_id, product in [
                *dice.sample(known_keys, len(known_keys) - run % 2),
                *unmatched_keys,
            ]:
                rows.append(
                    {
                        "machine_id": machine_id,
                        "prod_type": product,
                        **timestamps,
                        **row_factory(dice),
                    }
                )
    return rows


def _generate_demand_row(dice: random.Random) -> dict:
    start = date(2023, 2, 8) + timedelta(days=dice.randrange(30))
    return {
        "tier": "HIGH",
        "week_start": start,
        "week_end": start + timedelta(days=dice.choice((6, 6, 0, -1, 20))),
        "predicted_count": dice.choice((0, 10, 25, 200)),
        "combo_mae": dice.choice((1.5, float("nan"), None)),
        "combo_test_weeks": 3,
    }


def _generate_cleaning_row(dice: random.Random) -> dict:
    hours = (-0.0, 0.0, -3.0, 24.0, 24.0, 24.1, 72.0, 168.0, 168.1, 0.0004)
    return {
        "last_cleaning_date": _generate_timestamp(dice),
        "predicted_hours": dice.choice((*hours, float("nan"), float("inf"))),
        "machine_rmse": dice.choice((1.5, float("nan"), None)),
    }
