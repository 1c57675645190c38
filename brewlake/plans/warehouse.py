"""The star schema: table definitions, incremental dimension loads and reporting views."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from brewlake.operators import constraints, dimensions, views
from brewlake.operators.facts import FACTS, Fact
from brewlake.operators.frames import union_all
from brewlake.session import map_concurrently, run_concurrently
from brewlake.sources.folders import Folder
from brewlake.sources.lake import Batch, Lake, WriteMode, Table
from brewlake.sources.sizes import is_estimated_broadcastable

# Every commit to a star schema table refreshes the reporting views.
_star_table = partial(Table, on_commit=lambda lake: refresh_views(lake))

MACHINES = _star_table(
    "gold/dim_machine",
    {
        "machine_key": "bigint",
        "machine_id": "bigint",
        "machine_name": "string",
        "location": "string",
        "model": "string",
        "install_date": "date",
        "is_active": "boolean",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)

DATES = _star_table(
    "gold/dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "week_iso": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)

TIMES = _star_table(
    "gold/dim_time",
    {
        "time_key": "int",
        "full_time": "string",
        "hour": "int",
        "minute": "int",
        "am_pm": "string",
        "five_min_group": "string",
        "thirty_min_group": "string",
        "sixty_min_group": "string",
    },
    WriteMode.REPLACE_TABLE,
)

CODES = _star_table(
    "gold/dim_codes",
    {
        "dimension": "string",
        "code": "string",
        "code_key": "bigint",
        **dimensions.CODE_ATTRIBUTES,
    },
    WriteMode.REPLACE_TABLE,
)

# Facts store the machine id and codes alongside their surrogate keys, so most reports need no join.
FACT_TABLES = {
    fact: _star_table(
        f"gold/fact_{fact.name}",
        {
            **fact.all_columns,
            "source_row_hash": "binary",
            "machine_key": "bigint",
            **{column.key: "bigint" for column in fact.codes},
            "gold_loaded_utc": "timestamp_ntz",
            "month_key": "int",
        },
        partition_by=("month_key",),
        sort_by=("date_key", "machine_id", "time_key"),
        compression="zstd",
    )
    for fact in FACTS
}

_DIMENSIONS = (MACHINES, DATES, TIMES, CODES)
_DIMENSION_LOCKS: dict[str, Lock] = {}
_CATALOG_LOCK = Lock()


class DimensionLookups(NamedTuple):
    """The dimensions used to look up surrogate keys for fact rows."""

    machines: DataFrame
    codes: DataFrame


def set_up(
    lake: Lake,
    catalog: DataFrame | None = None,
    machines: DataFrame | None = None,
    codes: DataFrame | None = None,
) -> DataFrame | None:
    """Create any missing tables and merge the business ``catalog`` into the code dimensions.

    ``machines`` and ``codes`` seed those dimensions from an existing warehouse if the lake does not
    have them yet. If a catalog is given, returns the merged codes with the ``outcome`` of each.
    """
    with lake.batch("setup") as batch:
        tables = (*_DIMENSIONS, *FACT_TABLES.values())
        missing_tables = {table for table in tables if not lake.exists(table)}
        table_dfs = {}
        if TIMES in missing_tables:
            table_dfs[TIMES] = dimensions.build_time_dimension(lake.spark)
        if MACHINES in missing_tables and machines is not None:
            table_dfs[MACHINES] = machines
        if CODES in missing_tables and codes is not None:
            table_dfs[CODES] = dimensions.deduplicate_codes(codes)
        if catalog is not None:
            existing_codes = (
                table_dfs[CODES] if CODES in table_dfs else lake.read(CODES)
            )
            table_dfs[CODES] = dimensions.merge_codes(existing_codes, catalog)

        for table in missing_tables.difference(table_dfs):
            batch.create(table)
        map_concurrently(
            lake.spark, table_dfs, lambda table: batch.write(table, table_dfs[table])
        )
    return None if catalog is None else table_dfs[CODES]


def bootstrap(
    lake: Lake,
    catalog: DataFrame,
    machines: DataFrame | None = None,
    codes: DataFrame | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run ``set_up`` and define the reporting views. Reruns leave keys and attributes unchanged."""
    merged_codes = set_up(lake, catalog, machines, codes)
    define_views(lake, database=database)
    return merged_codes


def view_name(fact: Fact) -> str:
    """Return the SQL name of a fact's reporting view."""
    return f"vw_fact_{fact.name}_enriched"


def view(lake: Lake, fact: Fact) -> DataFrame:
    """Return the current snapshot of a fact's reporting view."""
    return lake.spark.sql(_view_sql(lake, fact))


def define_views(
    lake: Lake, facts: Iterable[Fact] = FACTS, database: str | None = None
) -> None:
    """Register the reporting views in a catalog database, by default the current one.

    The views are then refreshed on every commit to the lake. They are visible to all sessions of
    the application, and to all applications with a shared metastore. Views of the same name over
    another lake are replaced.
    """
    database = database or lake.spark.catalog.currentDatabase()
    with _CATALOG_LOCK:
        for fact in facts:
            Folder(lake.spark, f"{lake.root}/_views/{fact.name}").mark(database)
        view_names = {fact: f"`{database}`.{view_name(fact)}" for fact in facts}
        map_concurrently(
            lake.spark,
            view_names,
            lambda fact: _execute_view_ddl(
                lake, fact, "CREATE OR REPLACE", view_names[fact]
            ),
        )


def refresh_views(lake: Lake) -> None:
    """Refresh the views defined over this lake to reflect its latest commit."""

    def refresh_if_stale(fact: Fact, name: str) -> None:
        if not lake.spark.catalog.tableExists(name):
            return
        (ddl,) = lake.spark.sql(f"SHOW CREATE TABLE {name}").collect()[0]
        if _lake_id(lake) in ddl and _version_stamp(lake, fact) not in ddl:
            _execute_view_ddl(lake, fact, "ALTER", name)

    registered_views = [
        (fact, f"`{database}`.{view_name(fact)}")
        for fact in FACTS
        for database in Folder(lake.spark, f"{lake.root}/_views/{fact.name}").names()
    ]
    if registered_views:
        with _CATALOG_LOCK:
            map_concurrently(
                lake.spark, registered_views, lambda entry: refresh_if_stale(*entry)
            )


def check_constraints(lake: Lake) -> DataFrame:
    """Return the ``checked`` and ``violations`` row counts for each key of each fact table."""
    fact_dfs = {fact: lake.read(table) for fact, table in FACT_TABLES.items()}
    return constraints.violations(
        fact_dfs, constraints.Dimensions(*map(lake.read, _DIMENSIONS))
    )


def add_machines(
    batch: Batch, fact_dfs: Mapping[Fact, DataFrame], now: datetime
) -> None:
    """Insert a current version for each machine in ``fact_dfs`` that lacks one.

    Existing versions are never updated or expired.
    """
    machine_ids = union_all(df.select("machine_id") for df in fact_dfs.values())
    new_machines = dimensions.build_missing_machines(
        batch.lake.read(MACHINES), machine_ids, now
    )
    _write_if_changed(batch, MACHINES, new_machines)


def add_dates(batch: Batch, fact_dfs: Mapping[Fact, DataFrame]) -> None:
    """Insert the dates in ``fact_dfs`` that are missing from the date dimension."""
    date_keys = union_all(df.select("date_key") for df in fact_dfs.values())
    _write_if_changed(
        batch, DATES, dimensions.build_missing_dates(batch.lake.read(DATES), date_keys)
    )


def add_codes(batch: Batch, used_codes: DataFrame) -> None:
    """Insert any new ``used_codes`` and fill missing attributes of all codes with defaults."""
    merged_codes = dimensions.merge_codes(batch.lake.read(CODES), used_codes)
    _write_if_changed(batch, CODES, merged_codes, is_change="outcome != 'kept'")


def add_dimensions(
    batch: Batch, fact_dfs: Mapping[Fact, DataFrame], now: datetime
) -> DimensionLookups:
    """Ensure that every machine, date, time and code in ``fact_dfs`` has a dimension row."""
    if not batch.lake.exists(TIMES):
        batch.write(TIMES, dimensions.build_time_dimension(batch.lake.spark))
    run_concurrently(
        batch.lake.spark,
        lambda: add_machines(batch, fact_dfs, now),
        lambda: add_dates(batch, fact_dfs),
        lambda: add_codes(batch, dimensions.extract_used_codes(fact_dfs)),
    )
    machines = batch.lake.read(MACHINES).unionByName(batch.written(MACHINES))
    codes = batch.written(CODES) if CODES in batch.tables else batch.lake.read(CODES)
    return DimensionLookups(machines, codes)


def commit_dimensions(
    lake: Lake, fact_dfs: Mapping[Fact, DataFrame], now: datetime
) -> DimensionLookups:
    """Run ``add_dimensions`` in its own short batch, for use by concurrent jobs.

    A lock serializes calls within one application to avoid write conflicts on the shared tables.
    """
    with _DIMENSION_LOCKS.setdefault(lake.root, Lock()), lake.batch(
        "dimensions"
    ) as batch:
        return add_dimensions(batch, fact_dfs, now)


def _write_if_changed(
    batch: Batch, table: Table, df: DataFrame, is_change: str = "true"
) -> None:
    """Write ``df`` only if at least one row matches ``is_change``.

    Most runs add no machine, date or code, so skipping the write saves readers an extra batch.
    """
    df = batch.stage(df)
    if not df.filter(is_change).isEmpty():
        batch.write(table, df)


def _view_sql(lake: Lake, fact: Fact) -> str:
    """Build the view SQL over the active batches, with a version stamp that identifies them."""
    # Read facts first. Dimensions only grow, so keys resolve even if a load commits concurrently.
    fact_sql = f"/* {_version_stamp(lake, fact)} */ {lake.as_sql(FACT_TABLES[fact])}"
    # AQE would only detect that the machine dimension is broadcastable after shuffling all facts.
    machines = lake.read(MACHINES)
    needs_broadcast_hint = not is_estimated_broadcastable(
        machines
    ) and dimensions.can_broadcast(machines)
    return views.VIEWS[fact](
        views.ViewSources(
            fact_sql, *map(lake.as_sql, _DIMENSIONS), needs_broadcast_hint
        )
    )


def _execute_view_ddl(lake: Lake, fact: Fact, command: str, name: str) -> None:
    lake.spark.sql(f"{command} VIEW {name} AS {_view_sql(lake, fact)}")


def _version_stamp(lake: Lake, fact: Fact) -> str:
    versions = [lake.version(table) for table in (FACT_TABLES[fact], *_DIMENSIONS)]
    return f"{_lake_id(lake)} at {_digest(versions)}"


def _lake_id(lake: Lake) -> str:
    return f"lake {_digest(Folder(lake.spark, lake.root).qualified)}"


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
