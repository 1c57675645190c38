"""Reporting views that enrich the fact tables with descriptive dimension attributes.

The views are defined in SQL so that a catalog can persist them across sessions.
Every view also exposes the fact key (its row hash) and the load timestamp.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from brewlake.operators.dimensions import ALERT_ATTRIBUTES
from brewlake.operators.facts import (
    ALERTS,
    CLEANING,
    PRODUCTION,
    RINSE,
    CodeColumn,
    Fact,
)
from brewlake.operators.silver import LINEAGE_COLUMNS

METADATA_COLUMNS = ("fact_key", "gold_loaded_utc")

_LEADING_COLUMNS = (*LINEAGE_COLUMNS, "machine_id", "machine_name")


class ViewSources(NamedTuple):
    """The source SQL queries for a fact table and each of its dimensions."""

    facts: str
    machines: str
    dates: str
    times: str
    codes: str
    broadcast_machines: bool = False

    @property
    def queries(self) -> dict[str, str]:
        """The source queries, keyed by CTE name."""
        return {
            name: query
            for name, query in self._asdict().items()
            if isinstance(query, str)
        }


def production(sources: ViewSources) -> str:
    """Build the view SQL for drinks with their machine, product, hopper and stop reason."""
    amount_columns = ("coffee_amount", "water_amount", "milk_amount")
    code_attrs = {
        "product_key": (
            "label AS product_name",
            "detail AS product_category",
            *amount_columns,
        ),
        "hopper_key": ("try_cast(code AS int) AS hopper_code", "label AS hopper_name"),
        "stop_key": ("label AS stop_reason",),
    }
    return _build_view_select(
        sources,
        PRODUCTION,
        code_attrs,
        *_LEADING_COLUMNS,
        "location",
        "full_date",
        "full_time",
        "source_timestamp",
        "prod_type",
        "product_name",
        "product_category",
        *amount_columns,
        "hopper_code",
        "hopper_name",
        "stopped AS stop_code",
        "stop_reason",
        "decode(outlet_side, 0, 'Left', 1, 'Right', 'Unknown') AS outlet_side_name",
        "decode(is_double, 1, 'Yes', 0, 'No', 'Unknown') AS is_double_name",
        *PRODUCTION.measures,
        *PRODUCTION.derived,
        *METADATA_COLUMNS,
    )


def cleaning(sources: ViewSources) -> str:
    """Build the view SQL for cleanings with their machine and powder/tablet/detergent statuses."""
    roles = {column: column.key.removesuffix("_key") for column in CLEANING.codes}
    code_attrs = {
        column.key: (f"label AS {role}_name",) for column, role in roles.items()
    }
    return _build_view_select(
        sources,
        CLEANING,
        code_attrs,
        *_LEADING_COLUMNS,
        "full_date",
        "full_time",
        "source_timestamp_start",
        "source_timestamp_end",
        *CLEANING.derived,
        *_code_and_name_columns(roles),
        *CLEANING.measures,
        *METADATA_COLUMNS,
    )


def rinse(sources: ViewSources) -> str:
    """Build the view SQL for rinses with their machine, rinse type and four flow statuses."""
    flow_columns = (column for column in RINSE.codes if column.dimension == "flow")
    roles = {column: column.key.removesuffix("_key") for column in flow_columns}
    code_attrs = {
        column.key: (f"label AS {role}_name",) for column, role in roles.items()
    }
    code_attrs["rinse_type_key"] = (
        "label AS rinse_name",
        "detail AS rinse_description",
    )
    return _build_view_select(
        sources,
        RINSE,
        code_attrs,
        *_LEADING_COLUMNS,
        "full_date",
        "full_time",
        "source_timestamp",
        "rinse_type AS rinse_code",
        "rinse_name",
        "rinse_description",
        *_code_and_name_columns(roles),
        *RINSE.measures,
        *RINSE.derived,
        *METADATA_COLUMNS,
    )


def alerts(sources: ViewSources) -> str:
    """Build the view SQL for alerts with their machine, taking descriptions from the dimension."""
    return _build_view_select(
        sources,
        ALERTS,
        {"alert_type_key": ALERT_ATTRIBUTES},
        *_LEADING_COLUMNS,
        "full_date",
        "full_time",
        "source_timestamp",
        "alert_code",
        *(attribute.split()[-1] for attribute in ALERT_ATTRIBUTES),
        *METADATA_COLUMNS,
    )


VIEWS: dict[Fact, Callable[[ViewSources], str]] = {
    PRODUCTION: production,
    CLEANING: cleaning,
    RINSE: rinse,
    ALERTS: alerts,
}


def _build_view_select(
    sources: ViewSources,
    fact: Fact,
    code_attrs: dict[str, tuple[str, ...]],
    *select_exprs: str,
) -> str:
    """Build SQL joining a fact to its dimensions. ``code_attrs`` lists attributes per code key.

    The date and time dimensions are bounded, so they always get a broadcast hint; machines get one
    if ``sources.broadcast_machines`` is set. Adaptive query execution (AQE) plans the other joins
    from runtime sizes, and can split skewed keys because both sides are plain scans.
    """
    dim_cols = {
        attribute.split()[-1] for attrs in code_attrs.values() for attribute in attrs
    }
    fact_cols = [name for name in fact.all_columns if name not in dim_cols]
    fact_cols += [
        "machine_key",
        *code_attrs,
        "lower(hex(source_row_hash)) AS fact_key",
        "gold_loaded_utc",
    ]
    code_joins = (
        f"LEFT JOIN (SELECT code_key AS {column.key}, {', '.join(code_attrs[column.key])}"
        f" FROM codes WHERE dimension = '{column.dimension}') USING ({column.key})"
        for column in fact.codes
    )
    broadcast_aliases = (
        "days, minutes, fleet" if sources.broadcast_machines else "days, minutes"
    )
    return "\n".join(
        [
            f"WITH {', '.join(f'{name} AS ({query})' for name, query in sources.queries.items())}",
            f"SELECT /*+ BROADCAST({broadcast_aliases}) */ {', '.join(select_exprs)}",
            f"FROM (SELECT {', '.join(fact_cols)} FROM facts)",
            "LEFT JOIN (SELECT machine_key, machine_name, location FROM machines) AS fleet",
            "USING (machine_key)",
            "LEFT JOIN (SELECT date_key, full_date FROM dates) AS days USING (date_key)",
            "LEFT JOIN (SELECT time_key, full_time FROM times) AS minutes USING (time_key)",
            *code_joins,
        ]
    )


def _code_and_name_columns(roles: dict[CodeColumn, str]) -> list[str]:
    return [
        expr
        for column, role in roles.items()
        for expr in (f"{column.name} AS {role}_code", f"{role}_name")
    ]
