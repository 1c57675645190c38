"""Schemas and column types for the four log categories that a site delivers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class ColumnType(Enum):
    """How a raw column is parsed. The value is its SQL type in silver."""

    ID = "bigint"
    INTEGER = "int"
    NUMBER = "double"
    TIME = "timestamp_ntz"
    TEXT = "string"
    COMPOSITE = "dropped"


@dataclass(frozen=True, eq=False)
class LogCategory:
    """The schema and parsing options for one type of log file.

    ``columns`` is the schema in file order, and ``required`` lists the mandatory header columns.
    If ``stray_quotes`` is set, values may still be quoted after the line has been split.
    """

    name: str
    history_table: str
    columns: Mapping[str, ColumnType]
    required: tuple[str, ...]
    stray_quotes: bool = False

    def columns_of(self, *dtypes: ColumnType) -> list[str]:
        """Return the names of the columns with the given types, in file order."""
        return [name for name, dtype in self.columns.items() if dtype in dtypes]

    def __repr__(self) -> str:
        return self.name


PRODUCT = LogCategory(
    name="Product_History",
    history_table="product_history",
    columns={
        "machine_id": ColumnType.ID,
        "timestamp": ColumnType.TIME,
        "press_before": ColumnType.NUMBER,
        "press_after": ColumnType.NUMBER,
        "press_final": ColumnType.NUMBER,
        "grind_time": ColumnType.NUMBER,
        "ext_time": ColumnType.NUMBER,
        "water_qnty": ColumnType.NUMBER,
        "water_temp": ColumnType.NUMBER,
        "prod_type": ColumnType.INTEGER,
        "double_prod": ColumnType.INTEGER,
        "bean_hopper": ColumnType.INTEGER,
        "outlet_side": ColumnType.INTEGER,
        "stopped": ColumnType.INTEGER,
        "milk_temp": ColumnType.NUMBER,
        "steam_pressure": ColumnType.NUMBER,
        "grind_adjust_left": ColumnType.NUMBER,
        "grind_adjust_right": ColumnType.NUMBER,
        "milk_time": ColumnType.NUMBER,
        "boiler_temp": ColumnType.NUMBER,
    },
    required=("machine_id", "timestamp", "prod_type"),
)

# Milk system measurements for each side and each of the two cleaning phases.
MILK_MEASURES = tuple(
    f"milk_{measure}_{side}_{phase}"
    for measure in ("seq_cycle", "temp", "rpm")
    for side in ("left", "right")
    for phase in (1, 2)
)

CLEANING = LogCategory(
    name="Cleaning_History",
    history_table="cleaning_history",
    columns={
        "machine_id": ColumnType.ID,
        "timestamp_start": ColumnType.TIME,
        "timestamp_end": ColumnType.TIME,
        "powder_clean_status": ColumnType.INTEGER,
        "tabs_status_left": ColumnType.INTEGER,
        "tabs_status_right": ColumnType.INTEGER,
        "detergent_status_left": ColumnType.INTEGER,
        "detergent_status_right": ColumnType.INTEGER,
        "milk_pump_error_left": ColumnType.NUMBER,
        "milk_pump_error_right": ColumnType.NUMBER,
        "milk_clean_temp_left": ColumnType.COMPOSITE,
        "milk_clean_temp_right": ColumnType.COMPOSITE,
        "milk_clean_rpm_left": ColumnType.COMPOSITE,
        "milk_clean_rpm_right": ColumnType.COMPOSITE,
        "milk_seq_cycle_left": ColumnType.COMPOSITE,
        "milk_seq_cycle_right": ColumnType.COMPOSITE,
        **dict.fromkeys(MILK_MEASURES, ColumnType.NUMBER),
    },
    required=("machine_id", "timestamp_end"),
    stray_quotes=True,
)

RINSE = LogCategory(
    name="Rinse_History",
    history_table="rinse_history",
    columns={
        "machine_id": ColumnType.ID,
        "timestamp": ColumnType.TIME,
        "rinse_type": ColumnType.INTEGER,
        "flow_rate_left": ColumnType.NUMBER,
        "flow_rate_right": ColumnType.NUMBER,
        "status_left": ColumnType.INTEGER,
        "status_right": ColumnType.INTEGER,
        "pump_pressure": ColumnType.NUMBER,
        "nozzle_flow_rate_left": ColumnType.NUMBER,
        "nozzle_flow_rate_right": ColumnType.NUMBER,
        "nozzle_status_left": ColumnType.INTEGER,
        "nozzle_status_right": ColumnType.INTEGER,
    },
    required=("machine_id", "timestamp", "rinse_type"),
)

MESSAGE = LogCategory(
    name="Info_Message_History",
    history_table="message_history",
    columns={
        "machine_id": ColumnType.ID,
        "timestamp": ColumnType.TIME,
        "number": ColumnType.TEXT,
        "typography": ColumnType.TEXT,
        "type_number": ColumnType.INTEGER,
    },
    required=("machine_id", "timestamp", "number"),
)

CATEGORIES = (PRODUCT, CLEANING, RINSE, MESSAGE)
CATEGORY_NAMES = tuple(category.name for category in CATEGORIES)

# Sentinels that a machine sends for an unmeasured rinse value and for a drink without beans.
NOT_MEASURED_SENTINEL = 65535
NO_HOPPER = 255
