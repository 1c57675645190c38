"""Transform silver rows into facts: apply the warehouse schema and deduplicate across files.

The input is either silver rows or the cheaper ``silver.readings``. With readings, lineage refers
to the source line number instead of the silver row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from brewlake import categories
from brewlake.categories import (
    MILK_MEASURES,
    NO_HOPPER,
    NOT_MEASURED_SENTINEL,
    LogCategory,
)
from brewlake.functions import cells, clock
from brewlake.functions.values import row_hash, round_measure
from brewlake.operators import cycles
from brewlake.operators.frames import create_small_df, union_all
from brewlake.operators.skew import with_may_match
from brewlake.sources.sizes import has_small_input, input_bytes

# Deduplication order: the first row for each event supplies its values and lineage.
LOAD_ORDER = ("source_file", "feed_id", "source_row_number")

# Target rows to sort and write per load task, and the minimum that justifies using another core.
ROWS_PER_LOT = 500_000
_MIN_ROWS_PER_BUCKET = 5_000

# Target size of a report's sort task, in bytes of compressed input.
INPUT_BYTES_PER_LOT = 4 * 1024**2

# Right-side status code reported by machines that only have a left side.
_NOT_FITTED = 4


@dataclass(frozen=True)
class CodeColumn:
    """Maps a fact column of dimension codes to its surrogate key column."""

    name: str
    dimension: str
    key: str

    def code(self) -> Column:
        """Return the value as a dimension code, or null if it needs no dimension row."""
        value = col(self.name)
        if self.dimension == "hopper":
            value = nullif(value, lit(NO_HOPPER))
        return value.cast("string")


@dataclass(frozen=True, eq=False)
class Fact:
    """Definition of a fact table.

    ``shape`` adds the fact-specific ``columns`` to silver rows. ``derived`` lists the columns
    computed from the others, which are excluded from the deduplication key. The first non-null
    column in ``times`` is the event time.
    """

    name: str
    category: LogCategory
    shape: Callable[[DataFrame], DataFrame]
    columns: Mapping[str, str]
    derived: tuple[str, ...]
    codes: tuple[CodeColumn, ...]
    times: tuple[str, ...] = ("source_timestamp",)

    @property
    def measures(self) -> list[str]:
        """Columns that are rounded before comparison to ignore floating-point noise."""
        return [name for name, dtype in self.columns.items() if dtype == "double"]

    @property
    def exact(self) -> list[str]:
        """Columns that are compared for exact equality."""
        excluded = {*self.measures, *self.derived}
        return [*(name for name in self.columns if name not in excluded), "machine_id"]

    @property
    def event_columns(self) -> list[str]:
        """The date and time keys, plus the columns that uniquely identify an event."""
        return ["date_key", "time_key", *self.exact, *self.measures]

    @property
    def all_columns(self) -> dict[str, str]:
        """The full schema: common columns followed by the fact-specific ones."""
        return {
            "feed_id": "bigint",
            "source_file": "string",
            "source_row_number": "int",
            "machine_id": "bigint",
            "date_key": "int",
            "time_key": "int",
            **self.columns,
        }

    def __repr__(self) -> str:
        return self.name


def _transform_drinks(silver: DataFrame) -> DataFrame:
    return silver.withColumnsRenamed(
        {
            "event_time": "source_timestamp",
            "double_prod": "is_double",
            "grind_time": "grind_time_sec",
            "ext_time": "extraction_time_sec",
            "milk_time": "milk_time_sec",
            "water_qnty": "water_qnty_ticks",
            "water_temp": "water_temp_c",
            "milk_temp": "milk_temp_c",
            "boiler_temp": "boiler_temp_c",
            "steam_pressure": "steam_pressure_bar",
        }
    )


def _transform_cleanings(silver: DataFrame) -> DataFrame:
    one_sided = lit(_NOT_FITTED).isin(
        col("tabs_status_right"), col("detergent_status_right")
    )
    has_milk = greatest(*MILK_MEASURES) > 0
    return cycles.with_repair(silver).withColumns(
        {
            "source_timestamp_start": col("repaired_start"),
            "source_timestamp_end": col("repaired_end"),
            "machine_type": when(one_sided, "Simple").otherwise("Double"),
            "milk_machine_type": when(has_milk, "MilkMachine").otherwise(
                "WithoutMilkMachine"
            ),
        }
    )


def _transform_rinses(silver: DataFrame) -> DataFrame:
    pressure = col("pump_pressure")
    has_flow = coalesce("flow_rate_left", "flow_rate_right").isNotNull()
    return silver.withColumns(
        {
            "source_timestamp": col("event_time"),
            "pump_pressure_bar": when(pressure == NOT_MEASURED_SENTINEL, 0.0).otherwise(
                pressure
            ),
            "side_active": when(has_flow, col("side_active")),
        }
    )


def _transform_alerts(silver: DataFrame) -> DataFrame:
    typography = cells.clean_warehouse_text("typography")
    prefix = cells.clean_warehouse_text("message_prefix")
    return silver.withColumns(
        {
            "source_timestamp": col("event_time"),
            "alert_code": cells.clean_warehouse_text("number"),
            "typography": coalesce(typography, prefix),
            "type_number": coalesce(nullif("type_number", lit(0)), "message_code"),
        }
    )


PRODUCTION = Fact(
    name="production",
    category=categories.PRODUCT,
    shape=_transform_drinks,
    columns={
        "source_timestamp": "timestamp_ntz",
        "prod_type": "int",
        "bean_hopper": "int",
        "stopped": "int",
        "outlet_side": "int",
        "is_double": "int",
        "press_before": "double",
        "press_after": "double",
        "press_final": "double",
        "grind_time_sec": "double",
        "extraction_time_sec": "double",
        "milk_time_sec": "double",
        "water_qnty_ticks": "double",
        "water_temp_c": "double",
        "milk_temp_c": "double",
        "boiler_temp_c": "double",
        "steam_pressure_bar": "double",
        "grind_adjust_right": "double",
        "grind_adjust_left": "double",
        "is_coffee_extraction": "int",
        "is_milk_event": "int",
    },
    derived=("is_coffee_extraction", "is_milk_event"),
    codes=(
        CodeColumn("prod_type", "product", "product_key"),
        CodeColumn("bean_hopper", "hopper", "hopper_key"),
        CodeColumn("stopped", "stop", "stop_key"),
    ),
)

CLEANING = Fact(
    name="cleaning",
    category=categories.CLEANING,
    shape=_transform_cleanings,
    columns={
        "source_timestamp_start": "timestamp_ntz",
        "source_timestamp_end": "timestamp_ntz",
        "duration_sec": "int",
        "machine_type": "string",
        "milk_machine_type": "string",
        "powder_clean_status": "int",
        "tabs_status_left": "int",
        "tabs_status_right": "int",
        "detergent_status_left": "int",
        "detergent_status_right": "int",
        "milk_pump_error_left": "double",
        "milk_pump_error_right": "double",
        **dict.fromkeys(MILK_MEASURES, "double"),
    },
    derived=("duration_sec", "machine_type", "milk_machine_type"),
    codes=(
        CodeColumn("powder_clean_status", "powder", "powder_status_key"),
        CodeColumn("tabs_status_left", "tabs", "tabs_status_left_key"),
        CodeColumn("tabs_status_right", "tabs", "tabs_status_right_key"),
        CodeColumn("detergent_status_left", "detergent", "detergent_status_left_key"),
        CodeColumn("detergent_status_right", "detergent", "detergent_status_right_key"),
    ),
    times=("source_timestamp_end", "source_timestamp_start"),
)

RINSE = Fact(
    name="rinse",
    category=categories.RINSE,
    shape=_transform_rinses,
    columns={
        "source_timestamp": "timestamp_ntz",
        "rinse_type": "int",
        "status_left": "int",
        "status_right": "int",
        "nozzle_status_left": "int",
        "nozzle_status_right": "int",
        "flow_rate_left": "double",
        "flow_rate_right": "double",
        "pump_pressure_bar": "double",
        "nozzle_flow_rate_left": "double",
        "nozzle_flow_rate_right": "double",
        "side_active": "string",
    },
    derived=("side_active",),
    codes=(
        CodeColumn("rinse_type", "rinse", "rinse_type_key"),
        CodeColumn("status_left", "flow", "flow_status_left_key"),
        CodeColumn("status_right", "flow", "flow_status_right_key"),
        CodeColumn("nozzle_status_left", "flow", "nozzle_status_left_key"),
        CodeColumn("nozzle_status_right", "flow", "nozzle_status_right_key"),
    ),
)

ALERTS = Fact(
    name="alerts",
    category=categories.MESSAGE,
    shape=_transform_alerts,
    columns={
        "source_timestamp": "timestamp_ntz",
        "alert_code": "string",
        "typography": "string",
        "type_number": "int",
    },
    derived=(),
    codes=(CodeColumn("alert_code", "alert", "alert_type_key"),),
)

FACTS = (PRODUCTION, CLEANING, RINSE, ALERTS)


def build_fact_candidates(silver: DataFrame, fact: Fact) -> DataFrame:
    """Map every row to the fact schema. ``rejection`` is ``no_machine``, ``no_time`` or null."""
    transformed_df = fact.shape(
        silver.withColumnRenamed("line_no", "source_row_number")
    )
    event_time = coalesce(*fact.times)
    rejection = when(col("machine_id").isNull(), "no_machine").when(
        event_time.isNull(), "no_time"
    )
    candidates_df = transformed_df.withColumns(
        {
            "date_key": clock.date_key(event_time),
            "time_key": clock.time_key(event_time),
            "rejection": rejection,
        }
    )
    return candidates_df.selectExpr(*fact.all_columns, "rejection")


def accepted(rows: DataFrame) -> DataFrame:
    """Return the candidates that have both a machine ID and an event time."""
    return rows.filter("rejection IS NULL").drop("rejection")


def with_row_hash(rows: DataFrame, fact: Fact) -> DataFrame:
    """Add ``source_row_hash``, a hash of the event's deduplication key."""
    return rows.withColumn("source_row_hash", row_hash(_dedup_key_columns(fact)))


def build_hashed_candidates(silver: DataFrame, fact: Fact) -> DataFrame:
    """Return the output of ``build_fact_candidates`` with ``source_row_hash`` added."""
    return with_row_hash(build_fact_candidates(silver, fact), fact)


def find_possible_duplicates(
    stored_df: DataFrame, incoming_df: DataFrame, fact: Fact
) -> DataFrame:
    """Return a superset of the stored facts matching an incoming event, without shuffling them."""
    return (
        with_may_match(stored_df, incoming_df, _dedup_key_columns(fact))
        .filter("may_match")
        .drop("may_match")
    )


def with_dedup_flags(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    fact: Fact,
    rows_per_date: Mapping[int, int],
) -> DataFrame:
    """Flag accepted rows: ``is_known`` if the event is already in ``stored_df``, and ``is_new``
    on the first row of each event that is not.

    A single shuffle co-locates duplicates and partitions the rows for writing: buckets are evenly
    sized and cover consecutive dates, with a high-volume date spanning several. ``rows_per_date``
    sizes the buckets and must include every incoming date. Events are compared by value, because
    a hash does not compress and would double the shuffle size.
    """
    spark = incoming_df.sparkSession
    total_rows = sum(rows_per_date.values())
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_rows // _MIN_ROWS_PER_BUCKET
    )
    num_buckets = max(math.ceil(total_rows / ROWS_PER_LOT), parallelism, 1)
    date_counts = dict(sorted(rows_per_date.items()))
    date_offsets_df = create_small_df(
        spark,
        list(
            zip(
                date_counts,
                date_counts.values(),
                accumulate(date_counts.values(), initial=0),
            )
        ),
        {"date_key": "int", "date_rows": "bigint", "rows_before": "bigint"},
    )
    position = col("rows_before") + pmod(
        xxhash64(*_dedup_key_columns(fact)), col("date_rows")
    )
    combined_df = union_all(
        [
            incoming_df.withColumn("is_stored", lit(False)),
            stored_df.selectExpr(*fact.event_columns, "true AS is_stored"),
        ]
    )
    partitioned_df = (
        combined_df.join(broadcast(date_offsets_df), "date_key")
        .select(
            *combined_df.columns,
            (position * num_buckets / max(total_rows, 1)).cast("int").alias("lot"),
        )
        .repartitionById(num_buckets, "lot")
    )
    event_window = Window.partitionBy(
        "date_key", "time_key", *_dedup_key_columns(fact), "lot"
    )
    dedup_window = event_window.orderBy(
        desc("is_stored"), *LOAD_ORDER, *fact.measures, *fact.derived
    )
    dedup_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.select(
        *incoming_df.columns,
        F.max("is_stored").over(dedup_window).alias("is_known"),
        (row_number().over(dedup_window) == 1).alias("is_new"),
    ).filter("NOT is_stored")


def distinct_facts(silver: DataFrame, fact: Fact) -> DataFrame:
    """Return the facts a full load would store, for reports that do not need them persisted.

    No row hash is computed. Measures are aggregated separately so that Spark can prune that
    aggregate, or both, when a report does not use their columns.
    """
    group_keys = [*fact.exact, "date_key", "time_key"]
    rounded_measures = [
        round_measure(name).alias(f"rounded_{name}") for name in fact.measures
    ]
    valid_df = accepted(build_fact_candidates(silver, fact))
    if not has_small_input(silver) and silver.inputFiles():
        # These aggregates are sort-based. Shuffle first so a task does not sort a whole file split.
        parallelism = silver.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            math.ceil(input_bytes(silver) / INPUT_BYTES_PER_LOT), parallelism
        )
        bucket = pmod(F.hash(*_dedup_key_columns(fact)), lit(num_buckets))
        valid_df = valid_df.withColumn("lot", bucket).repartitionById(
            num_buckets, "lot"
        )
        group_keys = [*group_keys, "lot"]
    deduped_df = valid_df.groupBy(*group_keys, *rounded_measures).agg(
        F.min(struct(*LOAD_ORDER, *fact.derived)).alias("first"),
        F.min(struct(*LOAD_ORDER, *fact.measures)).alias("measured"),
    )
    prefixes = dict.fromkeys(group_keys, "") | dict.fromkeys(fact.measures, "measured.")
    return deduped_df.selectExpr(
        *(prefixes.get(name, "first.") + name for name in fact.all_columns)
    )


def _dedup_key_columns(fact: Fact) -> list[Column]:
    return [
        *map(col, fact.exact),
        *(round_measure(name).alias(name) for name in fact.measures),
    ]
