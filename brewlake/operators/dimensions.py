"""Build and look up the machine, date, time-of-day and catalog code dimensions.

Existing values and keys are never overwritten. A merge only fills nulls and inserts rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    dayofmonth,
    desc,
    expr,
    lit,
    month,
    pmod,
    quarter,
    regexp_extract,
    split_part,
    stack,
    struct,
    substring_index,
    weekday,
    weekofyear,
    when,
    xxhash64,
    year,
)

from brewlake.functions import clock
from brewlake.functions.values import translate
from brewlake.operators.facts import ALERTS, LOAD_ORDER, Fact
from brewlake.operators.frames import (
    deduplicate_by_key,
    union_all,
    exclude_existing_keys,
)
from brewlake.operators.skew import lookup_join, running_total
from brewlake.sources.sizes import broadcast_threshold, has_small_input

# Row limit for broadcasting a dimension, which avoids shuffling all facts. With machine names and
# locations, this is about 100 MB.
MAX_BROADCAST_DIMENSION_ROWS = 1_000_000

CODE_NATURAL_KEY = ("dimension", "code")

CODE_ATTRIBUTES = {
    "label": "string",
    "detail": "string",
    "flag": "boolean",
    "has_milk": "boolean",
    "has_coffee": "boolean",
    "is_hot_water": "boolean",
    "is_steam": "boolean",
    "coffee_amount": "decimal(10,2)",
    "water_amount": "decimal(10,2)",
    "milk_amount": "decimal(10,2)",
    "typography": "string",
    "type_number": "int",
    "severity": "string",
    "is_visible": "boolean",
    "is_recurring": "boolean",
    "is_logged": "boolean",
}

# Alert dimension attributes, aliased to the names used in reports.
ALERT_ATTRIBUTES = (
    "label AS info_message",
    "typography",
    "type_number",
    "severity",
    "detail AS module",
    "is_visible",
    "is_recurring",
    "is_logged",
)

UNKNOWN_LOCATION = "Not specified"

# Default severities for errors, warnings and status messages that are not in any catalog.
_SEVERITIES = {"E": "High", "W": "Medium", "S": "Low"}

# Dimensions whose flag defaults to false for codes without a catalog entry.
_FLAGGED_DIMENSIONS = ("stop", "flow", "tabs", "detergent")

_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

# Surrogate keys come from this many interleaved sequences, so no single task numbers every row.
_KEY_SEQUENCES = 1_024


def current_machines(machines: DataFrame) -> DataFrame:
    """Return the current version of each machine, breaking ties by highest surrogate key."""
    return deduplicate_by_key(
        machines.filter("is_current"), ["machine_id"], desc("machine_key")
    )


def machine_keys(machines: DataFrame) -> DataFrame:
    """Map each ``machine_id`` to the ``machine_key`` that ``current_machines`` selects."""
    current = machines.filter("is_current").groupBy("machine_id")
    return current.agg(F.max("machine_key").alias("machine_key"))


def build_missing_machines(
    machines: DataFrame, incoming: DataFrame, now: datetime
) -> DataFrame:
    """Build a placeholder row for each ``machine_id`` in ``incoming`` with no current version."""
    machine_ids = incoming.select("machine_id").distinct()
    return exclude_existing_keys(
        machine_ids, machine_keys(machines), "machine_id"
    ).select(
        _generate_surrogate_key(machines, "machine_key", ["machine_id"]).alias(
            "machine_key"
        ),
        "machine_id",
        concat(lit("Machine "), col("machine_id").cast("string")).alias("machine_name"),
        lit(UNKNOWN_LOCATION).alias("location"),
        lit(None).cast("string").alias("model"),
        lit(None).cast("date").alias("install_date"),
        lit(True).alias("is_active"),
        clock.timestamp_literal(now).alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        lit(True).alias("is_current"),
    )


def find_machine_version_violations(machines: DataFrame) -> DataFrame:
    """Return machines without exactly one current version, or with overlapping validity periods.

    A sweep line counts overlapping pairs without enumerating them: each version overlaps all
    versions that are still open when it starts.
    """
    valid = machines.filter("valid_to IS NULL OR valid_to > valid_from")
    changes = union_all(
        [
            valid.selectExpr(
                "machine_id", "valid_from AS at", "1 AS opened", "1 AS change"
            ),
            valid.selectExpr(
                "machine_id", "valid_to AS at", "0 AS opened", "-1 AS change"
            ),
        ]
    )
    net_changes = (
        changes.filter("at IS NOT NULL")
        .groupBy("machine_id", "at")
        .agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
    )
    day = clock.date_of("at")
    open_counts = running_total(
        net_changes, "open", col("change"), ["machine_id"], ["at"], day
    )
    overlap_counts = open_counts.selectExpr(
        "machine_id", "opened * (open - opened) + opened * (opened - 1) DIV 2 AS pairs"
    )
    return (
        union_all(
            [machines.select("machine_id", "machine_key", "is_current"), overlap_counts]
        )
        .groupBy("machine_id")
        .agg(
            count("machine_key").alias("versions"),
            count_if("is_current").alias("current_rows"),
            coalesce(F.sum("pairs"), lit(0)).alias("overlapping_pairs"),
            F.max(when(col("is_current"), col("machine_key"))).alias("current_key"),
        )
        .filter("current_rows != 1 OR overlapping_pairs > 0")
    )


def build_missing_dates(dates: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build a calendar row for each ``date_key`` in ``incoming`` that is not in the dimension."""
    day = col("full_date")
    day_of_week = weekday(day) + 1
    return (
        exclude_existing_keys(incoming.select("date_key").distinct(), dates, "date_key")
        .withColumn("full_date", clock.date_from_key("date_key"))
        .select(
            "date_key",
            day,
            year(day).alias("year"),
            month(day).alias("month"),
            split_part(lit(_MONTHS), lit(" "), month(day)).alias("month_name"),
            quarter(day).alias("quarter"),
            weekofyear(day).alias("week_iso"),
            dayofmonth(day).alias("day_of_month"),
            day_of_week.alias("day_of_week"),
            split_part(lit(_WEEKDAYS), lit(" "), day_of_week).alias("day_name"),
            clock.is_weekend(day).alias("is_weekend"),
        )
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row for each of the 1,440 minutes in a day."""
    minutes = spark.range(0, 24 * 60, numPartitions=1).selectExpr(
        "int(id DIV 60) AS hour",
        "int(id % 60) AS minute",
        "hour * 100 + minute AS time_key",
    )
    bucket_sizes = {"five_min_group": 5, "thirty_min_group": 30, "sixty_min_group": 60}
    return minutes.select(
        "time_key",
        clock.format_time_key("time_key").alias("full_time"),
        "hour",
        "minute",
        when(col("hour") < 12, "AM").otherwise("PM").alias("am_pm"),
        *(
            clock.format_time_key(clock.floor_time_key("time_key", size)).alias(name)
            for name, size in bucket_sizes.items()
        ),
    )


def deduplicate_codes(codes: DataFrame) -> DataFrame:
    """Deduplicate externally sourced codes by natural key, keeping the highest surrogate key."""
    return deduplicate_by_key(codes, CODE_NATURAL_KEY, desc("code_key"))


def merge_codes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, filling only null attributes and inserting new codes.

    ``incoming`` must have one row per code and may have any of the attributes. ``outcome`` records
    whether each row was ``inserted``, ``filled`` or ``kept``.
    """
    attributes = [name for name in CODE_ATTRIBUTES if name in incoming.columns]
    updates = incoming.selectExpr(
        *CODE_NATURAL_KEY, *(f"{name} AS offered_{name}" for name in attributes)
    )
    is_new = col("code_key").isNull()
    fills_nulls = expr(
        " OR ".join(f"({n} IS NULL AND offered_{n} IS NOT NULL)" for n in attributes)
    )
    return existing.join(updates, list(CODE_NATURAL_KEY), "full").select(
        *CODE_NATURAL_KEY,
        coalesce(
            "code_key",
            _generate_surrogate_key(existing, "code_key", CODE_NATURAL_KEY, is_new),
        ).alias("code_key"),
        *(
            expr(
                f"coalesce({name}, offered_{name}) AS {name}"
                if name in attributes
                else name
            )
            for name in CODE_ATTRIBUTES
        ),
        when(is_new, "inserted")
        .when(fills_nulls, "filled")
        .otherwise("kept")
        .alias("outcome"),
    )


def extract_used_codes(fact_tables: Mapping[Fact, DataFrame]) -> DataFrame:
    """Return each code in the facts, with default attributes in case it has no catalog entry."""
    numeric_code_tables = {
        fact: df for fact, df in fact_tables.items() if fact is not ALERTS
    }
    defaults = (
        [_numeric_code_defaults(numeric_code_tables)] if numeric_code_tables else []
    )
    if ALERTS in fact_tables:
        defaults.append(_alert_defaults(fact_tables[ALERTS]))
    return union_all(defaults)


def select_dimension_codes(
    codes: DataFrame, dimension: str, *expressions: str
) -> DataFrame:
    """Filter ``codes`` to one dimension and select the given SQL expressions."""
    return codes.filter(col("dimension") == dimension).selectExpr(*expressions)


def with_code_attributes(
    df: DataFrame,
    code: Column,
    codes: DataFrame,
    dimension: str,
    attributes: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the dimension attributes for each row's ``code``. Unmatched codes get nulls."""
    lookup = select_dimension_codes(codes, dimension, "code", *attributes)
    with_join_key = df.withColumn("code", code.cast("string"))
    return lookup_join(with_join_key, lookup, ["code"], spread_by).drop("code")


def with_surrogate_keys(
    df: DataFrame, fact: Fact, machines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add the machine and code surrogate keys to fact rows."""
    spread_by = ["feed_id", "source_file", "source_row_number"]
    df = lookup_join(df, machine_keys(machines), ["machine_id"], spread_by)
    for column in fact.codes:
        key_exprs = [f"code_key AS {column.key}"]
        df = with_code_attributes(
            df, column.code(), codes, column.dimension, key_exprs, spread_by
        )
    return df


def can_broadcast(dimension: DataFrame) -> bool:
    """Return whether a stored dimension is small enough to broadcast, by bytes and row count."""
    if broadcast_threshold(dimension.sparkSession) < 0 or not has_small_input(
        dimension
    ):
        return False
    return dimension.count() <= MAX_BROADCAST_DIMENSION_ROWS


def with_broadcast_surrogate_keys(
    df: DataFrame, fact: Fact, machines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Add the same keys as ``with_surrogate_keys``, using broadcast joins to avoid shuffling facts.

    Use this for dimensions that pass ``can_broadcast``.
    """
    df = df.join(broadcast(machine_keys(machines)), "machine_id", "left")
    for column in fact.codes:
        lookup = broadcast(
            select_dimension_codes(
                codes, column.dimension, "code", f"code_key AS {column.key}"
            )
        )
        df = (
            df.withColumn("code", column.code())
            .join(lookup, "code", "left")
            .drop("code")
        )
    return df


def with_is_new(
    df: DataFrame, existing: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``is_new``, which is true for dimension rows whose key is not in ``existing``."""
    existing_keys = existing.selectExpr(*key_columns, "false AS is_new").distinct()
    return df.join(existing_keys, list(key_columns), "left").fillna(True, ["is_new"])


def _generate_surrogate_key(
    existing: DataFrame,
    key_column: str,
    natural_key: Sequence[str],
    *partition_by: Column,
) -> Column:
    """Generate a unique key per row above the existing maximum, stable across task retries."""
    max_key = coalesce(existing.select(F.max(key_column)).scalar(), lit(0))
    sequence_id = pmod(xxhash64(*natural_key), lit(_KEY_SEQUENCES))
    row_number = F.row_number().over(
        Window.partitionBy(sequence_id, *partition_by).orderBy(*natural_key)
    )
    return max_key + 1 + sequence_id + (row_number.cast("bigint") - 1) * _KEY_SEQUENCES


def _numeric_code_defaults(fact_tables: Mapping[Fact, DataFrame]) -> DataFrame:
    def unpivot_codes(fact: Fact) -> DataFrame:
        pairs = [
            part
            for column in fact.codes
            for part in (lit(column.dimension), column.code())
        ]
        return fact_tables[fact].select(
            stack(lit(len(fact.codes)), *pairs).alias(*CODE_NATURAL_KEY)
        )

    dimension = col("dimension")
    label_prefix = when(dimension == "hopper", "Hopper ").when(
        dimension != "product", "Code "
    )
    return (
        union_all(map(unpivot_codes, fact_tables))
        .filter("code IS NOT NULL")
        .distinct()
        .select(
            *CODE_NATURAL_KEY,
            concat(label_prefix, "code").alias("label"),
            when(dimension == "hopper", "Unknown").alias("detail"),
            when(dimension.isin(*_FLAGGED_DIMENSIONS), False).alias("flag"),
        )
    )


def _alert_defaults(alerts: DataFrame) -> DataFrame:
    """Derive defaults from each code's first alert, or else by parsing the code, e.g. ``W-059``."""
    first_alerts = (
        alerts.filter("alert_code IS NOT NULL")
        .groupBy(col("alert_code").alias("code"))
        .agg(F.min(struct(*LOAD_ORDER, "typography", "type_number")).alias("first"))
    )
    code_prefix = when(col("code").contains("-"), substring_index("code", "-", 1))
    code_number = regexp_extract("code", r"\A[^-]*+-([0-9]++)\z", 1).try_cast("int")
    typography = coalesce("first.typography", code_prefix)
    return first_alerts.select(
        lit("alert").alias("dimension"),
        "code",
        col("code").alias("label"),
        typography.alias("typography"),
        coalesce("first.type_number", code_number).alias("type_number"),
        translate(typography, _SEVERITIES, "Unknown").alias("severity"),
    )
