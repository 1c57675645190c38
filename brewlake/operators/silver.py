"""Transform raw lines into silver rows: cast columns, derive flags and deduplicate within each file.

Raw lines have ``feed_id``, ``source_file``, ``line_no`` and one string column per schema column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    nullif,
    regexp_extract,
    row_number,
    when,
)

from brewlake.categories import (
    CLEANING,
    MESSAGE,
    NOT_MEASURED_SENTINEL,
    PRODUCT,
    RINSE,
    LogCategory,
    ColumnType,
)
from brewlake.functions import cells, filenames
from brewlake.functions.values import category_column, indicator
from brewlake.operators.frames import with_pushdown_barrier, require_columns, union_all
from brewlake.operators.skew import lookup_join, running_total, two_pass_filter_join
from brewlake.sources.scratch import materialize
from brewlake.sources.sizes import (
    has_small_input,
    may_underutilize_cores,
    repartition_small_input,
)

FILE_KEY = ("feed_id", "source_file")
LINEAGE_COLUMNS = (*FILE_KEY, "source_row_number")

# Maximum number of lines from one file that a single task deduplicates and numbers.
LINES_PER_TASK = 50_000

# Target number of lines from one date that a single task cleans and writes as one Parquet file.
LINES_PER_LOT = 1_000_000

FLOW_RATES = (
    "flow_rate_left",
    "flow_rate_right",
    "nozzle_flow_rate_left",
    "nozzle_flow_rate_right",
)

# Matches an alert code anywhere in the text: letters, then an optional hyphen and optional digits.
_ALERT_CODE_PATTERN = r"([A-Za-z]+)-?([0-9]*)"


def silver_name(column: str) -> str:
    """Return the silver name of a schema column."""
    return "event_time" if column == "timestamp" else column


def value_columns(category: LogCategory) -> dict[str, str]:
    """Map the silver name of each retained schema column to its SQL type."""
    return {
        silver_name(name): category.columns[name].value
        for name in _retained_columns(category)
    }


def typed_lines(
    lines: DataFrame, category: LogCategory, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast raw lines to their schema types, keeping duplicates and dropping files with no timestamp.

    ``columns`` selects a subset of the schema columns. A missing optional column is filled with
    nulls; a missing required column raises an error.
    """
    _require_raw_columns(lines, category)
    if may_underutilize_cores(lines):
        lines = repartition_small_input(lines, *FILE_KEY, "line_no")
    return _cast_columns(lines, category, columns or _retained_columns(category))


def readings(lines: DataFrame, category: LogCategory) -> DataFrame:
    """Return the silver values of every line, keeping ``line_no`` and duplicates.

    This needs no shuffle. It suits callers that deduplicate across files anyway and do not output
    row numbers, because line numbers give the same ordering within a file.
    """
    return _add_derived_columns(typed_lines(lines, category), category)


def clean(
    lines: DataFrame,
    category: LogCategory,
    longest_file: int | None = None,
    lines_per_task: int = LINES_PER_TASK,
    lines_per_date: Mapping[date, int] | None = None,
) -> DataFrame:
    """Build silver rows: cast and deduplicate each file's lines, and number them by first occurrence.

    Log files are small, so one shuffle by file covers both deduplication and numbering. If
    ``lines_per_date`` is given, it also clusters each date into a few tasks for a partitioned write.

    Unless ``longest_file`` is given, first check for oversized files, which Parquet statistics
    answer without scanning rows. Only oversized files take the slower path of being shuffled by
    value and numbered in blocks.
    """
    _require_raw_columns(lines, category)
    value_cols = list(value_columns(category))

    def deduplicate(typed: DataFrame, *bucket_cols: str) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("line_no", "file_timestamp"))
        return typed.groupBy(*bucket_cols, *FILE_KEY, *value_cols).agg(*min_exprs)

    def clean_small_files(df: DataFrame) -> DataFrame:
        bucket_cols = () if lines_per_date is None else ("lot",)
        # File names sort by time, and rows in that order compress much better downstream.
        file_window = Window.partitionBy(
            *bucket_cols, "source_file", "feed_id"
        ).orderBy("line_no")
        deduped = deduplicate(
            _cast_and_repartition(df, category, lines_per_date), *bucket_cols
        )
        return deduped.withColumn("position", row_number().over(file_window)).drop(
            *bucket_cols
        )

    def clean_large_files(df: DataFrame) -> DataFrame:
        block = floor(col("line_no") / lines_per_task)
        deduped = materialize(deduplicate(typed_lines(df, category)))
        return running_total(deduped, "position", lit(1), FILE_KEY, ["line_no"], block)

    excess_lines = lines.filter(col("line_no") > lines_per_task)
    if (
        excess_lines.isEmpty()
        if longest_file is None
        else longest_file <= lines_per_task
    ):
        cleaned = clean_small_files(lines)
    else:
        oversized = materialize(excess_lines.select(*FILE_KEY).distinct())
        cleaned = clean_small_files(filter_by_file(lines, oversized, "left_anti"))
        cleaned = cleaned.unionByName(
            clean_large_files(filter_by_file(lines, oversized, "left_semi"))
        )
    return _add_derived_columns(cleaned, category).selectExpr(
        *FILE_KEY,
        "int(position) AS source_row_number",
        *value_cols,
        *DERIVED_COLUMNS[category],
        "file_timestamp",
    )


def filter_by_file(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Filter raw lines or silver rows with a ``left_semi`` or ``left_anti`` join to distinct files."""
    position_col = "line_no" if "line_no" in rows.columns else "source_row_number"
    return lookup_join(rows, files.select(*FILE_KEY), FILE_KEY, [position_col], how)


def filter_by_file_two_pass(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Like ``filter_by_file``, but for large file lists. Rescans the rows to reduce the shuffle."""
    position_col = "line_no" if "line_no" in rows.columns else "source_row_number"
    return two_pass_filter_join(
        rows, files.select(*FILE_KEY), FILE_KEY, [position_col], how
    )


def count_per_file(rows: Mapping[LogCategory, DataFrame]) -> DataFrame:
    """Return the ``count`` of raw lines or silver rows per ``category`` and file."""
    return union_all(
        df.groupBy(category_column(category), *FILE_KEY).count()
        for category, df in rows.items()
    )


def _require_raw_columns(lines: DataFrame, category: LogCategory) -> None:
    require_columns(
        lines, (*FILE_KEY, "line_no", *category.required), category.history_table
    )


def _retained_columns(category: LogCategory) -> list[str]:
    return [
        name
        for name, col_type in category.columns.items()
        if col_type is not ColumnType.COMPOSITE
    ]


def _cast_and_repartition(
    lines: DataFrame, category: LogCategory, lines_per_date: Mapping[date, int] | None
) -> DataFrame:
    """Cast lines and repartition by file, or by ``lot``, a hash bucket of one date's whole files.

    Casting first halves the shuffle size, but needs enough read parallelism.
    """
    bucket_cols = ()
    is_small = may_underutilize_cores(lines)
    if lines_per_date is not None:
        large_dates = {
            day: count for day, count in lines_per_date.items() if count > LINES_PER_LOT
        }
        bucket_counts = "".join(
            f"'{day}', {count // LINES_PER_LOT + 1}, "
            for day, count in large_dates.items()
        )
        bucket_sql = f"pmod(hash(feed_id, source_file), nvl(map({bucket_counts}'', 1)[left(source_file, 10)], 1))"
        lines = lines.withColumn(
            "lot", expr(f"xxhash64(left(source_file, 10), {bucket_sql})")
        )
        bucket_cols = ("lot",)
        is_small = has_small_input(lines)
    keys = bucket_cols or FILE_KEY
    if is_small:
        return _cast_columns(
            repartition_small_input(lines, *keys),
            category,
            _retained_columns(category),
            *bucket_cols,
        )
    return _cast_columns(
        lines, category, _retained_columns(category), *bucket_cols
    ).repartition(*keys)


def _cast_columns(
    lines: DataFrame,
    category: LogCategory,
    columns: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    missing_cols = {
        name: lit(None).cast("string") for name in columns if name not in lines.columns
    }
    typed = (lines.withColumns(missing_cols) if missing_cols else lines).select(
        *FILE_KEY,
        "line_no",
        *passthrough_cols,
        *(
            cells.read(name, category.columns[name], category.stray_quotes).alias(
                silver_name(name)
            )
            for name in columns
        ),
        filenames.parse_file_time("source_file").alias("file_timestamp"),
    )
    filter_cols = {*category.required, *category.columns_of(ColumnType.TIME)}
    barrier_cols = [silver_name(name) for name in columns if name in filter_cols]
    typed = with_pushdown_barrier(typed, [*barrier_cols, "file_timestamp"]).filter(
        "file_timestamp IS NOT NULL"
    )
    flow_exprs = {
        name: nullif(name, lit(NOT_MEASURED_SENTINEL))
        for name in FLOW_RATES
        if name in columns
    }
    return typed.withColumns(flow_exprs) if flow_exprs else typed


def _drink_flags() -> dict[str, Column]:
    is_pressed = (col("press_before") > 0) | (col("press_after") > 0)
    return {
        "is_coffee_extraction": indicator((col("water_qnty") > 0) & is_pressed),
        "is_milk_event": indicator(
            (col("milk_temp") > 0) | (col("steam_pressure") > 0)
        ),
    }


def _active_side() -> dict[str, Column]:
    left = col("flow_rate_left") > 0
    right = col("flow_rate_right") > 0
    side = (
        when(left & right, "both")
        .when(left, "left")
        .when(right, "right")
        .otherwise("none")
    )
    return {"side_active": side}


def _alert_code_parts() -> dict[str, Column]:
    letters = regexp_extract("number", _ALERT_CODE_PATTERN, 1)
    digits = regexp_extract("number", _ALERT_CODE_PATTERN, 2)
    return {
        "message_prefix": when(~letters.isin("", "nan"), letters),
        "message_code": when(digits != "", digits.try_cast("int")),
    }


_DERIVATIONS = {PRODUCT: _drink_flags, RINSE: _active_side, MESSAGE: _alert_code_parts}

# SQL types of the derived columns added in silver.
DERIVED_COLUMNS = {
    PRODUCT: {"is_coffee_extraction": "int", "is_milk_event": "int"},
    CLEANING: {},
    RINSE: {"side_active": "string"},
    MESSAGE: {"message_prefix": "string", "message_code": "int"},
}


def _add_derived_columns(rows: DataFrame, category: LogCategory) -> DataFrame:
    return (
        rows.withColumns(_DERIVATIONS[category]()) if category in _DERIVATIONS else rows
    )
