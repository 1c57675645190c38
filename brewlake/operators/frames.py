"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from brewlake.errors import MissingColumnsError


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Each task deduplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def exclude_existing_keys(
    grouped_df: DataFrame, existing_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows, already grouped by ``join_key``, whose key is not in ``existing_df``.

    Uses a left outer join because Spark may push an anti join below the aggregation, which would
    shuffle all rows of a hot key to one task. An outer join is not pushed down.
    """
    joined_df = grouped_df.join(
        existing_df.selectExpr(join_key, "true AS is_known"), join_key, "left"
    )
    return joined_df.filter("is_known IS NULL").drop("is_known")


def collect_distinct_values(df: DataFrame, date_col: str) -> list:
    """Collect a column's distinct non-null dates or months, for pruning another table.

    Use only on columns whose cardinality is bounded by the calendar.
    """
    return [value for (value,) in df.select(date_col).dropna().distinct().collect()]


def isin_dates(date_col: str, values: Iterable[int | date]) -> Column:
    """Build an ``isin`` predicate for dates or date keys, avoiding one JVM call per value."""
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    ]
    return expr(f"{date_col} IN ({', '.join(literals)})" if literals else "false")


def has_date_prefix(file_name_col: str, dates: Iterable[date]) -> Column:
    """Match file names that start with one of ``dates``, using ranges for Parquet page skipping."""
    return expr(
        _balanced_or(
            f"{file_name_col} BETWEEN '{start}' AND '{end}~'"
            for start, end in _consecutive_date_ranges(dates)
        )
    )


def is_on_dates(timestamp_col: str, dates: Iterable[date]) -> Column:
    """Match timestamps that fall on one of ``dates``, using ranges for Parquet page skipping."""
    ranges = (
        f"'{start} 00:00:00' AND TIMESTAMP_NTZ '{end} 23:59:59.999999'"
        for start, end in _consecutive_date_ranges(dates)
    )
    return expr(
        _balanced_or(
            f"{timestamp_col} BETWEEN TIMESTAMP_NTZ {bounds}" for bounds in ranges
        )
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_types)}
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.createDataFrame(arrow_table, schema)


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns``, moving them to the end of the schema.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    column would be reparsed for every predicate on it. Pushdown stops at a generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def _consecutive_date_ranges(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Collapse consecutive dates into inclusive ``(start, end)`` ranges."""
    runs = groupby(
        enumerate(sorted(set(dates))), lambda pair: pair[1].toordinal() - pair[0]
    )
    return [(run[0][1], run[-1][1]) for run in (list(days) for _, days in runs)]


def _balanced_or(conditions: Iterable[str]) -> str:
    """Combine conditions in a balanced OR tree; a long chain would overflow the optimizer's stack."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    return f"({_balanced_or(conditions[::2])}) OR ({_balanced_or(conditions[1::2])})"
