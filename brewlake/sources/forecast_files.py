"""Read and write forecasts as CSV files with a header, the format other teams deliver them in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from brewlake.functions import cells, clock
from brewlake.operators.forecasts import ForecastSpec
from brewlake.operators.frames import require_columns


def read_delivery(
    spark: SparkSession, path: str, forecast: ForecastSpec, delivered_at: datetime
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into the forecast's schema.

    Columns are matched by name. A malformed value or a missing required value fails the read,
    so a forecast is never published with silently missing data.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    raw_df = raw_df.toDF(*(name.strip() for name in raw_df.columns))
    require_columns(raw_df, forecast.required, path)

    def parse_column(name: str) -> Column:
        data_type = forecast.columns[name]
        # Integers may be formatted as 12.0, which a plain cast rejects.
        parsers = {"int": cells.integer, "bigint": cells.identifier}
        value = (
            parsers[data_type](name)
            if data_type in parsers
            else col(name).try_cast(data_type)
        )
        is_allowed_null = cells.clean_warehouse_text(name).isNull() & lit(
            name not in forecast.required
        )
        error_msg = concat(lit(f"unreadable {name}: "), coalesce(name, lit("no value")))
        return when(value.isNotNull() | is_allowed_null, value).otherwise(
            raise_error(error_msg)
        )

    parsed_cols = [
        parse_column(name).alias(name)
        for name in forecast.columns
        if name in raw_df.columns
    ]
    return raw_df.select(
        *parsed_cols, clock.timestamp_literal(delivered_at).alias("delivered_at")
    )


def write_delivery(df: DataFrame, path: str, forecast: ForecastSpec) -> None:
    """Write a forecast to a new directory in the CSV format that ``read_delivery`` expects.

    Each file starts with a byte order mark (BOM) so that spreadsheet applications detect UTF-8.
    """
    first_col, *other_cols = forecast.columns
    writer = df.select(col(first_col).alias(f"\ufeff{first_col}"), *other_cols).write
    writer.options(
        header=True, escape='"', timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(path)
