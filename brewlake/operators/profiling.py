"""Data profiling for raw files: header layouts and values that become null during cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    dayofmonth,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from brewlake.categories import LogCategory, ColumnType
from brewlake.functions import cells
from brewlake.functions.values import category_column, weighted_count_if
from brewlake.operators.frames import with_pushdown_barrier, union_all
from brewlake.sources import logfiles
from brewlake.sources.scratch import materialize

MAX_EXAMPLES = 5

_COLUMN_KEY = ["category", "column_name"]
_NUMERIC_KINDS = (ColumnType.ID, ColumnType.INTEGER, ColumnType.NUMBER)


def header_layouts(files_df: DataFrame) -> DataFrame:
    """Report the distinct headers per category and how each differs from the expected schema."""
    # A site's files repeat the same header, so aggregate the header lines before splitting them.
    header_counts_df = (
        files_df.groupBy(
            "category", "feed_id", logfiles.header_line("content").alias("line")
        )
        .count()
        .withColumn("names", logfiles.header_names(col("line")))
    )
    layouts_df = (
        with_pushdown_barrier(header_counts_df, ["names"])
        .filter("names IS NOT NULL")
        .groupBy("category", array_join("names", ";").alias("header"))
        .agg(
            F.sum("count").alias("files"),
            count_distinct("feed_id").alias("feeds"),
            F.min("names").alias("names"),
        )
    )
    schema_cols = logfiles.schema_names(lambda category: category.columns)
    required_cols = logfiles.schema_names(lambda category: category.required)
    missing_required = array_except(required_cols, "names")
    schema_diffs = {
        "missing_required": missing_required,
        "missing_optional": array_except(schema_cols, concat(required_cols, "names")),
        "extra": F.filter("names", lambda name: ~array_contains(schema_cols, name)),
    }
    return layouts_df.select(
        "category",
        "header",
        "files",
        "feeds",
        *(
            array_join(names, ",").alias(diff_type)
            for diff_type, names in schema_diffs.items()
        ),
        (size(missing_required) == 0).alias("usable"),
    )


def time_cell_report(lines_by_category: Mapping[LogCategory, DataFrame]) -> DataFrame:
    """Count the formats used in each timestamp column and list its first unparseable values."""

    def classify_timestamps(category: LogCategory, name: str) -> DataFrame:
        parsed_df = lines_by_category[category].withColumn(
            "time", cells.time(name, category.stray_quotes)
        )
        text = cells.text(name, category.stray_quotes)
        parse_failed = col("time").isNull()
        format_label = (
            when(
                ~parse_failed,
                cells.detect_timestamp_format(name, category.stray_quotes),
            )
            .when(text.isNull(), "missing")
            .otherwise("unreadable")
        )
        day, month = dayofmonth("time"), F.month("time")
        example = struct("source_file", "feed_id", "line_no", text.alias("text"))
        return with_pushdown_barrier(parsed_df, ["time"]).select(
            category_column(category),
            lit(name).alias("column_name"),
            format_label.alias("form"),
            ((day <= 12) & (day != month)).alias("is_reversible"),
            when(parse_failed & text.isNotNull(), example).alias("example"),
        )

    # A single pass produces a few aggregate rows per column, plus one row per unparseable value.
    classified_df = union_all(
        classify_timestamps(c, name)
        for c in lines_by_category
        for name in c.columns_of(ColumnType.TIME)
    )
    format_counts_df = materialize(
        classified_df.groupBy(*classified_df.columns).count()
    )
    format_labels = ("missing", *cells.TIMESTAMP_FORMATS, "unreadable")
    column_stats_df = (
        union_all(
            [
                format_counts_df,
                _zero_counts_per_column(lines_by_category, ColumnType.TIME),
            ]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("count").alias("cells"),
            *(
                weighted_count_if(col("form") == label).alias(label)
                for label in format_labels
            ),
            weighted_count_if(expr("form = 'day_first' AND is_reversible")).alias(
                "ambiguous"
            ),
        )
    )
    # Spark applies the rank limit in every task before the shuffle.
    examples_df = (
        format_counts_df.filter("form = 'unreadable'")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy(*_COLUMN_KEY).orderBy("example")),
        )
        .filter(col("rank") <= MAX_EXAMPLES)
        .groupBy(*_COLUMN_KEY)
        .agg(sort_array(collect_list("example"))["text"].alias("examples"))
    )
    return column_stats_df.join(examples_df, _COLUMN_KEY, "left").withColumn(
        "examples", coalesce("examples", array())
    )


def number_cell_report(lines_by_category: Mapping[LogCategory, DataFrame]) -> DataFrame:
    """Report each numeric column's null counts by cause and the range of its valid values."""

    def parse_distinct_values(category: LogCategory) -> DataFrame:
        # Sensor values have low cardinality, so count first and parse each distinct string once.
        unpivoted_df = lines_by_category[category].unpivot(
            [], category.columns_of(*_NUMERIC_KINDS), "column_name", "cell"
        )
        value_counts_df = unpivoted_df.groupBy(
            category_column(category), "column_name", "cell"
        ).count()
        return value_counts_df.select(
            *_COLUMN_KEY,
            "count",
            col("cell").isNull().alias("is_absent"),
            cells.text("cell", category.stray_quotes).alias("text"),
            cells.number("cell", category.stray_quotes).alias("value"),
        )

    parse_status = (
        when(col("is_absent"), "absent")
        .when(col("text").isNull(), "null_token")
        .when(col("value").isNull(), "unreadable")
        .otherwise("valid")
    )
    return (
        union_all(
            [
                *map(parse_distinct_values, lines_by_category),
                _zero_counts_per_column(lines_by_category, *_NUMERIC_KINDS),
            ]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("count").alias("cells"),
            *(
                weighted_count_if(parse_status == name).alias(name)
                for name in ("absent", "null_token", "unreadable", "valid")
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _zero_counts_per_column(
    lines_by_category: Mapping[LogCategory, DataFrame], *column_types: ColumnType
) -> DataFrame:
    """Return a zero count for each column of the given types, so empty tables are reported too."""
    spark = next(iter(lines_by_category.values())).sparkSession
    row_literals = (
        f"('{c.name}', '{name}', 0L)"
        for c in lines_by_category
        for name in c.columns_of(*column_types)
    )
    return spark.sql(
        f"VALUES {', '.join(row_literals)} AS columns(category, column_name, count)"
    )
