"""Discover raw log files and parse each one using its own header.

Spark's CSV reader applies one header to all files and does not expose line numbers. Headers drift
between sites, so each file is read as a single row and parsed with SQL functions instead.

A file may start with a byte order mark. Lines end in LF or CRLF, and empty lines are skipped.
Cells are semicolon-delimited. A quoted cell may contain semicolons; quotes are escaped by doubling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)

from brewlake.categories import CATEGORIES, LogCategory
from brewlake.functions import cells, filenames
from brewlake.operators.frames import with_pushdown_barrier
from brewlake.sources.folders import listed_files
from brewlake.sources.scratch import materialize
from brewlake.sources.sizes import may_underutilize_cores, repartition_small_input
from brewlake.sources.tables import UNLIMITED_FILE_AGE

# Extracts the feed ID from a path. Files outside a matching directory default to feed 0.
FEED_FOLDER = r"/feed(?:_id)?[-_=]([0-9]+)/"

# Maximum size of a file that is parsed by a single task.
BYTES_PER_TASK = 4 * 1024**2

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_END = r"\r?\n"
_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"'
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*.dat",
    feed_folder: str = FEED_FOLDER,
) -> DataFrame:
    """Recursively read the matching files at ``path``, one row per file.

    The result has the share schema: ``source_path``, ``feed_id``, ``file_name``,
    ``modified_at`` (UTC), ``size_bytes`` and ``content``.

    Files are opened only when ``content`` is needed, and filters on ``file_name`` prune them first.
    A file that then fails to read yields no row, so reconcile the contents with the listing.
    """
    reader = spark.read.format("binaryFile").options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    files_df = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        path
    )
    non_empty_df = _to_share_schema(
        files_df, feed_folder, _decode_uri("_metadata.file_name")
    )
    return non_empty_df.unionByName(
        _to_share_schema(_empty_files(files_df), feed_folder)
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*.dat",
    feed_folder: str = FEED_FOLDER,
) -> DataFrame:
    """Read files like ``read_folder``, but as a stream that skips empty files.

    Each path is read once, so a file must be complete when it appears.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
    return _to_share_schema(reader.load(path), feed_folder)


def categorize_files(share_df: DataFrame) -> DataFrame:
    """Add ``category`` and ``source_file`` from the file name, and drop uncategorized files."""
    if may_underutilize_cores(share_df):
        share_df = repartition_small_input(share_df, "feed_id", "file_name")
    categorized_df = share_df.withColumns(
        {"category": filenames.category("file_name"), "source_file": col("file_name")}
    )
    return categorized_df.filter("category IS NOT NULL")


def decode_content(content_col: str) -> Column:
    """Strip the byte order mark from a file's content."""
    return regexp_replace(content_col, _BYTE_ORDER_MARK, "")


def header_line(content_col: str) -> Column:
    """Return a file's first non-empty line, or null if there is none."""
    first_line_regex = (
        rf"{_BYTE_ORDER_MARK}?+(?:{_LINE_END})*+([^\n]*?)(?:{_LINE_END}|\z)"
    )
    return nullif(regexp_extract(content_col, first_line_regex, 1), lit(""))


def header_names(line: Column) -> Column:
    """Parse a header line into unquoted, trimmed column names."""
    return transform(split_cells(line), lambda name: cells.trim(name))


def split_cells(line: Column) -> Column:
    """Split a line into cells and unquote them, with no other cleanup."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unescaped).otherwise(cell)

    cell_regex = lit(f"({_QUOTED_CELL}|[^;]*+);")
    quoted_cells = regexp_extract_all(concat(line, lit(";")), cell_regex)
    plain_cells = split(line, ";")
    return when(line.contains('"'), transform(quoted_cells, unquote)).otherwise(
        plain_cells
    )


def schema_names(get_columns: Callable[[LogCategory], Iterable[str]]) -> Column:
    """Return an array of the column names that ``get_columns`` gives for a row's ``category``."""
    when_clauses = " ".join(
        f"WHEN '{category.name}' THEN array({', '.join(map(repr, get_columns(category)))})"
        for category in CATEGORIES
    )
    return expr(f"CASE category {when_clauses} END")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse the ``content`` of categorized files into a ``header`` and data ``lines``.

    ``is_readable`` is false if there is no header or a line has more cells than the header.
    ``missing`` lists the required columns that are absent from the header.
    """
    all_lines = array_remove(split(decode_content("content"), _LINE_END), "")
    parsed_df = files_df.withColumn("lines", all_lines).drop("content")
    parsed_df = parsed_df.withColumns(
        {
            "header": header_names(get("lines", 0)),
            "lines": F.slice("lines", 2, size("lines")),
        }
    )
    parsed_df = with_pushdown_barrier(parsed_df, ["header", "lines"])
    num_columns = size("header")

    def has_too_many_cells(line: Column) -> Column:
        num_delimiters = octet_length(line) - octet_length(replace(line, lit(";")))
        return (num_delimiters >= num_columns) & (size(split_cells(line)) > num_columns)

    return parsed_df.withColumns(
        {
            "line_count": size("lines"),
            "is_readable": col("header").isNotNull()
            & ~exists("lines", has_too_many_cells),
            "missing": array_except(
                schema_names(lambda category: category.required), "header"
            ),
        }
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the failure reason."""
    reason = when(col("header").isNull(), "no_header").otherwise("too_many_cells")
    return parsed_df.filter("NOT is_readable").select(
        "category", "feed_id", "source_file", reason.alias("reason")
    )


def align_lines_to_schema(
    parsed_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Explode readable files into data lines, with ``cells`` in schema order.

    Columns missing from the header or from a short line are null. ``extra_cells`` maps columns
    outside the schema to their values. For duplicate column names, the first occurrence is used.

    Lines are normally parsed by the task that read their file. If any file exceeds
    ``bytes_per_task``, all lines are repartitioned before being split.
    """
    schema_columns = schema_names(lambda category: category.columns)

    def get_header_indices(names: Column) -> Column:
        return transform(
            names, lambda name: array_position("header", name).cast("int") - 1
        )

    def select_cells(indices_col: str) -> Column:
        return transform(indices_col, lambda index: get("raw_cells", index))

    extra_names = array_except("header", schema_columns)
    indexed_df = parsed_df.filter("is_readable").withColumns(
        {
            "places": get_header_indices(schema_columns),
            "extra_names": extra_names,
            "extra_places": get_header_indices(extra_names),
        }
    )
    lines_df = indexed_df.select(
        "category",
        "feed_id",
        "source_file",
        "places",
        "extra_names",
        "extra_places",
        posexplode("lines").alias("index", "line"),
    )
    if not parsed_df.filter(col("size_bytes") > bytes_per_task).isEmpty():
        lines_df = lines_df.repartition("feed_id", "source_file", "index")
    lines_df = lines_df.withColumn("raw_cells", split_cells(col("line")))
    return with_pushdown_barrier(lines_df, ["raw_cells"]).select(
        "category",
        "feed_id",
        "source_file",
        (col("index") + 1).cast("bigint").alias("line_no"),
        select_cells("places").alias("cells"),
        map_from_arrays("extra_names", select_cells("extra_places")).alias(
            "extra_cells"
        ),
    )


def category_lines(parsed_df: DataFrame, category: LogCategory) -> DataFrame:
    """Return one category's schema-aligned raw lines, with a named string column per cell."""
    lines_df = align_lines_to_schema(parsed_df.filter(col("category") == category.name))
    cell_exprs = (
        f"cells[{index}] AS `{name}`" for index, name in enumerate(category.columns)
    )
    return with_pushdown_barrier(lines_df, ["cells"]).selectExpr(
        "feed_id", "source_file", "line_no", *cell_exprs, "extra_cells"
    )


def _empty_files(files_df: DataFrame) -> DataFrame:
    """Return the files that Spark lists but skips, with the Unix epoch as modification time.

    An empty file still counts in the file sequence. Otherwise ingestion would stop at the gap.
    """

    def normalize_path(path: Column) -> Column:
        return regexp_replace(path, r"\A(\w+):///", "$1:/").alias("path")

    listed_df = listed_files(files_df).select(normalize_path(_decode_uri("uri")))
    empty_files_df = listed_df.subtract(files_df.select(normalize_path(col("path"))))
    return materialize(empty_files_df).selectExpr(
        "path",
        "timestamp_seconds(0) AS modificationTime",
        "0L AS length",
        "X'' AS content",
    )


def _decode_uri(uri_col: str) -> Column:
    return url_decode(replace(uri_col, lit("+"), lit("%2B")))


def _to_share_schema(
    files_df: DataFrame, feed_folder: str, name: Column | None = None
) -> DataFrame:
    feed_ids = regexp_extract_all("path", lit(feed_folder))
    modified_at = expr(
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz))"
    )
    return files_df.select(
        col("path").alias("source_path"),
        coalesce(try_element_at(feed_ids, lit(-1)).cast("bigint"), lit(0)).alias(
            "feed_id"
        ),
        (substring_index("path", "/", -1) if name is None else name).alias("file_name"),
        modified_at.alias("modified_at"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("content"),
    )
