"""Read input tables from a directory with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# Prevents a stream from skipping files that are older than those it has already processed.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(_table_path(input_dir, name))


def read_valid_parts(
    spark: SparkSession, input_dir: str, name: str, schema: str
) -> tuple[DataFrame, list[str], list[str]]:
    """Read ``schema`` from a table's valid part files; return (data, valid paths, corrupt paths).

    Corrupt files are detected by a trial read and isolated by bisection. The valid files are then
    read strictly, so no rows are silently dropped.
    """
    reader = spark.read.schema(schema)

    def find_corrupt_files(paths: Sequence[str]) -> list[str]:
        try:
            reader.parquet(*paths).write.format("noop").mode("append").save()
            return []
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
        mid = len(paths) // 2
        return (
            find_corrupt_files(paths[:mid]) + find_corrupt_files(paths[mid:])
            if mid
            else list(paths)
        )

    paths = sorted(
        map(unquote, reader.parquet(_table_path(input_dir, name)).inputFiles())
    )
    corrupt_paths = find_corrupt_files(paths)
    valid_paths = sorted(set(paths).difference(corrupt_paths))
    return reader.parquet(*valid_paths), valid_paths, corrupt_paths


def stream_table(
    spark: SparkSession, input_dir: str, name: str, bytes_per_batch: int = 1024**4
) -> DataFrame:
    """Read an input table as a stream over its existing and newly arriving files."""
    reader = spark.readStream.schema(read_table(spark, input_dir, name).schema)
    reader = reader.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    )
    # Streams treat a plain path as a directory. Braces make it a glob, which can also match a file.
    return reader.parquet(_table_path(input_dir, f"{{{name}}}"))


def _table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"
