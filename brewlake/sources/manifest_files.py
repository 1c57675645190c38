"""Read the JSON manifests written by a previous ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, regexp_replace

from brewlake.sources import logfiles

ENTRIES_SCHEMA = (
    "array<struct<category string, source_name string, source_lastwrite_utc timestamp_ntz, "
    "size_bytes bigint, bronze_name string, copied_utc timestamp_ntz>>"
)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``batch_*.json`` files under ``folder`` as a manifest table.

    A ``.done`` suffix marks a manifest whose files have been cleaned. Timestamps are in UTC.
    """
    files_df = logfiles.read_folder(spark, folder, pattern="batch_*.{json,json.done}")
    json_schema = f"created_utc string, file_count int, files {ENTRIES_SCHEMA}"
    json_schema = json_schema.replace("timestamp_ntz", "string")
    body = from_json(
        logfiles.decode_content("content"), json_schema, {"mode": "FAILFAST"}
    )
    return files_df.withColumn("body", body).select(
        "feed_id",
        regexp_replace("file_name", r"\.done\z", "").alias("manifest_name"),
        col("body.created_utc").cast("timestamp_ntz").alias("created_utc"),
        col("file_name").endswith(".done").alias("is_done"),
        "body.file_count",
        col("body.files").cast(ENTRIES_SCHEMA).alias("files"),
    )
