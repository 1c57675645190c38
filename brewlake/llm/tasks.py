"""Helpers for running this package's vectorised code in Spark tasks on bounded chunks of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewlake.sources.shipping import ship_library

# One list or array per output column.
Columns = Sequence[Iterable]

# Vectorised code needs tens of bytes of memory for each byte of text it processes at once.
_CHUNK_BYTES = 1024**2


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows with about a megabyte of ``text`` each."""
    return map_batches(df, lambda batch: map(func, _split_batch(batch)), schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch. It may yield any number of results per batch."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield from _to_arrow_table(columns, arrow_schema).to_batches()
        # The Python worker outlives the task and would otherwise retain Arrow's unused memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure group sizes are bounded."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def text_bytes(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]


def text_strings(batch: pa.RecordBatch | pa.Table) -> list[str]:
    """Return the ``text`` column as strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in text_bytes(batch)]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table(dict(zip(schema.names, columns, strict=True)), schema=schema)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
