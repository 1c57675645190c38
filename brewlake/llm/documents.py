"""Shared helpers for tokenising documents and deduplicating them by ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    flatten,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

from brewlake.llm.joins import broadcast_if_small
from brewlake.operators.frames import deduplicate_by_key
from brewlake.sources.scratch import materialize

# Words are delimited by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def extract_word_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words in ordered (``start``, ``end``) spans, keeping leading whitespace."""
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )

    def concat_spans(tokens: Column) -> Column:
        parts = transform(
            spans, lambda s: F.slice(tokens, s["start"] + 1, s["end"] - s["start"])
        )
        return array_join(flatten(parts), "")

    return let(words_with_whitespace, concat_spans)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` inside an expression so it is evaluated once, even if ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped. Among duplicates, the row with the lexicographically
    greatest ``text`` is kept. Only rows with a duplicate ID are shuffled.
    """
    docs_df = docs_df.filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        docs_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.count() == 0:
        return docs_df
    duplicate_ids_df = broadcast_if_small(materialize(duplicate_ids_df))
    duplicates_df = docs_df.join(duplicate_ids_df, "doc_id", "left_semi")
    duplicates_df = duplicates_df.select("doc_id", struct("*").alias("row"))
    deduped_df = deduplicate_by_key(
        duplicates_df, ["doc_id"], desc("row.text"), col("row").cast("string")
    )
    unique_df = docs_df.join(duplicate_ids_df, "doc_id", "left_anti")
    return align_columns(docs_df, unique_df.unionByName(deduped_df.select("row.*")))


def texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicate by ID and fill null texts with empty strings."""
    texts_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    return deduplicate_by_id(texts_df).fillna({"text": ""})


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop documents whose ``doc_id`` is in ``excluded_df``."""
    excluded_df = broadcast_if_small(materialize(excluded_df.select("doc_id")))
    return align_columns(
        docs_df, deduplicate_by_id(docs_df).join(excluded_df, "doc_id", "left_anti")
    )


def align_columns(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df`` in order, escaping their names."""
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))
