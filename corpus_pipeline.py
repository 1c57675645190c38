"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage
except the last preserves its input columns, and all stages accept empty input. From the second
stage on, rows with a null ``doc_id`` are dropped and rows sharing a ``doc_id`` are treated as one
document, until the mixing stage intentionally upsamples documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from brewlake.llm import exact_duplicates, mixing, near_duplicates, quality, queries
from brewlake.llm.documents import exclude_documents
from brewlake.sources.scratch import ScratchFolder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the smallest ID."""
    return exclude_documents(
        docs, exact_duplicates.find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each connected component of near-duplicates (0.8 similarity)."""
    return exclude_documents(
        docs, near_duplicates.find_near_duplicates(docs).filter("NOT kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document appears at most twice, in full or in part."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    mixed_df = mixing.plan_mix(docs, weights, queries.MIX_CONFIG).documents(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including repeated rows, to a 4,096-token sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted once
    the next stage has consumed it. A stage's intermediate results are deleted when it finishes.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_dir = None
    for _, stage in STAGES:
        output_dir = ScratchFolder(spark)
        with scratch_scope(spark):
            docs = output_dir.keep(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = output_dir
    return docs
