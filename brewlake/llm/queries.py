"""Compact reports that run the operators on a directory of ``documents`` and ``labels`` tables.

Reports contain digests instead of texts and token ids, so two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from brewlake.llm import (
    exact_duplicates,
    identifiers,
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    sanitising,
    substrings,
    toxicity,
)
from brewlake.llm.documents import split_words
from brewlake.sources.sizes import may_underutilize_cores, repartition_small_input
from brewlake.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file to avoid running in only one task."""
    docs = read_table(spark, sf_dir, "documents")
    is_single_small_file = may_underutilize_cores(docs) and len(docs.inputFiles()) == 1
    return repartition_small_input(docs, "doc_id") if is_single_small_file else docs


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's identifiers by kind and list spans to sanitise as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return sanitising.find_spans(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and quality rule results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    return quality.assess_quality(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(broken_rules, array('words', 'repeated_word_share')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at a similarity threshold of 0.85."""
    config = near_duplicates.SearchConfig(threshold=0.85)
    return near_duplicates.find_near_duplicates(read_documents(spark, sf_dir), config)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_documents(spark, sf_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    ).shares()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` 25% are excluded from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        col("evidence.doc_id").alias("nearest_examples"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return packing_plan(read_documents(spark, sf_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenise_and_split(docs)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The largest id in a group is the one kept."""
    groups = exact_duplicates.find_exact_duplicates(
        read_documents(spark, sf_dir), keep="largest"
    )
    return groups.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's language. The ``held_out`` 20% is excluded from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    predictions = language.detect_language(docs, language.fit(docs.filter(~held_out)))
    predictions = predictions.withColumns(
        {"held_out": held_out, "lang_pred": col("language")}
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document.

    A passage is removed if it has at least 50 words and occurs in an earlier document.
    """
    deduplicated = substrings.deduplicate_substrings(
        read_documents(spark, sf_dir), min_words=50
    )
    return deduplicated.withColumn("kept", split_words("text")).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
