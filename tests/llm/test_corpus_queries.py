"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

import corpus_pipeline
from brewlake.llm import queries, sql
from brewlake.sources.scratch import ScratchFolder, materialize
from brewlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.llm.test_sanitising import reference_pii_spans
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def with_odd_rows(tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{tables}/documents.parquet")
    edge_case_rows = [
        {"doc_id": -n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(edge_case_rows, docs.schema)])
    pq.write_table(docs, folder / "documents.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, "quality_counts"),
        (queries.exact_duplicate_groups, "exact_duplicate_groups"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.repeated_passages, "repeated_passages"),
    ],
)
def test_query_matches_reference_sql(spark, with_odd_rows, query, statement):
    expected = run_sql(with_odd_rows, sql.statement(statement))
    assert_same_rows(
        query(spark, with_odd_rows).select(expected.column_names).toArrow(), expected
    )


def test_personal_data_adds_spans_only_to_documents_with_identifiers(
    spark, with_odd_rows
):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, with_odd_rows, "documents"), "doc_id", "text"
        )
    )
    results = queries.personal_data(spark, with_odd_rows).collect()
    for row in results:
        base_spans = reference_pii_spans(texts[row.doc_id] or "")
        serialised_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in base_spans
        )
        type_counts = Counter(pii_type for pii_type, *_ in base_spans)
        assert row[1:5] == tuple(
            type_counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.partition(",term:")[0] == serialised_spans
    assert len(results) == len(texts) and any(",term:" in row.spans for row in results)


def test_quality_rules_match_quality_labels(spark, tables):
    labelled_df = queries.quality_rules(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    actual = set(
        collect_sorted_rows(labelled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert actual == {(0, False), (1, True)}


def test_source_mix_meets_per_source_targets(spark, with_odd_rows):
    docs = read_table(spark, with_odd_rows, "documents")
    by_source = (
        queries.source_mix(spark, with_odd_rows).join(docs, "doc_id").groupBy("source")
    )
    sizes, targets, sampled_counts = zip(
        *by_source.agg(F.sum("size"), F.max("target"), F.sum("taken"))
        .drop("source")
        .collect()
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_counts == pytest.approx(targets, abs=0.5)


@pytest.mark.parametrize(
    ("query", "is_native"),
    [
        (queries.exact_duplicate_groups, True),
        (queries.source_mix, True),
        (queries.near_duplicate_groups, False),
        (queries.packed_sequences, False),
    ],
)
def test_query_avoids_cross_joins_and_recovers_from_lost_shuffle_output(
    spark, tables, monkeypatch, query, is_native
):
    intermediate_dfs = []
    original_keep = ScratchFolder.keep

    def spy_on_keep(folder, df):
        intermediate_dfs.append(df)
        return original_keep(folder, df)

    monkeypatch.setattr(ScratchFolder, "keep", spy_on_keep)
    result_df = query(spark, tables)
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in (*intermediate_dfs, result_df)
    )
    assert not re.search("Cartesian|NestedLoop", plans)
    assert bool(re.search("Python|Pandas|Arrow|RDD", plans)) != is_native

    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions_df = queries.languages(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores_df = materialize(queries.toxicity_scores(spark, folder))
    held_out_df = scores_df.where("held_out").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )
    examples_df = scores_df.select(explode("nearest_examples").alias("doc_id"))
    assert scores_df.where("held_out").join(examples_df, "doc_id").isEmpty()


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(1)
    articles = [
        [
            word
            for content_word in generate_words(rng, 60)
            for word in (content_word, "the")
        ]
        for _ in range(30)
    ]
    texts = [
        *articles,
        articles[0],
        replace_random_words(rng, articles[1], 1),
        ["the", "same"] * 40,
    ]
    rows = [(n, " ".join(words), "ab"[n % 2]) for n, words in enumerate(texts)]
    rows += [rows[5], (None, rows[6][1], "a"), (40, None, None)]
    docs = documents(spark, rows, "source string")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "source", "text")

    assert [row[0] for row in stage_outputs["quality_rules"]] == [
        None,
        *sorted([*range(32), 5]),
    ]
    assert [row[0] for row in stage_outputs["exact_dedup"]] == [*range(30), 31]
    assert [row[0] for row in stage_outputs["near_dedup"]] == list(range(30))
    words_per_source = Counter(
        source
        for _, source, text in stage_outputs["source_mix"]
        for _ in words_of(text)
    )
    assert words_per_source == {"a": 3_600, "b": 1_800}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert collect_sorted_rows(packed_df, "doc_id") == [
        row[:1] for row in stage_outputs["source_mix"]
    ]


def test_pipeline_runs_on_sample_and_empty_input(spark, tables, tmp_path):
    sequence_lengths = collect_sorted_rows(
        corpus_pipeline.run(spark, tables)
        .groupBy("sequence_id")
        .sum("length")
        .drop("sequence_id")
    )
    assert max(sequence_lengths) == (4_096,) and sum(
        length for (length,) in sequence_lengths
    ) > 0.97 * 4_096 * len(sequence_lengths)
    pq.write_table(
        pq.read_table(f"{tables}/documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
