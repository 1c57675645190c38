"""Tests for the shared array, suffix automaton, join and connected-component helpers."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from brewlake.llm import arrays, joins
from brewlake.llm.automaton import SuffixAutomaton
from brewlake.llm.components import connected_components
from brewlake.llm.documents import deduplicate_by_id
from tests.llm.support import documents
from tests.support import collect_sorted_rows, table

thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@thorough_settings
@given(
    st.lists(st.binary(max_size=90) | st.text("ab \n\0", max_size=90).map(str.encode))
)
def test_tokenise_words_matches_bytes_split_and_hashes_consistently(texts):
    tokens = arrays.tokenise_words(texts)
    words = [
        tokens.units[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    actual = [words[start:end] for start, end in pairwise(tokens.bounds)]
    assert actual == [t.split() for t in texts]
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


def test_single_byte_difference_changes_word_hash():
    words = [
        b"a" * pos + b"b" + b"a" * (size - pos)
        for size in range(90)
        for pos in range(size + 1)
    ]
    assert len(set(arrays.tokenise_words(words).hashes)) == len(words)


def test_terms_ignore_case_and_punctuation_and_use_code_point_offsets():
    terms = arrays.terms(["😀 «ÉCOLE», école2", "école"])
    assert (terms.starts - terms.offsets[terms.rows]).tolist() == [3, 11, 0]
    assert terms.hashes[0] == terms.hashes[2] != terms.hashes[1]


@thorough_settings
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 6))
def test_rolling_hashes_match_iff_ngrams_match(symbols, width):
    hashes = arrays.rolling_hashes(
        arrays.splitmix64(np.array(symbols, np.uint64)), width
    )
    ngrams = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@thorough_settings
@given(
    st.lists(st.text("ab", max_size=12), max_size=5), st.text("abc"), st.integers(-3, 3)
)
def test_matching_statistics_count_only_earlier_sequences(
    references, text, label_cutoff
):
    automaton = SuffixAutomaton()
    for label, reference in enumerate(references, start=-2):
        automaton.add(reference, label)
    earlier_refs = references[: max(label_cutoff + 2, 0)]
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in ref for ref in earlier_refs)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert automaton.match_lengths(text, label_cutoff) == expected
    assert len(automaton.edges) <= 2 * sum(map(len, references)) + 1


def test_deduplicate_by_id_drops_duplicate_and_null_ids(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, None), (3, None), (None, "d")],
    )
    assert collect_sorted_rows(deduplicate_by_id(docs), "doc_id", "text") == [
        (1, "a"),
        (2, "c"),
        (3, None),
    ]
    assert deduplicate_by_id(docs).columns == docs.columns


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_groups_does_not_shuffle_skewed_keys(
    spark, without_broadcasts, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    df = spark.range(0, 9_000, numPartitions=9).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) key"
    )
    groups_df = df.filter("key < 400").groupBy("key").agg(count("*").alias("size"))
    joined_df = joins.join_groups(df, groups_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(groups_df, "key", how)
    )
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() == 9
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = arrays.splitmix64(np.arange(20_000, dtype=np.uint64)).view(np.int64)
    keys_df = table(spark, "key bigint", [(key,) for key in hashes[:500].tolist()])
    matched_indices = joins.KeyFilter(keys_df, "key").passing(hashes).tolist()
    assert matched_indices[:500] == list(range(500)) and len(matched_indices) < 1_000


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *pairwise(path_nodes),
        *((900, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    edges += [(1_001, 1_002), (1_002, 1_003), (1_003, 1_001), (1_002, 1_001)]
    result_df = connected_components(
        table(spark, "doc_id bigint; other_id bigint", edges)
    )
    expected = dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )
    assert collect_sorted_rows(result_df) == [
        *expected.items(),
        (1_002, 1_001),
        (1_003, 1_001),
    ]
