"""Tests for substring deduplication against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from brewlake.llm import substrings
from brewlake.llm.substrings import deduplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(texts: list[str | None], width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(windows)
    return deduplicated


def assert_matches_brute_force(spark, texts, width, **sizes):
    rows = collect_sorted_rows(
        deduplicate_substrings(make_corpus(spark, texts), width, **sizes),
        "doc_id",
        "text",
        "n_removed",
    )
    assert [words_of(text) for _, text, _ in rows] == reference_substring_dedup(
        texts, width
    )
    actual = [len(words_of(text)) + n_removed for _, text, n_removed in rows]
    assert actual == [len(words_of(t)) for t in texts]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_bytes": 600, "broadcast_bytes": 0},
        {"shard_bytes": 600, "broadcast_bytes": 900},
    ],
    ids=["one shard", "many shards", "some shards broadcast"],
)
def test_handles_duplicates_near_duplicates_and_frequent_passages(
    spark, either_plan, monkeypatch, sizes
):
    monkeypatch.setattr(substrings, "_SAMPLED_ONE_IN", 8)
    rng = random.Random(1)
    licence = generate_words(rng, 30)
    article = generate_words(rng, 300)
    texts = [
        generate_words(rng, rng.randrange(9))
        + licence
        + generate_words(rng, rng.randrange(9))
        for _ in range(80)
    ]
    texts += [
        replace_random_words(rng, article, num_edits)
        for num_edits in (0, 0, 3, 10, 20, 40)
    ]
    texts += [
        article[100:111],
        article[200:212],
        ["again"] * 40,
        ["again"] * 12,
        generate_words(rng, 20) * 2,
    ]
    texts = [*(rng.choice(" \n\t").join(words) for words in texts), *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 12, **sizes)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 300), (9, 2)])
def test_handles_small_vocabularies_across_broadcast_shards(
    spark, monkeypatch, width, vocabulary
):
    monkeypatch.setattr(substrings, "_OWNER_WORDS", 7)
    rng = random.Random(width)
    texts = [
        " ".join(generate_words(rng, rng.randrange(30), vocabulary)) for _ in range(40)
    ]
    assert_matches_brute_force(spark, texts, width, shard_bytes=200)


def test_reports_removed_spans_and_handles_whitespace_and_edge_case_ids(spark):
    rows = [(-7, "a b c"), *[(3, " x\na  b c\n\ny a b c ")] * 2, (None, "y a b")]
    deduplicated_df = deduplicate_substrings(documents(spark, rows), min_words=3)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "removed.start", "removed.end", "text"
    ) == [
        (-7, [], [], "a b c"),
        (3, [1, 5], [4, 8], " x\n\ny"),
    ]
    assert collect_sorted_rows(deduplicate_substrings(make_corpus(spark, []))) == []
