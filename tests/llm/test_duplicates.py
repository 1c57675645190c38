"""Tests for exact and near-duplicate detection against brute-force reference results."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lower

from brewlake.llm import arrays, near_duplicates, setsketch
from brewlake.llm.exact_duplicates import find_exact_duplicates
from brewlake.llm.near_duplicates import SearchConfig, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import collect_sorted_rows


def reference_duplicate_groups(texts: list[str | None], percent: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets, labels = list(map(extract_shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "hash_bytes"), [("smallest", min, 16), ("largest", max, 0)]
)
def test_finds_exact_duplicates_despite_hash_collisions(
    spark, either_plan, keep, choose, hash_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        "One",
        "one ",
        "é",
        "é",
        *["hot"] * 60,
    ]
    random.Random(1).shuffle(texts)
    groups = [
        [n for n, other in enumerate(texts) if (other or "") == (text or "")]
        for text in texts
    ]
    result_df = find_exact_duplicates(
        make_corpus(spark, texts), keep, hash_bytes=hash_bytes
    )
    expected = [
        (n, choose(group), len(group), n == choose(group))
        for n, group in enumerate(groups)
    ]
    assert collect_sorted_rows(result_df.drop("sha256")) == expected


def test_finds_normalised_duplicates_with_edge_case_ids(spark):
    docs = documents(spark, [(-5, "A"), (-5, "A"), (2**62, "a"), (None, "a")])
    result_df = find_exact_duplicates(docs, normalise=lower)
    assert collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size") == [
        (-5, -5, 2),
        (2**62, -5, 2),
    ]


def test_handles_empty_input_and_edge_case_ids(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(make_corpus(spark, [])))
        == collect_sorted_rows(find_near_duplicates(make_corpus(spark, [])))
        == []
    )
    docs = documents(spark, [(-5, "A b"), (-5, "A b"), (2**62, "a\tB"), (None, "a b")])
    assert collect_sorted_rows(find_near_duplicates(docs)) == [
        (-5, 1, -5, True),
        (2**62, 1, -5, False),
    ]


def sketch_range(start: int, end: int) -> np.ndarray:
    elements = arrays.splitmix64(np.arange(start + 1, end + 1, dtype=np.uint64))
    return setsketch.sketch(elements, np.array([0, end - start, 0]))[1]


def test_merged_sketch_equals_sketch_of_union():
    merged = setsketch.merge(sketch_range(0, 700), sketch_range(400, 1_000))
    assert merged.tolist() == sketch_range(0, 1_000).tolist()


@pytest.mark.parametrize(
    ("size", "start", "end"), [(900, 100, 1_000), (50, 25, 100), (300, 0, 1_000)]
)
def test_estimates_are_unbiased_and_no_worse_than_minhash(size, start, end):
    estimates = [
        setsketch.estimate_similarity(
            sketch_range(offset, offset + size),
            size,
            sketch_range(offset + start, offset + end)[None],
            np.r_[end - start],
        )
        for offset in range(0, 200_000, 1_000)
    ]
    jaccard = (size - start) / end
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01)
    assert (
        np.std(estimates)
        < 1.15 * (jaccard * (1 - jaccard) / setsketch.REGISTERS) ** 0.5
    )


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(3)
    originals = [generate_words(rng, 104) for _ in range(150)]
    truncated = [words[: 89 - n % 2] for n, words in enumerate(originals)]
    result_df = find_near_duplicates(
        make_corpus(spark, map(" ".join, originals + truncated)),
        SearchConfig(threshold=0.85),
    )
    assert collect_sorted_rows(result_df.filter("NOT kept"), "component_id") == [
        (n,) for n in range(0, 150, 2)
    ]


@pytest.mark.parametrize("tile_shingles", [SearchConfig.tile_shingles, 4_096])
def test_components_match_brute_force(spark, either_plan, tile_shingles):
    rng = random.Random(4)
    footer, dense_cluster_base, sparse_cluster_base, chain = (
        generate_words(rng, count) for count in (150, 120, 120, 400)
    )
    texts = [replace_random_words(rng, dense_cluster_base, 1) for _ in range(40)] + [
        dense_cluster_base
    ] * 10
    texts += [
        replace_random_words(rng, sparse_cluster_base, rng.choice((1, 2, 3)))
        for _ in range(40)
    ]
    texts += [generate_words(rng, rng.randrange(12, 50)) + footer for _ in range(40)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        "a a a a a a",
        "a " * 5,
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_corpus(spark, texts), SearchConfig(tile_shingles=tile_shingles)
    )
    assert collect_sorted_rows(result_df) == reference_duplicate_groups(
        texts, percent=80
    )


def test_comparison_cost_is_linear_for_large_cluster_and_shared_footer(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_compare = near_duplicates._compare
    tile_sizes = []
    cluster_base = generate_words(rng, 300)
    footer = generate_words(rng, 100)
    texts = [replace_random_words(rng, cluster_base, 1) for _ in range(600)] + [
        generate_words(rng, 30) + footer for _ in range(600)
    ]

    def spy_on_compare(members, *args):
        tile_sizes.extend(
            count
            for (count,) in collect_sorted_rows(
                members.groupBy("hub", "low", "high").count(), "count"
            )
        )
        return original_compare(members, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_on_compare)
    result_df = find_near_duplicates(
        make_corpus(spark, map(" ".join, texts)), SearchConfig(tile_shingles=20 * 1_024)
    )
    assert result_df.filter("kept").count() == 1 + 600
    assert max(tile_sizes) < 50 and sum(tile_sizes) < 2 * len(texts)
