"""Tests for the block-max index against brute force, and toxicity scoring on synthetic insults."""

from __future__ import annotations

import random
from statistics import mean

import numpy as np
import pytest

from brewlake.llm import toxicity
from brewlake.llm.block_max import BlockMaxIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    replace_random_words,
    generate_words,
)
from tests.support import collect_sorted_rows, table

INSULTS = ("grob", "snib", "yuck", "blergish")


def make_labels(spark, labels):
    return table(spark, "doc_id bigint; toxic int", labels)


def build_index(vectors: np.ndarray) -> BlockMaxIndex:
    return BlockMaxIndex(
        *np.nonzero(vectors), vectors[np.nonzero(vectors)], block_rows=8
    )


@pytest.mark.parametrize("levels", [2, 1_000])
def test_index_returns_exact_nearest_neighbours(levels):
    rng = np.random.default_rng(levels)
    vectors, queries = (rng.integers(levels, size=(n, 40)) / levels for n in (900, 200))
    vectors, queries = (
        matrix * (rng.random(matrix.shape) < 0.1) for matrix in (vectors, queries)
    )
    index = build_index(vectors)
    for query in queries:
        dot_products = (vectors @ query).round(12)
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], k=7)
        assert rows.tolist() == expected and scores == pytest.approx(
            dot_products[expected]
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 8_000)[:, None])
    scanned_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scanned_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), k=2)[0].tolist() == [
        7_999,
        7_998,
    ]
    assert len(scanned_blocks) <= 4


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 900 synthetic texts plus 20 toxic near-duplicates.

    Texts containing insults are labelled toxic, as are half of those containing "meh".
    """
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        signal_words = {0: rng.sample(INSULTS, 2), 1: ["meh"]}.get(doc_id % 15, [])
        texts.append(" ".join(generate_words(rng, 30, 200) + signal_words))
        labels.append((doc_id, int(doc_id % 15 == 0 or doc_id % 30 == 1)))
    template_words = [*generate_words(rng, 300, 200), "harmless", "grob"]
    texts += [" ".join(replace_random_words(rng, template_words, 1)) for _ in range(20)]
    labels += [
        *((doc_id, 1) for doc_id in range(900, 920)),
        (0, 0),
        (2, None),
        (None, 1),
        (-4, 1),
    ]
    return toxicity.fit(make_corpus(spark, texts), make_labels(spark, labels))


def test_detects_insults_at_any_position_with_evidence(spark, model):
    texts = [
        "You GROB, you snib!",
        "w1 " * 100_000 + "yuck",
        "blergs and grob",
        "w1 w2 harmless",
    ]
    actual = collect_sorted_rows(
        toxicity.score(make_corpus(spark, texts), model), "doc_id", "score", "evidence"
    )
    for _, score, evidence in actual[:3]:
        cosines = [neighbour["cosine"] for neighbour in evidence]
        assert (
            score > 0.8
            and len(evidence) == 10
            and all(neighbour["toxic"] for neighbour in evidence)
        )
        assert cosines == sorted(cosines, reverse=True) and 0 < cosines[0] <= 1
    assert actual[3][1] < 0.05


def test_scores_are_calibrated(spark, model):
    rng = random.Random(2)
    signal_words = [
        {0: rng.sample(INSULTS, 2), 1: ["meh"]}.get(n % 15, []) for n in range(300)
    ]
    scores = collect_sorted_rows(
        toxicity.score(make_corpus(spark, map(" ".join, signal_words)), model),
        "doc_id",
        "score",
    )
    assert mean(score for _, score in scores) == pytest.approx(0.1, abs=0.025)
    assert 0.2 < scores[1][1] < 0.8


def test_edge_case_rows_get_minimum_score(spark, model):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "w1")])
    actual = collect_sorted_rows(
        toxicity.score(docs_df, model), "score", "size(evidence)"
    )
    assert actual == [(actual[0][0], 0)] * 8 and 0 < actual[0][0] < 0.05
    assert collect_sorted_rows(toxicity.score(make_corpus(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(n, 0) for n in range(20)], 0.1)]
)
def test_falls_back_to_smoothed_base_rate_without_toxic_examples(
    spark, labels, expected
):
    docs_df = make_corpus(spark, [f"text {n}" for n in range(20)])
    model = toxicity.fit(
        docs_df, make_labels(spark, labels), toxicity.TrainingConfig(max_examples=8)
    )
    actual = collect_sorted_rows(toxicity.score(docs_df, model), "score")
    assert actual == [(pytest.approx(expected, abs=0.01),)] * 20
