"""Tests for source mixing, using hand-calculated targets and a round trip through the blocks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import mean, pvariance

import pytest
from pyspark.sql.functions import col, lit

from brewlake.llm import mixing
from brewlake.llm.mixing import MixConfig
from tests.llm.support import documents, words_of
from tests.support import collect_sorted_rows, table

RECIPE = MixConfig(budget=1.5, max_epochs=2, block_words=8, shard_blocks=16)


def make_source_documents(spark, words_per_source: dict[str | None, int]):
    """Return a documents DataFrame and its unique rows. Each word is ``source/doc_id/position``."""
    rng, rows = random.Random(1), []
    for source, remaining in words_per_source.items():
        rows.append((len(rows), None, source))
        while remaining:
            count = min(rng.randrange(1, 30), remaining)
            text = "\n".join(f"{source}/{len(rows)}/{pos}" for pos in range(count))
            rows.append((len(rows), f"{text} ", source))
            remaining -= count
    return (
        documents(spark, [*rows, rows[-1], (None, "no id", "a")], "source string"),
        rows,
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, "source string", [(name,) for name in (None, "é", "a", "", "B", "a")]
    )
    weights = dict(collect_sorted_rows(mixing.assign_cyclic_weights(docs, (5, 2, 1))))
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, None: 2}


@pytest.mark.parametrize("count", [1, 2, 97, 1_024])
def test_permutations_are_bijections_that_differ_by_key(spark, count):
    permuted_cols = (
        mixing.permute_index(col("id"), lit(count).cast("long"), lit(key))
        for key in (1, 2)
    )
    first, second = zip(*spark.range(count).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(count))
    assert sum(a == b for a, b in zip(first, second)) <= 5


def test_sources_meet_targets_and_blocks_contain_sampled_words(spark, either_plan):
    docs, rows = make_source_documents(
        spark, {"": 0, "a": 101, "b": 300, None: 599, "unweighted": 200}
    )
    weights = table(
        spark, "source string; weight int", [("", 9), ("a", 5), ("b", 2), (None, 3)]
    )
    mix = mixing.plan_mix(docs, weights, RECIPE)

    # With a 1,800-word budget, "a" is capped immediately; "b" only after redistributing the excess.
    targets = {"": 0, "a": 202, "b": 600, None: 998, "unweighted": 0}
    allocations = collect_sorted_rows(mix.shares())
    words_per_source = Counter()
    for (doc_id, size, _, target, sampled_count), (_, text, source) in zip(
        allocations, rows, strict=True
    ):
        assert size == len(words_of(text)) and sampled_count <= 2 * size
        assert target == pytest.approx(targets[source])
        words_per_source[source] += sampled_count
    assert words_per_source == Counter(targets)

    blocks = collect_sorted_rows(mix.blocks(docs))
    assert [16 * shard + slot for shard, slot, _ in blocks] == list(range(len(blocks)))
    assert sum(len(words) != 8 for *_, words in blocks) <= 6
    assert all(len({word.split("/")[0] for word in words}) == 1 for *_, words in blocks)
    word_counts = Counter(word for *_, words in blocks for word in words)
    assert set(word_counts.values()) == {1, 2} and len(word_counts) == 1_000

    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    texts = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert Counter(word for _, text in texts for word in words_of(text)) == word_counts
    assert all(texts.count(row[:2]) == 2 for row in rows if row[1] and row[2] == "b")


def test_shard_counts_have_multinomial_variance_and_epochs_are_ordered(spark):
    docs, _ = make_source_documents(spark, {"a": 12_000, "b": 4_000})
    weights = table(spark, "source string; weight int", [("a", 3), ("b", 1)])
    mix = mixing.plan_mix(
        docs, weights, MixConfig(budget=1.5, block_words=2, shard_blocks=40)
    )
    spans_df = mix.spans.join(docs.select("doc_id", "source"), "doc_id").filter(
        "source = 'b'"
    )
    epochs_by_shard = defaultdict(list)
    for shard, _, epoch in collect_sorted_rows(
        spans_df.select("shard", "slot", "epoch").distinct()
    ):
        epochs_by_shard[shard].append(epoch)
    counts = [len(epochs_by_shard[shard]) for shard in range(300)]
    assert mean(counts) == 10 and pvariance(counts) == pytest.approx(
        40 * 0.25 * 0.75, rel=0.25
    )
    epoch_sequence = [
        epoch for shard in range(300) for epoch in sorted(epochs_by_shard[shard])
    ]
    assert epoch_sequence == sorted(epoch_sequence)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs, _ = make_source_documents(spark, {"a": 400, "b": 300})
    weights = mixing.assign_cyclic_weights(docs, (1,))

    def collect_spans(df, seed):
        return collect_sorted_rows(
            mixing.plan_mix(df, weights, MixConfig(0.5, block_words=8, seed=seed)).spans
        )

    assert (
        collect_spans(docs, 1)
        == collect_spans(docs.repartition(7), 1)
        != collect_spans(docs, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (2, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    docs = documents(spark, rows, "source string")
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1,)), RECIPE)
    assert collect_sorted_rows(mix.shares()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id, *_ in rows
    ]
    assert collect_sorted_rows(mix.documents(docs)) == []
