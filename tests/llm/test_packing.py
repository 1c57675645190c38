"""Tests for tokenisation round trips and best-two-fit packing against a reference version."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, combinations, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brewlake.llm import packing, tokenising
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, documents, generate_words
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aΣİß'. \n\x1c\x85 ́　😀7",
    "'s",
    "<|endoftext|>",
    "ΟΔΟΣ",
    "word",
    "가",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available
        ]
        if len(current_bin) > 1 and pairs:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(current_bin)
    return bins


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(packing.best_two_fit([4, 4, 3, 3, 3, 3], 10)) == [[4, 3, 3], [4, 3, 3]]
    with pytest.raises(ValueError, match="does not fit"):
        list(packing.best_two_fit([11], 10))


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(5, 12), max_size=25))
def test_best_two_fit_matches_reference(lengths):
    assert list(packing.best_two_fit(lengths, 30)) == reference_best_two_fit(
        lengths, 30
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(tokenising, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenising, "_CACHE_IDS", 2_000)
    encoder = tokenising.encoder_for.__wrapped__(
        tokenizer_file(name).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    rng = random.Random(1)
    for _ in range(300):
        texts = [
            "".join(rng.choices([*EDGE_CASE_FRAGMENTS, *" " * 9], k=rng.randrange(25)))
            for _ in range(5)
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.mark.parametrize(
    "text", ["a \x01 b", "a\x01b c\x01", "\x01", "\xa0 a \u2003", ""]
)
def test_encoder_handles_words_with_sentinel_or_no_tokens(text):
    encoder = tokenising.CachedWordEncoder(tokenizer_file().read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    texts = [text, "b a", text]
    ids, counts = encoder.encode([sample.encode() for sample in texts])
    expected = [
        tokenizer.encode(sample, add_special_tokens=False).ids for sample in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_documents_round_trip_through_densely_packed_sequences(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    texts = [" ".join(generate_words(rng, rng.randrange(16))) for _ in range(300)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "a " * 63, "a " * 64]))
    rows += [rows[0], (None, "no id")]
    pieces_df = packing.tokenise_and_split(documents(spark, rows), capacity=64)
    packed_df = packing.pack(pieces_df, capacity=64, shard_pieces=200)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(ids), 64)
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in starts
        )
    assert (
        Counter(collect_sorted_rows(packed_df, "doc_id", "piece", "start", "ids"))
        == expected
    )

    sequences = dict(
        collect_sorted_rows(packing.build_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length", "ids"
    )
    for sequence_id, sequence_rows in groupby(placements, lambda row: row[0]):
        _, offsets, lengths, parts = zip(*sequence_rows)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= 64
        assert sequences[sequence_id] == b"".join(parts)
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / 4 / 64 + 4


def test_packing_is_independent_of_partition_count(spark, either_plan):
    pieces_df = spark.range(900).selectExpr(
        "id % 600 doc_id", "0 piece", "id % 60 + 1 length"
    )

    def collect_packed_rows(num_partitions: int) -> list[tuple]:
        return collect_sorted_rows(
            packing.pack(
                pieces_df.repartition(num_partitions), capacity=64, shard_pieces=100
            )
        )

    assert collect_packed_rows(2) == collect_packed_rows(7)


def test_skewed_piece_keys_are_balanced_across_shards(spark, either_plan):
    doc_id_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN id ELSE -2 END"
    )
    pieces_df = spark.range(3_000).selectExpr(
        f"{doc_id_expr} AS doc_id", "0 AS piece", "8L AS length"
    )
    packed_df = packing.pack(pieces_df, capacity=64, shard_pieces=200)
    shard_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
    )
    assert shard_sizes.total() == 3_000 and max(shard_sizes.values()) < 260


def test_empty_input_produces_no_sequences(spark):
    actual = collect_sorted_rows(
        packing.build_sequences(
            packing.pack(packing.tokenise_and_split(make_corpus(spark, [])))
        )
    )
    assert actual == []
