"""Filtering wide rows by a large key set gives exact results while shuffling few rows."""

from __future__ import annotations

import pytest

from brewlake.operators import skew
from brewlake.sources import sizes
from tests.support import collect_sorted_rows
from tests.test_scale import make_skewed_rows


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("is_listed", ["id % 9 = 0", "id % 9 != 1"])
@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_two_pass_filter_join_matches_plain_join(
    spark, monkeypatch, how, is_listed, broadcast_rows
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(skew, "SIEVE_WORDS", 4)
    df = make_skewed_rows(spark, 3_000)
    keys_df = spark.range(1_200).filter(is_listed).toDF("key")
    filtered_df = skew.two_pass_filter_join(df, keys_df, ["key"], ["id"], how)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.join(keys_df, "key", how), *df.columns
    )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = skew.with_may_match(spark.range(100_000), spark.range(1_000), ["id"])
    candidate_keys = {
        key for (key,) in collect_sorted_rows(flagged_df.filter("may_match"), "id")
    }
    assert candidate_keys >= set(range(1_000)) and len(candidate_keys) < 1_100
