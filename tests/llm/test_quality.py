"""Tests for the text quality rules, using synthetic documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from brewlake.llm import quality
from brewlake.llm.quality import Rule
from brewlake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    documents,
    generate_words,
    words_of,
)
from tests.support import collect_sorted_rows

VALID_TEXT = " ".join(f"the word{n} of line{n}" for n in range(15))


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab é#\n\r\t", k=rng.randrange(80))) for _ in range(300)
    ]
    # The last text has enough distinct trigrams to cause 32-bit hash collisions.
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        " ".join(generate_words(rng, 300_000)),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(quality.assess_quality(make_corpus(spark, texts)), *columns)
        == expected
    )


def test_each_rule_rejects_violating_documents(spark):
    lines = [f"the word{n} of line{n}" for n in range(15)]
    cases = {
        VALID_TEXT: [],
        " ".join(VALID_TEXT.split()[:50]): [],
        " ".join(VALID_TEXT.split()[:49]): ["words"],
        None: ["words"],
        VALID_TEXT + "x" * 600: ["word_length"],
        VALID_TEXT + "#" * 6: [],
        VALID_TEXT + "#" * 7: ["symbols_per_word"],
        VALID_TEXT.upper(): ["stop_word_share"],
        f"{VALID_TEXT} {VALID_TEXT}": ["repeated_word_share"],
        VALID_TEXT + "\nHome" * 4: ["duplicate_line_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
        VALID_TEXT.replace(" the", "\nthe").replace(" of", "\nof"): ["words_per_line"],
    }
    actual = collect_sorted_rows(
        quality.assess_quality(make_corpus(spark, cases)),
        "doc_id",
        "broken_rules",
        "kept",
    )
    assert actual == [
        (n, violations, not violations) for n, violations in enumerate(cases.values())
    ]


def test_filter_preserves_passing_rows_for_any_rule_set(spark):
    docs_df = documents(
        spark, [(1, VALID_TEXT), (1, VALID_TEXT), (None, VALID_TEXT), (2, "short")]
    )
    assert collect_sorted_rows(
        quality.filter_by_quality(docs_df)
    ) == collect_sorted_rows(docs_df.filter("text != 'short'"))
    assert collect_sorted_rows(
        quality.filter_by_quality(docs_df, [Rule("words", at_most=1)]), "doc_id"
    ) == [(2,)]
    assert quality.filter_by_quality(docs_df, []).count() == 4
    assert collect_sorted_rows(quality.assess_quality(make_corpus(spark, []))) == []
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("beauty")


def test_plan_uses_single_scan_and_splits_text_once(spark, tables):
    assessed_df = quality.assess_quality(read_table(spark, tables, "documents"))
    plan = assessed_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
    assert not any(
        operator in plan for operator in ("Exchange", "Generate", "Python", "Arrow")
    )
