"""Threshold-based quality rules, compiled into a single expression over the text.

The expression uses only built-in functions, so a whole corpus is evaluated in one scan without a
shuffle. Rows are evaluated independently, including duplicates and rows with a null id.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from brewlake.llm.documents import WHITESPACE_PATTERN, WORD_PATTERN, let, split_words

SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = rf"\A{WHITESPACE_PATTERN}*+[-*•‣◦]{WHITESPACE_PATTERN}"
ELLIPSIS_LINE = rf"(?:\.\.\.|…){WHITESPACE_PATTERN}*+\z"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Measures a rule can check, as (numerator, optional denominator) fields of ``_counts``.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the ``MEASURES``."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )

    def broken(self, counts: Column) -> Column:
        """Return whether the measure is out of bounds, or null if its denominator is zero."""
        numerator, denominator = MEASURES[self.measure]
        value = (
            try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        return ~value.between(self.at_least, self.at_most)


RULES = (
    Rule("words", at_least=50),
    Rule("word_length", at_least=3, at_most=12),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.02),
    Rule("repeated_word_share", at_most=0.5),
    Rule("duplicate_line_share", at_most=0.5),
    Rule("bullet_line_share", at_most=0.9),
    Rule("ellipsis_line_share", at_most=0.5),
    Rule("words_per_line", at_least=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``broken_rules`` and ``kept`` for each row.

    Null text is treated as empty. Ratio rules do not apply to a text with no words, so it can fail
    only on word count. Bounds are inclusive.
    """
    report = docs.select(
        "doc_id", _build_quality_report(rules, stop_words).alias("report")
    )
    passed = size("report.broken_rules") == 0
    return report.select(
        "doc_id", "report.counts.*", "report.broken_rules", passed.alias("kept")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, unchanged."""
    return docs.filter(
        size(_build_quality_report(rules, stop_words)["broken_rules"]) == 0
    )


def _build_quality_report(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def evaluate_rules(counts: Column) -> Column:
        violations = array(*(when(rule.broken(counts), rule.measure) for rule in rules))
        broken_rules = array_compact(violations.cast("array<string>"))
        return struct(counts.alias("counts"), broken_rules.alias("broken_rules"))

    text = coalesce(col("text"), lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        split_words(text),
        lambda tokens: let(
            non_blank_lines, lambda lines: _counts(text, tokens, lines, stop_words)
        ),
    )
    return let(counts, evaluate_rules)


def _counts(
    text: Column, tokens: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    """Build the struct of counts for a text. ``lines`` must exclude lines with no words."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_stop_words": size(F.filter(tokens, lambda word: word.isin(stop_word_forms))),
        "n_repeat_words": _count_repeated_trigram_words(tokens),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as longs, with the hash in the high 32 bits and the position in the
    low 32. Only those that share a hash are then sorted and compared as text, which keeps the count
    exact despite hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def encode_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    codes = transform(sequence(lit(0), size(tokens) - 3), encode_trigram)
    candidates = _keep_duplicates_by_key(codes, lambda code: shiftright(code, 32))
    repeated = _keep_duplicates_by_key(
        transform(candidates, decode_trigram), lambda t: t["text"]
    )
    positions = transform(repeated, lambda t: sequence(t["start"], t["start"] + 2))
    return when(size(tokens) > 3, size(array_distinct(flatten(positions)))).otherwise(0)


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The values must sort in key order."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(get(sorted_values, index - 1)))
            | (key(value) == key(get(sorted_values, index + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
