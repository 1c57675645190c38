"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from brewlake.llm.identifiers import find_identifiers
from brewlake.llm.sanitising import SanitisationPolicy, find_spans, sanitise
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, documents
from tests.support import collect_sorted_rows


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.+- (é٣",
    "a@b.c",
    "0",
    "10.",
    "255",
    "256",
    "1.2.3",
    "4111",
    "0000000000000",
    "+49 30",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_pii_spans(text)


def test_long_character_runs_take_linear_time():
    assert find_identifiers(f"@ {'a' * 10**6} {'1' * 10**6} 1.1.1.{'9' * 10**5}") == []


def test_spans_use_code_point_offsets_and_are_ordered_by_kind(spark):
    text = "😀 +49 30 1234567 or 10.0.0.256, 10.0.0.1 a@example.org 4111-1111-1111-1111"
    spans_df = find_spans(make_corpus(spark, [text, "or 10 0 256"]))
    assert collect_sorted_rows(
        spans_df, "doc_id", "spans.kind", "spans.start", "spans.end"
    ) == [
        (0, ["email", "ip", "card", "phone"], [41, 32, 55, 2], [54, 40, 74, 16]),
        (1, [], [], []),
    ]


def test_redacts_or_generalises_quasi_identifiers_and_preserves_clean_texts(
    spark, either_plan
):
    texts = [
        "write to Quill Marsh at qm@example.org today, says QUILL",
        "to Quill Marsh: QM@example.org",
        "the Marsh is wet today",
        *(f"write to us at number {n} today, says the clerk" for n in range(97)),
    ]
    # "Quill" always co-occurs with the email address; "Marsh" does in two of its three documents.
    disclosure_risk = 1 - math.log(3 / 2) / math.log(100 / 2)
    sanitised_texts = dict(
        collect_sorted_rows(
            sanitise(
                make_corpus(spark, texts),
                SanitisationPolicy(generalise_at=disclosure_risk - 1e-9),
            )
        )
    )
    assert sanitised_texts[0] == "write to  [NAME] at [EMAIL] today, says "
    assert sanitised_texts[1] == "to  [NAME]: [EMAIL]"
    assert [sanitised_texts[doc_id] for doc_id in range(2, 100)] == texts[2:]
    lenient_df = sanitise(
        make_corpus(spark, texts),
        SanitisationPolicy(generalise_at=disclosure_risk + 1e-9),
    )
    assert dict(collect_sorted_rows(lenient_df))[1] == "to  Marsh: [EMAIL]"


def test_terms_correlated_with_protected_word_are_generalised_until_safe(spark):
    texts = [f"case {n} has Blight and takes zolpra , an antifungal" for n in range(4)]
    texts += [
        "someone takes zolpra",
        *(f"case {n % 4} has an apple and takes it" for n in range(95)),
    ]
    hypernyms = {"zolpra": "antifungal", "antifungal": "medicine"}
    sanitised_df = sanitise(
        make_corpus(spark, texts),
        SanitisationPolicy(protected_words=["blight"], broader=hypernyms),
    )
    assert collect_sorted_rows(sanitised_df.filter("doc_id IN (0, 4, 5)")) == [
        (0, "case 0 has [PROTECTED] and takes medicine , an "),
        (4, "someone takes medicine"),
        (5, texts[5]),
    ]


def test_duplicate_texts_count_once_towards_min_texts(spark):
    docs_df = make_corpus(spark, ["Quill q@example.org"] * 3 + ["other"] * 5)
    actual = set(
        collect_sorted_rows(sanitise(docs_df, SanitisationPolicy(min_texts=2)), "text")
    )
    assert actual == {("Quill [EMAIL]",), ("other",)}


def test_long_email_list_takes_linear_time(spark):
    text = " ".join(f"mail u{n}@example.org" for n in range(30_000))
    sanitised_df = sanitise(make_corpus(spark, [text, "other"]))
    assert collect_sorted_rows(sanitised_df) == [
        (0, " ".join([" [EMAIL]"] * 30_000)),
        (1, "other"),
    ]


def test_handles_overlapping_spans_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, "a@10.0.0.1 !")] * 2,
        (None, "b@example.org"),
    ]
    expected = [
        *((n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (9, "[EMAIL] !"),
    ]
    assert collect_sorted_rows(sanitise(documents(spark, rows))) == expected
    assert collect_sorted_rows(find_spans(make_corpus(spark, []))) == []
