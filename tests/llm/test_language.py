"""Tests for cross-parsing against a greedy reference parser, and language detection edge cases."""

from __future__ import annotations

import random

import pytest

from brewlake.llm import language
from tests.llm.support import make_corpus, documents
from tests.support import collect_sorted_rows

LABELLED_TEXTS = {
    "en": "the quick brown fox jumps over the lazy dog while the other dogs are sleeping there",
    "de": "der schnelle braune Fuchs springt über den faulen Hund während die anderen schlafen",
    "ru": "быстрая бурая лиса прыгает через ленивую собаку пока другие собаки спят",
    "zh": "".join(map(chr, range(0x4E00, 0x4F40))),
}


def fit_language_model(spark, labelled_texts, **fit_kwargs):
    rows = [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(labelled_texts)]
    return language.fit(documents(spark, rows, "lang string"), **fit_kwargs)


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def test_phrase_counts_match_greedy_parse_across_lane_boundaries(spark):
    rng = random.Random(1)
    references = {
        "noise": "".join(rng.choices("abc ", k=190)),
        "periodic": "ab" * 37 + "a",
    }
    model = fit_language_model(spark, references.items())
    texts = [
        "".join(rng.choices("abcd ", k=size)) for size in (0, 1, 127, 128, 129, 3_000)
    ]
    encoded_texts = model.spell(
        [*texts, "ab" * 2_000, "a" * 127, references["noise"] * 9]
    )
    for counts, reference in zip(
        language.phrase_counts(model, encoded_texts, {}), references.values()
    ):
        (encoded_reference,) = model.spell([reference])
        assert counts.tolist() == [
            reference_phrase_count(encoded.tobytes(), encoded_reference.tobytes())
            for encoded in encoded_texts
        ]


def test_parses_long_text_in_linear_time_when_lanes_never_synchronise(spark):
    model = fit_language_model(spark, [("periodic", "ab" * 37)])
    (counts,) = language.phrase_counts(model, model.spell(["ab" * 37 * 40_000]), {})
    assert counts.tolist() == [40_000]


def test_detection_uses_full_text_and_is_undetermined_without_letters(spark):
    model = fit_language_model(
        spark,
        [*LABELLED_TEXTS.items(), (None, "unlabelled"), ("xx", "123"), ("en", None)],
    )
    texts = [
        "THE DOGS, over there!",
        "während der Hund",
        "другие спят",
        LABELLED_TEXTS["zh"][130:150],
    ]
    texts += [
        "the lazy dog " * 500 + "den faulen Hund " * 20_000,
        None,
        "",
        "12 + 3 😀",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[2])]
    predictions = collect_sorted_rows(
        language.detect_language(documents(spark, rows), model),
        "doc_id",
        "language",
        "score",
    )
    assert [
        lang for _, lang, _ in predictions
    ] == "ru en en de ru zh de und und und".split()
    assert all(
        0.9 < score <= 1 if lang != "und" else score == 0
        for _, lang, score in predictions
    )


def test_breaks_ties_by_language_frequency_then_order(spark):
    model = fit_language_model(
        spark, [(lang, "same text") for lang in ("a", "b", "b", "c", "c")]
    )
    ((lang, score),) = collect_sorted_rows(
        language.detect_language(make_corpus(spark, ["same"]), model),
        "language",
        "score",
    )
    assert lang == "b" and score == pytest.approx(1 / 3, abs=0.02)


def test_fit_enforces_sample_size_and_language_limits(spark):
    labelled_texts = [("en", f"{'word ' * 50}{chr(97 + n)}" * 9) for n in range(20)]
    (language_profile,) = fit_language_model(
        spark, labelled_texts, examples=3, excerpt_chars=40
    ).languages
    assert 0 < language_profile.length <= 3 * 41
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_model(spark, LABELLED_TEXTS.items(), max_languages=3)


def test_handles_empty_training_data_and_empty_input(spark):
    predictions_df = language.detect_language(
        make_corpus(spark, ["text"]), fit_language_model(spark, [])
    )
    assert collect_sorted_rows(predictions_df) == [(0, "und", 0.0, None)]
    assert (
        collect_sorted_rows(
            language.detect_language(
                make_corpus(spark, []),
                fit_language_model(spark, LABELLED_TEXTS.items()),
            )
        )
        == []
    )
