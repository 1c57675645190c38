"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Masking an address is not enough if a nearby name still identifies it, so re-identification risk is
estimated from the corpus, as an attacker would. With p as the fraction of documents, a protected
entity c has information content IC(c) = -log p(c), of which a term t reveals
PMI(c; t) = log p(c | t) / p(c). The ratio PMI / IC is the term's *disclosure*: 0 if it is
independent of c, 1 if it never occurs without c.

Identifiers are protected in the documents that contain them. Protected words, such as diagnoses,
are protected in all documents, including those that only imply them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    lit,
    log,
    map_from_arrays,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from brewlake.llm import arrays
from brewlake.llm.documents import texts_by_id
from brewlake.llm.identifiers import KINDS, Identifier, find_identifiers
from brewlake.llm.joins import KeyFilter, broadcast_if_small, join_groups
from brewlake.llm.tasks import Columns, map_texts, text_strings
from brewlake.operators.frames import create_small_df
from brewlake.sources.scratch import materialize

PROTECTED, TERM = "protected", "term"
SPAN_KINDS = (*KINDS, PROTECTED, TERM)

_MENTION_SCHEMA = "doc_id long, text_key long, entity long, kind string, start int, end int, near array<long>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected words and disclosure thresholds for sanitisation.

    A term co-occurs with an entity if it is within ``reach`` terms of it. A co-occurrence counts
    once it appears in ``min_texts`` distinct texts; most personal addresses appear in only one, and
    a rare surname nearby is enough to identify them. ``broader`` maps a word to a more general one.
    A word with no safe generalisation is replaced by a name, number or word placeholder.
    """

    generalise_at: float = 0.85
    remove_at: float = 0.99
    reach: int = 8
    min_texts: int = 1
    protected_words: Collection[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)


def find_spans(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` to sanitise.

    Each span has ``kind``, ``start``, ``end`` and ``replacement``. Offsets are in code points and
    ``end`` is exclusive. Spans are ordered by ``SPAN_KINDS`` and then by start, and identifiers of
    different kinds may overlap. Disclosure thresholds are inclusive. A null text has no spans. Rows
    with the same id are treated as one document, and rows with a null id are dropped.
    """
    texts = texts_by_id(docs)
    spans = _spans_by_document(texts, policy)
    return texts.join(spans, "doc_id", "left").selectExpr(
        "doc_id", "nvl(spans, array()) AS spans"
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``text`` with all spans from ``find_spans`` replaced."""

    def sanitise_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], list(
            map(_replace_spans, text_strings(chunk), chunk["spans"].to_pylist())
        )

    texts = texts_by_id(docs)
    spans = broadcast_if_small(
        materialize(_spans_by_document(texts, policy)), size("spans")
    )
    return map_texts(
        texts.join(spans, "doc_id", "left"), sanitise_chunk, "doc_id long, text string"
    )


def _spans_by_document(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    mentions = map_texts(
        texts,
        partial(
            _extract_mentions,
            protected=_hash_terms(list(policy.protected_words)),
            reach=policy.reach,
        ),
        _MENTION_SCHEMA,
    )
    mentions = materialize(mentions)
    mention_spans = mentions.selectExpr(
        "doc_id", "kind", "start", "end", "concat('[', upper(kind), ']') AS replacement"
    )
    risky_terms = materialize(_find_risky_terms(texts, mentions, policy))
    spans = mention_spans.unionByName(
        _find_term_spans(texts, mentions, risky_terms, policy)
    )

    kind_rank = array_position(lit(list(SPAN_KINDS)), col("kind"))
    span = struct("kind", "start", "end", "replacement").alias("span")
    sorted_spans = sort_array(collect_list(struct(kind_rank, span)))
    return spans.groupBy("doc_id").agg(sorted_spans["span"].alias("spans"))


def _find_risky_terms(
    texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs whose ``disclosure`` meets the lower threshold."""
    cooccurrences = (
        mentions.withColumn("term", explode("near"))
        .groupBy("entity", "kind", "term", "text_key")
        .agg(countDistinct("doc_id").alias("copies"))
    )
    pairs = cooccurrences.groupBy("entity", "kind", "term")
    pairs = pairs.agg(F.sum("copies").alias("together"), count("*").alias("texts"))
    pairs = materialize(pairs.filter(col("texts") >= policy.min_texts))

    entity_counts = mentions.groupBy("entity").agg(
        countDistinct("doc_id").alias("size")
    )
    count_terms = partial(_document_frequencies, wanted=KeyFilter(pairs, "term"))
    term_counts = map_texts(texts, count_terms, "term long, size long")
    term_counts = term_counts.groupBy("term").agg(F.sum("size").alias("size"))
    pairs = join_groups(pairs, materialize(entity_counts), "entity").withColumnRenamed(
        "size", "holders"
    )
    pairs = join_groups(pairs, materialize(term_counts), "term")

    information_content = log(lit(texts.count()) / col("holders"))
    disclosure = 1 - try_divide(log(col("size") / col("together")), information_content)
    pairs = pairs.select("entity", "kind", "term", disclosure.alias("disclosure"))
    return pairs.filter(
        col("disclosure") >= min(policy.generalise_at, policy.remove_at)
    )


def _find_term_spans(
    texts: DataFrame,
    mentions: DataFrame,
    risky_terms: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return the spans of risky terms in documents where the associated entity is protected.

    Each term is evaluated once per document, regardless of how often it occurs or how many entities
    it co-occurs with. Otherwise an address directory would cross join its words with its addresses.
    """
    occurrences = map_texts(
        texts,
        partial(_find_term_occurrences, wanted=KeyFilter(risky_terms, "term")),
        "doc_id long, term long, start int, end int, form string",
    )
    occurrences = materialize(occurrences)
    doc_entities = mentions.selectExpr("doc_id", "entity", "true AS is_held").distinct()
    risky_occurrences = (
        occurrences.select("doc_id", "term")
        .distinct()
        .join(broadcast_if_small(risky_terms), "term")
        .join(doc_entities, ["doc_id", "entity"], "left")
        .filter(col("is_held") | (col("kind") == PROTECTED))
        .groupBy("doc_id", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .join(occurrences, ["doc_id", "term"])
    )
    generalisation = coalesce(_safe_generalisation(risky_terms, policy.broader), "form")
    replacement = when(col("disclosure") >= policy.remove_at, "").otherwise(
        generalisation
    )
    return risky_occurrences.select(
        "doc_id",
        lit(TERM).alias("kind"),
        "start",
        "end",
        replacement.alias("replacement"),
    )


def _safe_generalisation(risky_terms: DataFrame, broader: Mapping[str, str]) -> Column:
    """Map ``term`` to the nearest broader word that is not itself risky, or null if none exists."""
    if not broader:
        return lit(None)
    words = sorted({*broader, *broader.values()})
    word_hashes = dict(zip(words, _hash_terms(words).view(np.int64).tolist()))
    vocabulary = create_small_df(
        risky_terms.sparkSession,
        list(word_hashes.items()),
        {"name": "string", "term": "long"},
    )
    risky_words = {
        name
        for (name,) in vocabulary.join(risky_terms, "term", "left_semi")
        .select("name")
        .collect()
    }
    replacements = {}
    for word in risky_words:
        path = [word]
        while path[-1] in risky_words and broader.get(path[-1]) not in path:
            path.append(broader.get(path[-1]))
        replacements[word_hashes[word]] = None if path[-1] in risky_words else path[-1]
    lookup = map_from_arrays(
        lit(list(replacements)).cast("array<long>"), lit(list(replacements.values()))
    )
    return try_element_at(lookup, col("term"))


def _hash_terms(words: Sequence[str]) -> np.ndarray:
    terms = arrays.terms(words)
    if (np.diff(terms.bounds) != 1).any():
        raise ValueError(
            "protected and broader words must each be one run of letters and digits"
        )
    return terms.hashes


def _scan(
    chunk: pa.RecordBatch,
) -> tuple[list[str], list[list[Identifier]], arrays.Tokens]:
    """Return the chunk's texts, their identifiers, and the terms outside those identifiers."""
    texts = text_strings(chunk)
    identifiers_by_row = [find_identifiers(text) for text in texts]
    terms = arrays.terms(texts)
    is_masked = np.zeros(len(terms.units), bool)
    for offset, identifiers in zip(terms.offsets, identifiers_by_row):
        for _, start, end, _ in identifiers:
            is_masked[offset + start : offset + end] = True
    unmasked = ~(is_masked[terms.starts] | is_masked[terms.ends - 1])
    return (
        texts,
        identifiers_by_row,
        replace(terms, starts=terms.starts[unmasked], ends=terms.ends[unmasked]),
    )


def _extract_mentions(
    chunk: pa.RecordBatch, protected: np.ndarray, reach: int
) -> Columns:
    texts, identifiers_by_row, terms = _scan(chunk)
    for index in np.flatnonzero(np.isin(terms.hashes, protected)):
        protected_word = Identifier(
            PROTECTED, *terms.spans(index), str(terms.hashes[index])
        )
        identifiers_by_row[terms.rows[index]].append(protected_word)

    mentions, hashes = [], terms.hashes.view(np.int64)
    for row, (doc_id, identifiers) in enumerate(
        zip(chunk["doc_id"].to_pylist(), identifiers_by_row)
    ):
        if not identifiers:
            continue
        row_slice = slice(*terms.bounds[row : row + 2])
        text_key = _hash_text(texts[row])
        starts = terms.starts[row_slice] - terms.offsets[row]
        for kind, start, end, value in identifiers:
            before, after = np.searchsorted(starts, [start, end])
            context = np.union1d(
                hashes[row_slice][max(before - reach, 0) : before],
                hashes[row_slice][after:][:reach],
            )
            mentions.append(
                (
                    doc_id,
                    text_key,
                    _hash_text(f"{kind}:{value}"),
                    kind,
                    start,
                    end,
                    context,
                )
            )
    return list(zip(*mentions)) or [[]] * 7


def _document_frequencies(chunk: pa.RecordBatch, wanted: KeyFilter) -> Columns:
    """Return the chunk's document frequency for each term that passes the ``wanted`` filter."""
    *_, terms = _scan(chunk)
    indices = wanted.passing(terms.hashes)
    keys, _, key_indices = arrays.deduplicate_row_keys(
        terms.rows[indices], terms.hashes[indices]
    )
    return keys.view(np.int64), np.bincount(key_indices)


def _find_term_occurrences(chunk: pa.RecordBatch, wanted: KeyFilter) -> Columns:
    texts, _, terms = _scan(chunk)
    indices = wanted.passing(terms.hashes)
    rows = terms.rows[indices]
    starts, ends = terms.spans(indices)
    placeholders = [
        _placeholder_for(texts[row][start]) for row, start in zip(rows, starts)
    ]
    return (
        chunk["doc_id"].take(rows),
        terms.hashes[indices].view(np.int64),
        starts,
        ends,
        placeholders,
    )


def _placeholder_for(first_char: str) -> str:
    return (
        "[NUMBER]"
        if first_char.isdigit()
        else "[NAME]" if first_char.isupper() else "[WORD]"
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _replace_spans(text: str, spans: list[dict] | None) -> str:
    """Replace the spans in ``text``. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for span in sorted(spans or (), key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], span["replacement"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
