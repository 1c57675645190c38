"""Toxicity scoring with k-nearest neighbours under TF-IDF cosine similarity.

With the full vocabulary, neighbours would match on topic rather than tone, so the vectors use only
terms associated with the toxic label: words, and word prefixes as stems. An exact search finds the
nearest labelled examples, which cast similarity-weighted votes. A logistic model fitted on
cross-validated votes calibrates the result to a probability. Cosine similarity cannot distinguish
one isolated term from a text full of them, so the model also takes the terms' share of the text as
a feature, with a weight learned from the labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    log,
    transform,
    when,
    xxhash64,
)

from brewlake.llm import arrays
from brewlake.llm.block_max import BlockMaxIndex
from brewlake.llm.documents import texts_by_id
from brewlake.llm.near_duplicates import shingle_sets
from brewlake.llm.tasks import Columns, map_texts, text_bytes, text_strings
from brewlake.operators.frames import with_pushdown_barrier, deduplicate_by_key
from brewlake.sources.scratch import materialize

_NUM_FOLDS = 5
_STEM_LENGTHS = (3, 5)

# Weight of a constant "not toxic" prior vote, which limits the influence of distant neighbours.
_ABSTENTION_WEIGHT = 1.0

# Out-of-vocabulary words dilute a text's vector by this weight times the fourth root of its length.
# Length is clipped to between a paragraph and a page, so padding cannot hide a toxic passage.
_BACKGROUND_WEIGHT = 5.0
_LENGTHS = (50, 500)

_EXAMPLE_SCHEMA = "doc_id long, label int, lot long"


class TermCounts(NamedTuple):
    """Sparse (row, term, count) entries sorted by row, plus the total word count of each row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` documents and ``max_terms`` terms are indexed.

    A term is selected if its G statistic for association with toxicity reaches ``min_evidence``
    and it occurs at least ``min_lift`` times as often in toxic texts as in others.
    """

    neighbours: int = 10
    max_examples: int = 40_000
    max_terms: int = 2_000
    min_evidence: float = 15.0
    min_lift: float = 8.0


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the selected terms. A term's id is its index in ``keys``."""

    keys: np.ndarray

    def count(self, chunk: pa.RecordBatch) -> TermCounts:
        """Count terms per text. A lookup table on the low hash bits filters out most words early."""
        rows, keys, lengths = _extract_terms(chunk)
        prefilter = np.zeros(2**16, bool)
        prefilter[self.keys.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[keys.astype(np.uint16)])
        terms = np.searchsorted(self.keys, keys[candidates])
        is_known = self.keys.take(terms, mode="clip") == keys[candidates]
        packed_pairs = rows[candidates[is_known]] << 32 | terms[is_known]
        packed_pairs, counts = np.unique(packed_pairs, return_counts=True)
        return TermCounts(*np.divmod(packed_pairs, 2**32), counts, lengths)


class ExampleIndex:
    """Labelled documents indexed by their TF-IDF vectors. Terms with an IDF of 0 are ignored."""

    def __init__(self, table: pa.Table, idf: np.ndarray, neighbours: int):
        self._idf, self._neighbours = idf, neighbours
        rows, terms, weights, _ = self._vectors(_counts(table))
        # Cluster examples by their highest-weighted term to keep the block upper bounds tight.
        top_terms = np.full(len(table), len(idf))
        by_weight = np.argsort(weights, kind="stable")
        top_terms[rows[by_weight]] = terms[by_weight]
        order = np.lexsort((table["lot"].to_numpy(), top_terms))
        self._ids = table["doc_id"].to_numpy()[order]
        self._labels = table["label"].to_numpy()[order]
        self._index = BlockMaxIndex(np.argsort(order)[rows], terms, weights)

    def poll(self, term_counts: TermCounts) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's calibration features and its neighbours as (id, label, cosine)."""
        rows, terms, weights, norms = self._vectors(term_counts)
        votes = np.zeros(len(norms))
        evidence = [[]] * len(norms)
        for row, start, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            row_slice = slice(start, start + count)
            nearest, cosines = self._index.nearest(
                terms[row_slice], weights[row_slice], self._neighbours
            )
            ids = self._ids[nearest]
            labels = self._labels[nearest]
            votes[row] = cosines**2 @ labels / (cosines @ cosines + _ABSTENTION_WEIGHT)
            evidence[row] = list(zip(ids.tolist(), labels.tolist(), cosines.tolist()))
        term_share = norms / np.hypot(
            norms, _BACKGROUND_WEIGHT * term_counts.lengths.clip(*_LENGTHS) ** 0.25
        )
        return (
            np.column_stack([np.ones(len(votes)), votes, np.sqrt(votes) * term_share]),
            evidence,
        )

    def _vectors(self, term_counts: TermCounts) -> list[np.ndarray]:
        """Return L2-normalised TF-IDF entries (row, term, weight) and each row's original norm."""
        weights = (1 + np.log(term_counts.counts)) * self._idf[term_counts.terms]
        rows, terms, weights = (
            values[weights > 0]
            for values in (term_counts.rows, term_counts.terms, weights)
        )
        norms = np.sqrt(np.bincount(rows, weights**2, len(term_counts.lengths)))
        return [rows, terms, weights / norms[rows], norms]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the vocabulary, the example index and the calibration coefficients."""

    vocabulary: Vocabulary
    examples: ExampleIndex
    calibration: np.ndarray


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``). IDF is computed over all of ``docs``.

    Examples are sampled by a hash of their id. Null labels and labels without a matching document
    are ignored, and a document with multiple labels takes the maximum. Exact duplicates and most
    near-duplicates count once; otherwise the rare words of a heavily copied text would look toxic.
    """
    texts = texts_by_id(docs)
    sample = materialize(_sample_examples(texts, labels, config.max_examples))
    selected_terms = _select_terms(sample, config).toArrow().sort_by("key")
    vocabulary = Vocabulary(selected_terms["key"].to_numpy())

    doc_freqs = map_texts(
        texts, partial(_doc_freqs, vocabulary=vocabulary), "term long, n long"
    )
    doc_freqs = (
        doc_freqs.groupBy("term").agg(F.sum("n").alias("n")).toArrow().sort_by("term")
    )
    idf = 1 + np.log((1 + texts.count()) / (1 + doc_freqs["n"].to_numpy()))

    schema = f"{_EXAMPLE_SCHEMA}, terms array<int>, counts array<int>, length long"
    table = map_texts(
        sample, partial(_build_example_rows, vocabulary=vocabulary), schema
    ).toArrow()
    table = table.sort_by("doc_id")
    is_used = np.array(selected_terms["is_used"].to_pylist(), bool).reshape(
        -1, _NUM_FOLDS + 1
    )
    features = np.zeros((len(table), 3))
    folds = table["lot"].to_numpy() % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        train_index = ExampleIndex(
            table.filter(folds != fold), idf * is_used[:, fold], config.neighbours
        )
        features[folds == fold], _ = train_index.poll(
            _counts(table.filter(folds == fold))
        )
    examples = ExampleIndex(table, idf * is_used[:, _NUM_FOLDS], config.neighbours)
    return ToxicityModel(
        vocabulary, examples, _calibrate(features, table["label"].to_numpy())
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``score`` and nearest neighbours as ``evidence``.

    The score estimates the probability of label 1. A text that is null, empty or has no vocabulary
    terms gets no evidence and the minimum score. Ties between neighbours are broken
    deterministically. Every row is scored, including those with a null id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")),
        lambda chunk: _score_chunk(chunk, broadcast_model.value),
        "doc_id long, score double, evidence array<struct<doc_id long, toxic int, cosine double>>",
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    def with_min_shingle(chunk: pa.RecordBatch) -> Columns:
        doc_shingles = shingle_sets(text_bytes(chunk), width=5)
        return *chunk.columns, [shingles[:1].tobytes() for shingles in doc_shingles]

    labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(expr("int(max(toxic) > 0) AS label"))
    labels = labels.join(texts, "doc_id", "left_semi").withColumn(
        "lot", xxhash64("doc_id")
    )
    sample = texts.join(broadcast(labels.orderBy("lot").limit(max_examples)), "doc_id")
    sample = sample.select("doc_id", "label", "lot", "text")
    sample = map_texts(
        sample, with_min_shingle, f"{_EXAMPLE_SCHEMA}, text string, kin binary"
    )
    return deduplicate_by_key(sample, ["kin", "label"], "lot").drop("kin")


def _select_terms(sample: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return each top term's ``key`` and ``is_used`` flags: per held-out fold, then for all data."""
    count_cols = [f"n{label}_{fold}" for label in (0, 1) for fold in range(_NUM_FOLDS)]
    label_fold_key = expr(f"concat('n', label, '_', pmod(lot, {_NUM_FOLDS}))")
    totals = dict(sample.groupBy(label_fold_key).count().collect())
    counts = map_texts(
        sample,
        _doc_freqs_by_label_and_fold,
        "key long, " + " int, ".join(count_cols) + " int",
    )
    counts = counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    def score_terms(held_out_fold: int) -> Column:
        train_cols = [
            [f"n{label}_{n}" for n in range(_NUM_FOLDS) if n != held_out_fold]
            for label in (0, 1)
        ]
        doc_freqs = (expr(f"double({' + '.join(names)})") for names in train_cols)
        class_totals = (
            lit(float(sum(totals.get(name, 0) for name in names)))
            for names in train_cols
        )
        return _g_statistic(*doc_freqs, *class_totals, config.min_lift)

    counts = counts.filter(f"{' + '.join(count_cols[_NUM_FOLDS:])} > 1")
    counts = counts.select(
        "key", array(*map(score_terms, range(_NUM_FOLDS + 1))).alias("g")
    )
    return (
        with_pushdown_barrier(counts, ["g"])
        .filter(array_max("g") >= config.min_evidence)
        .orderBy(array_max("g").desc(), "key")
        .limit(config.max_terms)
        .select(
            "key", transform("g", lambda g: g >= config.min_evidence).alias("is_used")
        )
    )


def _g_statistic(
    clean_freq: Column,
    toxic_freq: Column,
    n_clean: Column,
    n_toxic: Column,
    min_lift: float,
) -> Column:
    """Return a term's G statistic from per-class document frequencies, or 0 below ``min_lift``."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    cells = sum_xlogx(
        clean_freq,
        toxic_freq,
        n_clean - clean_freq,
        n_toxic - toxic_freq,
        n_clean + n_toxic,
    )
    margins = sum_xlogx(
        n_clean,
        n_toxic,
        clean_freq + toxic_freq,
        n_clean + n_toxic - clean_freq - toxic_freq,
    )
    return when(
        toxic_freq * n_clean >= min_lift * clean_freq * n_toxic, 2 * (cells - margins)
    ).otherwise(0.0)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling by Newton's method. Smoothed targets avoid divergence on separable data."""
    positives = labels.sum()
    ridge = 1e-3 * np.eye(features.shape[1])
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    coefs = np.zeros(features.shape[1])
    for _ in range(200):
        probs = _logistic(features @ coefs)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(hessian, features.T @ (targets - probs) - ridge @ coefs)
        coefs += step / max(np.abs(step).max(), 1)
    return coefs


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_terms(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each row."""
    words = arrays.terms(text_strings(chunk))
    rows, keys = [words.rows], [words.hashes]
    for stem_length in _STEM_LENGTHS:
        long_words = np.flatnonzero(words.ends - words.starts > stem_length)
        rows.append(words.rows[long_words])
        keys.append(
            ~words.hashes_of(
                words.starts[long_words], np.full(len(long_words), stem_length)
            )
        )
    return (
        np.concatenate(rows),
        np.concatenate(keys).view(np.int64),
        np.diff(words.bounds),
    )


def _doc_freqs_by_label_and_fold(chunk: pa.RecordBatch) -> Columns:
    """Return each term's document frequency per label and fold."""
    keys, rows, terms = arrays.deduplicate_row_keys(*_extract_terms(chunk)[:2])
    label_fold_ids = (
        chunk["label"].to_numpy() * _NUM_FOLDS + chunk["lot"].to_numpy() % _NUM_FOLDS
    )
    counts = np.bincount(
        label_fold_ids[rows] * len(keys) + terms, minlength=2 * _NUM_FOLDS * len(keys)
    )
    return keys, *counts.reshape(2 * _NUM_FOLDS, len(keys))


def _doc_freqs(chunk: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    return np.unique(vocabulary.count(chunk).terms, return_counts=True)


def _build_example_rows(chunk: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    rows, terms, counts, lengths = vocabulary.count(chunk)
    offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (terms, counts)
    )
    return chunk["doc_id"], chunk["label"], chunk["lot"], *list_arrays, lengths


def _counts(examples: pa.Table) -> TermCounts:
    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    rows = np.repeat(np.arange(len(examples)), terms.value_lengths())
    columns = terms.flatten(), counts.flatten(), examples["length"]
    return TermCounts(rows, *(column.to_numpy() for column in columns))


def _score_chunk(chunk: pa.RecordBatch, model: ToxicityModel) -> Columns:
    features, evidence = model.examples.poll(model.vocabulary.count(chunk))
    logits = np.maximum(features @ model.calibration, model.calibration[0])
    return chunk["doc_id"], _logistic(logits), evidence
