"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton greedily splits a text into the longest phrases that occur in a language's
training text. The phrase count, multiplied by the logarithm of the training text's length,
estimates the cross-entropy. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, row_number, substr, xxhash64

from brewlake.llm import arrays
from brewlake.llm.automaton import SuffixAutomaton
from brewlake.llm.tasks import Columns, map_texts, text_strings

UNDETERMINED = "und"

# Symbol ids: end-of-text padding, word separator, out-of-vocabulary letter, first known letter.
_END, _SPACE, _UNKNOWN, _FIRST_LETTER = range(4)

# Parsing is vectorised across lanes of this many symbols; see ``_count_lane_phrases``.
_LANE_LENGTH = 128
_WARMUP_STEPS = 24

# Per-task cache limit for transition tables. Tables that do not fit are rebuilt on demand.
_TABLE_CACHE_BYTES = 96 * 1024**2

# The prior is worth less than one phrase, and breaks ties in favour of more frequent languages.
_PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class Language:
    """A language's automaton, as (state, symbol, next state) rows, and its share of the labels."""

    name: str
    share: float
    length: int
    edges: np.ndarray

    def transitions(self, width: int) -> np.ndarray:
        """Build the greedy parser's transition table: ``table[state + symbol]`` is the next state.

        A missing edge starts a new phrase and leads to one of ``width`` extra states at the start
        of the table, so that phrases can be counted from the states alone.
        """
        state, symbol, target = self.edges.T
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
        )
        table[width + state, symbol] = (width + target) * width
        table[symbol[state == 0]] = table[width + target[state == 0]]
        return table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """A character-to-symbol lookup table and the trained languages, sorted by name."""

    symbols: np.ndarray
    languages: tuple[Language, ...]

    def spell(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as symbols: lowercase letters, with one space after each letter run."""
        characters, offsets = arrays.casefold_texts(texts, "L")
        symbols = self.symbols.take(characters)
        keep_mask = characters != 0
        keep_mask[1:] |= characters[:-1] != 0
        return [
            symbols[start:end][keep_mask[start:end]] for start, end in pairwise(offsets)
        ]


def fit(
    labelled: DataFrame,
    examples: int = 250,
    excerpt_chars: int = 200,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a bounded sample of rows.

    Up to ``examples`` rows per language are sampled by hash. Each contributes ``excerpt_chars``
    characters starting at a hash-derived offset. Rows with a null language and excerpts with no
    letters are skipped, and excerpts are deduplicated.
    """
    labelled = labelled.select(
        "doc_id", col("lang").cast("string"), col("text").cast("string")
    )
    labelled = labelled.filter("lang IS NOT NULL")
    counts = dict(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )

    start = pmod(
        xxhash64("text"), greatest(F.length("text") - excerpt_chars + 1, lit(1))
    )
    excerpt = substr("text", start.cast("int") + 1, lit(excerpt_chars))
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("doc_id"), "excerpt")
    sample = (
        labelled.select("doc_id", "lang", excerpt.alias("excerpt"))
        .filter(col("excerpt").rlike(r"\p{L}"))
        .select("lang", "excerpt", row_number().over(sample_window).alias("lot"))
        .filter(col("lot") <= examples)
    )
    excerpts = defaultdict(set)
    for name, text, _ in sample.collect():
        excerpts[name].add(text)

    encoder = LanguageModel(
        _build_symbol_table([text for texts in excerpts.values() for text in texts]), ()
    )
    languages = (
        _learn(name, counts[name] / sum(counts.values()), encoder.spell(sorted(texts)))
        for name, texts in sorted(excerpts.items())
    )
    return LanguageModel(
        encoder.symbols, tuple(lang for lang in languages if lang.length)
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``language``, ``score`` (0 to 1) and ``bits_per_symbol`` for each row.

    The full text is parsed. The score is the predicted language's softmax probability, where each
    extra phrase divides a language's weight by e. Ties are broken by label frequency, then by name.
    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is
    empty. Every row gets a result, including rows with a null id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    table_cache: dict[str, np.ndarray] = {}

    def classify_batch(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], *_classify_texts(
            broadcast_model.value, text_strings(chunk), table_cache
        )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_id long, language string, score double, bits_per_symbol double"
    return map_texts(texts, classify_batch, schema)


def phrase_counts(
    model: LanguageModel,
    encoded_texts: Sequence[np.ndarray],
    table_cache: dict[str, np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield one array per language with the phrase count of each encoded text."""
    lane_counts = np.array(
        [len(symbols) // _LANE_LENGTH + 1 for symbols in encoded_texts]
    )
    lane_offsets = np.cumsum(lane_counts) - lane_counts
    lanes = np.full(lane_counts.sum() * _LANE_LENGTH, _END, np.uint8)
    for start, symbols in zip(lane_offsets * _LANE_LENGTH, encoded_texts):
        lanes[start : start + len(symbols)] = symbols
    steps = np.ascontiguousarray(lanes.reshape(-1, _LANE_LENGTH).T)
    padding = lane_counts * _LANE_LENGTH - [len(symbols) for symbols in encoded_texts]

    for language in model.languages:
        table = table_cache.get(language.name)
        if table is None:
            table = language.transitions(int(model.symbols.max()) + 1)
            if (
                sum(entry.nbytes for entry in (table, *table_cache.values()))
                <= _TABLE_CACHE_BYTES
            ):
                table_cache[language.name] = table
        phrases_per_lane = _count_lane_phrases(
            table, steps, (int(model.symbols.max()) + 1) ** 2
        )
        yield np.add.reduceat(phrases_per_lane, lane_offsets) - padding


def _count_lane_phrases(
    table: np.ndarray, steps: np.ndarray, restart_state_limit: int
) -> np.ndarray:
    """Count the phrases that start in each lane, with the same result as a sequential parse.

    Each lane starts in the previous lane's final state. Greedy parses usually converge quickly, so
    that state is predicted from a short warm-up. After a misprediction, parsing falls back to one
    symbol at a time until the states converge, which may never happen for periodic text.
    """

    def parse(states: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.uint8)
        for symbols in rows:
            states = table.take(states + symbols)
            counts += states < restart_state_limit
        return states, counts

    starts = np.zeros(steps.shape[1], np.int32)
    starts[1:], _ = parse(starts[1:], steps[-_WARMUP_STEPS:, :-1])
    ends, counts = parse(starts, steps)
    next_state = memoryview(table)
    for lane in np.flatnonzero(starts[1:] != ends[:-1]) + 1:
        while lane < len(starts) and starts[lane] != ends[lane - 1]:
            symbols, start = steps[:, lane].tolist(), int(ends[lane - 1])
            _, *states = accumulate(
                symbols, lambda acc, x: next_state[acc + x], initial=start
            )
            starts[lane], ends[lane] = start, states[-1]
            counts[lane] = sum(state < restart_state_limit for state in states)
            lane += 1
    return counts.astype(np.int64)


def _classify_texts(
    model: LanguageModel, texts: list[str], table_cache: dict[str, np.ndarray]
) -> Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    encoded_texts = model.spell(texts)
    lengths = np.array([len(symbols) for symbols in encoded_texts])
    phrase_bits = np.array(
        [math.log2(language.length + 1) for language in model.languages]
    )
    bits = (
        np.column_stack(list(phrase_counts(model, encoded_texts, table_cache)))
        * phrase_bits
    )
    costs = bits / phrase_bits.max() - [
        _PRIOR_WEIGHT * lang.share for lang in model.languages
    ]

    predictions = costs.argmin(axis=1)
    is_blank = lengths == 0
    names = np.array([language.name for language in model.languages], object)[
        predictions
    ]
    scores = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    bits_per_symbol = bits[np.arange(len(texts)), predictions] / np.maximum(lengths, 1)
    names[is_blank], scores[is_blank] = UNDETERMINED, 0
    return names, scores, pa.array(bits_per_symbol, mask=is_blank)


def _build_symbol_table(texts: Sequence[str]) -> np.ndarray:
    """Map characters to symbol ids. Beyond 253 letters, rare ones reuse the ids of common ones."""
    counts = np.bincount(arrays.casefold_texts(texts, "L")[0], minlength=2**16)
    counts[0] = 0
    letters = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    symbols = np.full(2**16, _UNKNOWN, np.uint8)
    symbols[0] = _SPACE
    symbols[letters] = _FIRST_LETTER + np.arange(len(letters)) % (256 - _FIRST_LETTER)
    return symbols


def _learn(name: str, share: float, encoded_texts: Sequence[np.ndarray]) -> Language:
    automaton = SuffixAutomaton()
    for symbols in encoded_texts:
        automaton.add(symbols.tolist())
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(automaton.edges)
        for edge in outgoing.items()
    ]
    return Language(
        name, share, sum(map(len, encoded_texts)), np.array(edges, np.int32)
    )
