"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size count key label start end row spans kept hash block index offset weight report lot a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é 😀  x\x00y\x85z",
    "x" * 70_000,
)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of ID, text, ``extra_schema`` and conflicting columns."""
    docs = table(
        spark, f"doc_id bigint; text string{extra_schema and '; '}{extra_schema}", rows
    ).repartition(3)
    return docs.select(
        "*", *(lit("in the way").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    """Generate ``count`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
