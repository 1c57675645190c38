"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards of bounded
size, so all shards have the same length distribution, and each shard is packed in one task.
Sharding costs at most one underfilled sequence per shard of several thousand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from brewlake.llm import arrays
from brewlake.llm.joins import join_groups
from brewlake.llm.tasks import Columns, map_groups, map_texts, text_bytes
from brewlake.llm.tokenising import encoder_for
from brewlake.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096

# A piece with more copies than this is treated as a hot key and spread across shards.
_MAX_COPIES = 16


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``
    and ``ids`` (little-endian unsigned 32-bit integers).

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1.
    Every row is encoded, including rows with a null id and duplicates, because a mix repeats
    documents on purpose. The tokenizer defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR``
    directory; executors do not need access to the file.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    return map_texts(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")),
        partial(
            _tokenise_chunk, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, keeping all other columns.

    Ties on length are broken by ``doc_id`` and ``piece``. The result is independent of the input
    partitioning, unless a piece has so many copies that they must be spread across shards.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return map_groups(
        _assign_shards(pieces, shard_pieces),
        ["shard"],
        partial(_pack_shard, capacity=capacity),
        f"{pieces.schema.toNullable().toDDL()}, sequence_id long, offset long",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack ``lengths`` into bins and yield the lengths in each bin.

    Each bin is filled greedily with the longest piece that fits. Its smallest piece is then swapped
    for the best-fitting pair of unpacked pieces, if that leaves less unused capacity.
    """
    pool = _LengthPool(capacity)
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        pool.add(length)
    while pool:
        bin_lengths, remaining = [], capacity
        while length := pool.longest(remaining):
            bin_lengths.append(pool.take(length))
            remaining -= length
        if len(bin_lengths) > 1 and (
            pair := pool.best_pair(bin_lengths[-1] + 1, bin_lengths[-1] + remaining)
        ):
            pool.add(bin_lengths.pop())
            bin_lengths += map(pool.take, pair)
        yield bin_lengths


class _LengthPool:
    """Multiset of unpacked lengths. Uses a bitset and its reverse to find pairs with a given sum."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        self._present = self._mirrored = 0

    def __bool__(self) -> bool:
        return self._present != 0

    def add(self, length: int) -> None:
        self._counts[length] += 1
        if self._counts[length] == 1:
            self._flip(length)

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if self._counts[length] == 0:
            self._flip(length)
        return length

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return _highest_bit(self._present, max_length)

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the pair with the largest sum within the bounds, or None if there is none.

        Ties go to the most balanced pair, which saves short pieces for later bins.
        """
        shortest = self._capacity + 1 - self._mirrored.bit_length()
        for total in range(max_total, max(min_total, 2 * shortest) - 1, -1):
            pair_bits = self._present & self._mirrored >> (self._capacity - total)
            max_shorter = (
                total // 2 if self._counts[total // 2] > 1 else (total - 1) // 2
            )
            if shorter := _highest_bit(pair_bits, max_shorter):
                return total - shorter, shorter
        return None

    def _flip(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _highest_bit(bits: int, max_index: int) -> int:
    return max((bits & ((2 << max_index) - 1)).bit_length() - 1, 0)


def _tokenise_chunk(
    chunk: pa.RecordBatch, definition: Broadcast, capacity: int, end_id: int
) -> Columns:
    ids, sizes = encoder_for(definition.value).encode(text_bytes(chunk))
    ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
    piece_counts = -(-sizes // capacity)
    rows = np.repeat(np.arange(len(chunk)), piece_counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[rows] - piece_indices * capacity, capacity)
    piece_bytes = [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])]
    return (
        chunk["doc_id"].take(rows),
        piece_indices,
        piece_indices * capacity,
        lengths,
        piece_bytes,
    )


def _assign_shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Return each piece as a ``row`` struct with a ``shard`` based on its key, salting hot keys."""
    # Materialize the salts so that a retried task assigns its pieces to the same shards.
    keyed_pieces = materialize(
        pieces.select(
            struct("*").alias("row"),
            xxhash64("doc_id", "piece", "length").alias("key"),
            xxhash64(monotonically_increasing_id()).alias("place"),
        )
    )
    key_counts = keyed_pieces.groupBy("key").agg(count("*").alias("size"))
    hot_keys = materialize(key_counts.filter(col("size") > _MAX_COPIES))
    num_shards = keyed_pieces.count() // shard_pieces + 1
    return join_groups(keyed_pieces, hot_keys, "key", "left").selectExpr(
        "row", f"pmod(if(size IS NULL, key, place), {num_shards}) AS shard"
    )


def _pack_shard(shard: pa.Table, capacity: int) -> Columns:
    pieces = pa.Table.from_struct_array(shard["row"])
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    bins = list(best_two_fit(pieces["length"].to_pylist(), capacity))
    lengths = np.concatenate(bins)
    bin_indices = np.repeat(
        np.arange(len(bins)), [len(bin_lengths) for bin_lengths in bins]
    )
    offsets = np.concatenate([np.cumsum(bin_lengths) for bin_lengths in bins]) - lengths
    # Sort the bin slots by length to align them with the sorted pieces.
    slot_order = np.argsort(lengths, kind="stable")
    first_id = shard["shard"][0].as_py() << 32
    return *pieces.columns, first_id + bin_indices[slot_order], offsets[slot_order]
