"""Near-duplicate detection: connected components of documents with similar word shingle sets.

1. Compute a SetSketch for each document, and deduplicate documents with identical shingle sets.
2. Bucket documents by LSH bands of their registers, and group overlapping buckets into
   *neighbourhoods*.
3. Process each *tile*, a bounded subset of a neighbourhood, in one task. The task estimates
   similarities by likelihood, verifies candidates on the full sets, and emits one edge per document.
   It skips documents that are already connected, so a group of duplicates takes linear time.
4. If a multi-tile neighbourhood still has several components (e.g. pages sharing a long footer),
   regroup it with exact prefix filtering on the rarest shingles. Groups that are still too large
   are split into blocks and compared pairwise.

No task has to hold a whole group, no step enumerates its pairs, and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from brewlake.llm import arrays, setsketch
from brewlake.llm.components import connected_components
from brewlake.llm.documents import texts_by_id
from brewlake.llm.joins import BROADCAST_ROWS, broadcast_if_small, join_groups
from brewlake.llm.tasks import Columns, map_groups, map_texts, text_bytes
from brewlake.sources.scratch import materialize

# Minimum weight of a document, in shingles. This bounds the number of documents per tile.
_MIN_DOC_WEIGHT = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``miss`` is the false negative rate for a pair exactly at the threshold. It applies separately
    to LSH banding and to the similarity estimate. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-6
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.tile_shingles) < 1
        ):
            raise ValueError(f"{self} has a value out of range")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased shingles meets the
    threshold. Each component is identified by its smallest document id, and that document is kept.
    A text shorter than a shingle counts as one shingle. Null texts and texts with no words are never
    linked. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    texts = texts_by_id(docs)
    sketches = map_texts(
        texts,
        partial(_compute_sketches, width=search.shingle_words),
        "doc_id long, n_shingles long, set_key binary, registers binary",
    )
    sketches = materialize(sketches)
    duplicates = sketches.filter("n_shingles > 0").groupBy("set_key")
    duplicates = duplicates.agg(
        expr("min(doc_id) first_id"), expr("count(*) size")
    ).filter("size > 1")
    sketches = join_groups(sketches, materialize(duplicates), "set_key", "left")
    sketches = sketches.withColumn("first_id", coalesce("first_id", "doc_id"))

    distinct_sketches = sketches.filter("n_shingles > 0 AND doc_id = first_id")
    edges = _find_verified_edges(distinct_sketches, texts, search)
    components = connected_components(
        edges.union(sketches.select("doc_id", "first_id"))
    )
    return sketches.join(broadcast_if_small(components), "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = arrays.tokenise_words([text.lower() for text in texts])
    shingle_hashes = arrays.rolling_hashes(words.hashes, width)
    return [
        (
            arrays.sorted_unique(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else arrays.rolling_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _find_verified_edges(
    sketches: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return enough verified edges (``doc_id``, ``other_id``) to span every component."""
    width = setsketch.band_width(search.threshold, search.miss)
    bands = [
        xxhash64(lit(start), substring("registers", start + 1, width))
        for start in range(0, setsketch.REGISTERS - width + 1, width)
    ]
    keyed = sketches.withColumns(
        {"label": col("doc_id"), "key": explode(array(*bands))}
    )
    keyed = keyed.select("doc_id", "n_shingles", "label", "key")
    members = materialize(
        _build_intra_block_tiles(_build_neighbourhoods(keyed), search)
    )
    edges = _compare(members, texts, search)
    oversized = members.filter("blocks > 1")
    if oversized.isEmpty():
        return edges

    components = connected_components(edges)
    oversized = oversized.join(broadcast_if_small(components), "doc_id", "left")
    oversized = oversized.withColumn("label", coalesce("component_id", "doc_id"))
    unresolved = join_groups(
        oversized, materialize(_find_mixed_label_keys(oversized, "hub")), "hub"
    )
    unresolved = materialize(
        unresolved.select("doc_id", "n_shingles", "label").distinct()
    )
    known_edges = components.withColumnRenamed("component_id", "other_id")
    if unresolved.isEmpty():
        return known_edges
    members = _build_neighbourhoods(_prefix_filter_keys(unresolved, texts, search))
    return known_edges.union(
        _compare(materialize(_build_cross_block_tiles(members, search)), texts, search)
    )


def _find_mixed_label_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys with more than one distinct ``label``, with their smallest id and row count."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("size"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    return groups.filter("mixed").drop("mixed")


def _build_neighbourhoods(keyed: DataFrame) -> DataFrame:
    """Group documents by ``hub``, so that any two sharing a ``key`` also share a hub.

    A bucket's hub is the smallest id that shares any bucket with its first document. This merges
    most of the dozens of buckets in a duplicate group, so its texts are shuffled only once.
    """
    members = materialize(
        join_groups(
            keyed, materialize(_find_mixed_label_keys(keyed, "key")), "key"
        ).drop("key")
    )
    total_bucket_size = expr("sum(if(doc_id = first_id, size, 0)) size")
    hubs = (
        members.groupBy("doc_id")
        .agg(F.min("first_id").alias("hub"), total_bucket_size)
        .filter("size > 0")
    )
    members = members.drop("size")
    members = join_groups(
        members, materialize(hubs.withColumnRenamed("doc_id", "first_id")), "first_id"
    )
    return materialize(
        members.select("hub", "doc_id", "n_shingles", "label").distinct()
    )


def _build_intra_block_tiles(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Hash each neighbourhood into blocks, replicating its first document to connect them."""
    hubs = members.groupBy("hub").agg(
        F.min("doc_id").alias("first_id"), F.sum(_doc_weight()).alias("size")
    )
    large_hubs = materialize(hubs.filter(col("size") > search.tile_shingles))
    hashed_block = array(pmod(xxhash64("hub", "doc_id"), "blocks"))
    all_blocks = when(col("doc_id") == col("first_id"), expr("sequence(0, blocks - 1)"))
    return (
        join_groups(members, large_hubs, "hub", "left")
        .withColumn("blocks", expr(f"ceil(nvl(size, 1) / {search.tile_shingles})"))
        .withColumn("block", explode(coalesce(all_blocks, hashed_block)))
        .selectExpr(
            *members.columns, "blocks", "block", "block AS low", "block AS high"
        )
    )


def _build_cross_block_tiles(members: DataFrame, search: SearchConfig) -> DataFrame:
    """Build tiles covering every pair of differently labelled documents in a neighbourhood.

    The label with the largest weight gets dedicated blocks, which need no comparison to each other.
    """
    label_weights = members.groupBy("hub", "label").agg(
        F.sum(_doc_weight()).alias("weight")
    )
    hubs = label_weights.groupBy("hub").agg(
        expr("max(struct(weight, label)).label main"),
        expr(f"ceil(max(weight) / {search.tile_shingles}) main_blocks"),
        expr(f"ceil((sum(weight) - max(weight)) / {search.tile_shingles}) blocks"),
        expr("sum(weight) size"),
    )
    large_hubs = materialize(hubs.filter(col("size") > search.tile_shingles))
    block = """CASE WHEN size IS NULL THEN 0
        WHEN label = main THEN blocks + pmod(xxhash64(doc_id), main_blocks)
        ELSE pmod(xxhash64(doc_id), blocks) END"""
    num_tiles = "nvl(blocks + if(label = main, 0, main_blocks), 1)"
    return (
        join_groups(members, large_hubs, "hub", "left")
        .selectExpr(
            "hub",
            "doc_id",
            "label",
            f"{block} block",
            f"explode(sequence(0, {num_tiles} - 1)) met",
        )
        .selectExpr(
            "* EXCEPT (met)", "least(block, met) low", "greatest(block, met) high"
        )
    )


def _doc_weight() -> Column:
    return greatest("n_shingles", lit(_MIN_DOC_WEIGHT))


def _prefix_filter_keys(
    members: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Emit enough of each document's rarest shingles as ``key`` that similar documents share one.

    A set of size n shares at least threshold * n elements with any similar set. Under a global
    ordering, the first shared element is therefore among the first n - threshold * n + 1 of both.
    Any ordering is correct, so only a bounded number of the most frequent shingles is broadcast.
    """

    def count_shingles(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(text_bytes(chunk), search.shingle_words)
        return np.unique(np.concatenate(sets).view(np.int64), return_counts=True)

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        (keys, counts), (numerator, denominator) = broadcast_counts.value, search.ratio
        start, end = (
            np.searchsorted(keys, shingles, side) for side in ("left", "right")
        )
        order = np.argsort(counts[start] * (end - start), kind="stable")
        return shingles[
            order[: len(shingles) * (denominator - numerator) // denominator + 1]
        ]

    def extract_prefixes(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets(text_bytes(chunk), search.shingle_words)
        return *chunk.drop_columns("text").columns, [
            select_prefix(s.view(np.int64)) for s in sets
        ]

    rows = materialize(texts.join(broadcast_if_small(members), "doc_id"))
    counts = (
        map_texts(rows, count_shingles, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    top_shingles = (
        counts.filter("n > 1").orderBy(desc("n"), "key").limit(BROADCAST_ROWS)
    )
    top_shingles = top_shingles.toArrow().sort_by("key")
    sc = texts.sparkSession.sparkContext
    broadcast_counts = sc.broadcast(
        (top_shingles["key"].to_numpy(), np.r_[top_shingles["n"], 0])
    )
    keyed = map_texts(
        rows,
        extract_prefixes,
        "doc_id long, n_shingles long, label long, key array<long>",
    )
    return materialize(keyed).withColumn("key", explode("key"))


def _compare(tiles: DataFrame, texts: DataFrame, search: SearchConfig) -> DataFrame:
    tiles = broadcast_if_small(
        tiles.select("hub", "low", "high", "block", "doc_id", "label")
    )
    return map_groups(
        texts.join(tiles, "doc_id"),
        ["hub", "low", "high"],
        partial(_find_tile_edges, search=search),
        "doc_id long, other_id long",
    )


def _compute_sketches(chunk: pa.RecordBatch, width: int) -> Columns:
    sets = shingle_sets(text_bytes(chunk), width)
    sizes = np.array([len(shingles) for shingles in sets])
    registers = setsketch.sketch(np.concatenate(sets), sizes)
    keys = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return chunk["doc_id"], sizes, keys, [sketch.tobytes() for sketch in registers]


def _find_tile_edges(tile: pa.Table, search: SearchConfig) -> Columns:
    """Return edges from each label in a tile to the smallest label verified as connected to it.

    For pruning, a pair's overlap is bounded by how many shingles each shares with any other document.
    """
    tile = tile.sort_by("doc_id")
    sets = shingle_sets(text_bytes(tile), search.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    registers = setsketch.sketch(elements, sizes)
    _, shingle_ids, doc_frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    starts = np.cumsum(sizes) - sizes
    shared_counts = np.add.reduceat(doc_frequencies[shingle_ids] > 1, starts)
    last_seen_doc = np.full(len(shingle_ids), -1, np.int32)

    initial_labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    labels = initial_labels.copy()
    is_intra_block = tile["low"][0] == tile["high"][0]
    min_estimate, (numerator, denominator) = (
        setsketch.estimate_lower_bound(search.threshold, search.miss),
        search.ratio,
    )
    for i, size in enumerate(sizes):
        is_candidate = (labels != labels[i]) & ((blocks != blocks[i]) | is_intra_block)
        max_overlap = np.minimum(shared_counts, shared_counts[i])
        is_candidate &= (
            max_overlap * denominator >= (size + sizes - max_overlap) * numerator
        )
        candidates = i + np.flatnonzero(is_candidate[i:])
        if len(candidates):
            estimates = setsketch.estimate_similarity(
                registers[i], size, registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= min_estimate]
        if len(candidates):
            last_seen_doc[shingle_ids[starts[i] :][:size]] = i
            is_shared = (
                last_seen_doc[
                    shingle_ids[
                        arrays.concat_ranges(starts[candidates], sizes[candidates])
                    ]
                ]
                == i
            )
            overlap = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            matches = candidates[
                overlap * denominator
                >= (size + sizes[candidates] - overlap) * numerator
            ]
            labels_to_merge = labels[[i, *matches]]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return list(
        np.unique(
            np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
        ).T
    )
