"""Histogram-based random forest regression for large datasets.

The trees of a subforest are trained together, level by level. Tasks build histograms of their
binned rows for every open node, a shuffle groups them by tree, and only the chosen splits reach
the driver. Bootstrap counts are derived from each row's ``lot`` value, so no state is stored per
row and tree. Training follows the split rules and parameters of a ``RandomForestRegressor``, with
different random samples, and produces a standard MLlib model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

from brewlake.operators import binning
from brewlake.operators.binning import Block, Node
from brewlake.session import map_concurrently

_TREES_PER_SUBFOREST = 25

# Each task emits histograms for every open node, so it needs many rows to amortize that cost.
_TASK_ROWS = 1_500_000

# Small enough for a chunk to stay in the CPU cache during tree traversal.
_ROWS_PER_CHUNK = 32_768


class _TreeParams(NamedTuple):
    """Training parameters sent to tasks. Each node samples ``tried`` of ``inputs`` features."""

    seed: int
    depth: int
    fewest_rows: int
    bootstrap: bool
    inputs: int
    tried: int
    bins: int


class _PartialTree(NamedTuple):
    """A tree in training: its splits by node ID (``input`` is -1 if unsplit) and its open nodes."""

    number: int
    input: np.ndarray
    bin: np.ndarray
    open: np.ndarray


class _LevelSplits(NamedTuple):
    """The splits chosen at one tree level, with the row count and label sum of each child."""

    nodes: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray


class _FittedTree(NamedTuple):
    """A trained tree: the root's row count and label sum, and the splits at each level."""

    root: list[float]
    levels: list[_LevelSplits]


def fit(
    train_df: DataFrame, train_rows: int, estimator: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Fit the forest. Every tree samples from all of ``train_df``, which must exclude test rows."""
    spark = train_df.sparkSession
    edges, blocks = binning.bin_examples(train_df, train_rows, estimator)
    strategy = estimator.getFeatureSubsetStrategy()
    params = _TreeParams(
        seed=estimator.getSeed(),
        depth=estimator.getMaxDepth(),
        fewest_rows=estimator.getMinInstancesPerNode(),
        bootstrap=estimator.getBootstrap(),
        inputs=len(edges),
        tried=math.ceil(
            len(edges) / 3 if strategy == "auto" else len(edges) * float(strategy)
        ),
        bins=max(map(len, edges)) + 1,
    )
    blocks = blocks.coalesce(math.ceil(train_rows / _TASK_ROWS))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_bounds = blocks.flatMap(
            lambda block: (block.label.min(), block.label.max())
        ).collect()
        tree_id_batches = batched(range(estimator.getNumTrees()), _TREES_PER_SUBFOREST)
        subforests = map_concurrently(
            spark, tree_id_batches, partial(_grove, blocks, params)
        )
    finally:
        blocks.unpersist()
    trees = [tree for subforest in subforests.values() for tree in subforest.items()]
    to_nodes = partial(
        _nodes, edges, float(min(label_bounds)), float(max(label_bounds))
    )
    nodes = spark.sparkContext.parallelize(trees, len(subforests)).mapValues(to_nodes)
    weights = [1.0] * len(trees)
    return binning.to_mllib_model(
        spark, RandomForestRegressionModel, nodes, weights, len(edges), estimator
    )


def _grove(
    blocks: RDD, growth: _TreeParams, numbers: Sequence[int]
) -> dict[int, _FittedTree]:
    size = 2**growth.depth
    partial_trees = {
        tree_id: _PartialTree(
            tree_id, np.full(size, -1, "i2"), np.zeros(size, "u1"), np.ones(1, "i4")
        )
        for tree_id in numbers
    }
    fitted_trees = {}
    for _ in range(growth.depth):
        histograms = blocks.mapPartitions(partial(_summed, growth, partial_trees))
        by_tree = histograms.groupByKey(
            min(blocks.getNumPartitions(), len(partial_trees))
        )
        for tree_id, first_node_stats, level in by_tree.map(
            partial(_split, growth, partial_trees)
        ).collect():
            fitted_trees.setdefault(
                tree_id, _FittedTree(first_node_stats, [])
            ).levels.append(level)
            tree = partial_trees.pop(tree_id)
            tree.input[level.nodes], tree.bin[level.nodes] = level.input, level.bin
            if len(level.nodes):
                children = np.column_stack(
                    [2 * level.nodes, 2 * level.nodes + 1]
                ).ravel()
                partial_trees[tree_id] = tree._replace(open=children)
        if not partial_trees:
            break
    return fitted_trees


def _summed(
    growth: _TreeParams, saplings: dict[int, _PartialTree], blocks: Iterable[Block]
) -> Iterator[tuple]:
    """Yield a sparse histogram of sampled row counts and label sums for each tree.

    Cells are indexed by candidate feature, open node and bin. Empty cells are omitted.
    """
    binning.expect_short_tasks()
    chunks_by_block = [list(_iter_chunks(block)) for block in blocks]
    for tree_id, tree in saplings.items():
        features = _sample_features(growth, tree)
        num_cells = len(tree.open) * growth.bins
        histogram = np.zeros((2, growth.tried, num_cells))
        for chunks in chunks_by_block:
            assignments = zip(
                *(
                    _assign_histogram_cells(growth, tree, features, chunk)
                    for chunk in chunks
                )
            )
            weights, weighted_labels, *cells = map(np.concatenate, assignments)
            for candidate_idx, feature_cells in enumerate(cells):
                histogram[0, candidate_idx] += np.bincount(
                    feature_cells, weights, num_cells
                )[:num_cells]
                histogram[1, candidate_idx] += np.bincount(
                    feature_cells, weighted_labels, num_cells
                )[:num_cells]
        nonempty_mask = histogram[0].ravel() > 0
        counts, label_sums = histogram.reshape(2, -1).compress(nonempty_mask, axis=1)
        count_dtype = np.min_scalar_type(int(counts.max(initial=0)))
        yield tree_id, (
            np.packbits(nonempty_mask),
            counts.astype(count_dtype),
            label_sums,
        )


def _iter_chunks(block: Block) -> Iterator[Block]:
    block = block._replace(label=binning.quantise(block.label))
    for start in range(0, len(block.lot), _ROWS_PER_CHUNK):
        yield Block(
            *(
                np.asfortranarray(array[..., start : start + _ROWS_PER_CHUNK])
                for array in block
            )
        )


def _assign_histogram_cells(
    growth: _TreeParams, tree: _PartialTree, tried: np.ndarray, chunk: Block
) -> tuple[np.ndarray, ...]:
    """Return the sampled rows' weights, weighted labels and cell indices per candidate feature.

    Rows that have already reached a leaf get cell indices beyond those of the open nodes.
    """
    weights = _bootstrap_counts(growth, tree.number, chunk.lot)
    sampled_rows = np.flatnonzero(weights > 0)
    weights = weights.take(sampled_rows).astype(float)
    bins = chunk.bins.ravel("F")
    row_offsets = sampled_rows * growth.inputs

    def lookup_bins(feature_by_node: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        indices = feature_by_node.take(nodes, mode="wrap")
        indices += row_offsets
        return bins.take(indices, mode="wrap")

    depth = int(tree.open[0]).bit_length() - 1
    split_features = tree.input[: 2**depth].astype(np.intp)
    node_ids = np.ones(len(sampled_rows), np.intp)
    for _ in range(depth):
        goes_right = lookup_bins(split_features, node_ids) > tree.bin.take(
            node_ids, mode="wrap"
        )
        node_ids += node_ids
        node_ids += goes_right
    slot_by_node = np.full(2 ** (depth + 1), len(tree.open))
    slot_by_node[tree.open] = np.arange(len(tree.open))
    slots = slot_by_node.take(node_ids, mode="wrap")
    cell_offsets = slots * growth.bins
    return (
        weights,
        weights * chunk.label.take(sampled_rows),
        *(cell_offsets + lookup_bins(features, slots) for features in tried),
    )


def _bootstrap_counts(
    growth: _TreeParams, tree: int, row_seeds: np.ndarray
) -> np.ndarray:
    """Return how many times each row appears in the tree's bootstrap sample."""
    if not growth.bootstrap:
        return np.ones(len(row_seeds), np.uint8)
    multiplier = np.random.SeedSequence([growth.seed, tree]).generate_state(1)[
        0
    ] | np.uint32(1)
    return _poisson_quantiles().take((row_seeds * multiplier) >> 16, mode="wrap")


@cache
def _poisson_quantiles() -> np.ndarray:
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _sample_features(growth: _TreeParams, tree: _PartialTree) -> np.ndarray:
    """Sample candidate features, one column per open node. All tasks get the same sample."""
    rng = np.random.default_rng([growth.seed, tree.number, int(tree.open[0])])
    shuffled = rng.random((len(tree.open), growth.inputs)).argsort()
    return np.ascontiguousarray(np.sort(shuffled[:, : growth.tried]).T)


def _split(
    growth: _TreeParams,
    saplings: dict[int, _PartialTree],
    of_tree: tuple[int, Iterable[tuple]],
) -> tuple[int, list[float], _LevelSplits]:
    """Return the tree ID, its first open node's row count and label sum, and the best splits."""
    tree_id, partial_histograms = of_tree
    tree = saplings[tree_id]
    histogram = np.zeros((2, growth.tried * len(tree.open) * growth.bins))
    for packed_mask, counts, label_sums in partial_histograms:
        cells = np.flatnonzero(np.unpackbits(packed_mask).view(bool))
        histogram[0][cells] += counts
        histogram[1][cells] += label_sums
    histogram = histogram.reshape(2, growth.tried, -1, growth.bins).swapaxes(1, 2)
    gains = binning.compute_split_gains(histogram, growth.fewest_rows).reshape(
        len(tree.open), -1
    )
    best_gains = gains.max(axis=1)
    slots = np.flatnonzero(best_gains > 0)
    candidate_idx, split_bins = np.divmod(gains.argmax(axis=1)[slots], growth.bins)
    bin_stats = histogram[:, slots, candidate_idx]
    left = (bin_stats * (np.arange(growth.bins) <= split_bins[:, None])).sum(axis=2)
    right = bin_stats.sum(axis=2) - left
    split_features = _sample_features(growth, tree)[candidate_idx, slots]
    level = _LevelSplits(
        tree.open[slots], split_features, split_bins, best_gains[slots], left.T, right.T
    )
    return tree_id, histogram[:, 0, 0].sum(axis=1).tolist(), level


def _nodes(
    edges: Sequence[np.ndarray], least: float, greatest: float, tree: _FittedTree
) -> dict[int, Node]:
    def make_leaf(count: float, label_sum: float) -> Node:
        # Clamp the prediction: the mean of quantized labels can fall just outside the true range.
        return Node(count, min(max(label_sum / max(count, 1), least), greatest))

    nodes = {1: make_leaf(*tree.root)}
    for level in tree.levels:
        for node_id, feature, split_bin, gain, left, right in zip(
            *(array.tolist() for array in level)
        ):
            nodes[node_id] = Node(
                *nodes[node_id][:2],
                feature,
                split_bin,
                float(edges[feature][split_bin]),
                gain,
            )
            nodes[2 * node_id], nodes[2 * node_id + 1] = make_leaf(*left), make_leaf(
                *right
            )
    return nodes
