"""Gradient boosting with squared loss for large datasets.

MLlib caches several objects per row and recreates them for every tree. Here rows are binned and
cached in blocks, and features with few bins are bundled into one code so that they are aggregated
together. Tasks build residual histograms by node, feature and bin, and only these histograms reach
the driver. Training follows the algorithm and parameters of a ``GBTRegressor``, with different
random sampling, and produces a standard MLlib model.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Accumulator, AccumulatorParam, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from brewlake.operators import binning
from brewlake.operators.binning import Block, Node, Tree

_MAX_BINS = 256

# Maximum number of bin combinations in one feature bundle.
_MOST_CODES = 4096

# Each task is launched five times per tree, so it needs many training rows to justify the overhead.
_MIN_ROWS_PER_TASK = 800_000
_MAX_ROWS_PER_TASK = 4_000_000

# Larger chunks are slower to transfer to Python; smaller ones add NumPy call overhead.
_CHUNK_ROWS = 40_000

# Each tree's residuals derive from the previous tree's. Checkpointing truncates that lineage.
_TREES_PER_CHECKPOINT = 25


class _FeatureEncoding(NamedTuple):
    """A feature's digit in a mixed-radix bundle code: its bin is ``codes[line] // unit % bins``."""

    line: int
    unit: int
    bins: int


class _EncodedBlock(NamedTuple):
    """Encoded training or test rows.

    ``errors`` holds their sum of squared errors after each tree in the latest batch.
    """

    codes: np.ndarray
    residual: np.ndarray
    lot: np.ndarray
    errors: tuple[float, ...] = ()


class _KeyedAccumulatorParam(AccumulatorParam):
    """Keeps one value per key, so repeated updates from a task are idempotent."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        return value1 | value2


def boost(
    examples: DataFrame,
    train_rows: int,
    rules: GBTRegressor,
    patience: int | None = None,
) -> Iterator[tuple[Tree, float]]:
    """Yield each tree with the ensemble's sum of squared test errors after adding it.

    Training stops early ``patience`` trees after the lowest error. Trees up to that point are needed
    regardless of their errors, so they are evaluated in a single pass over the test rows.
    """
    edges, blocks = binning.bin_examples(examples, train_rows, rules)
    digits = _digits([len(feature_edges) + 1 for feature_edges in edges])
    num_partitions = _tasks(train_rows, blocks.context.defaultParallelism)
    blocks = _cache_uncompressed(blocks)
    train, test = (
        blocks.map(partial(_encode_block, digits, is_test)) for is_test in (False, True)
    )
    train = _repartition_round_robin(train, num_partitions, _CHUNK_ROWS)
    test = test.coalesce(num_partitions)
    max_trees, errors, previous_test = rules.getMaxIter(), [], test

    def count_remaining_trees() -> int:
        best_iteration = errors.index(min(errors)) + 1 if errors else 1
        return (
            max_trees if patience is None else min(best_iteration + patience, max_trees)
        ) - len(errors)

    try:
        with closing(_grow_trees(train, digits, edges, rules)) as tree_iter:
            while trees := list(islice(tree_iter, count_remaining_trees())):
                previous_test, test = test, _cache_uncompressed(
                    test.map(partial(_evaluate_trees, digits, trees))
                )
                if (
                    len(errors) % _TREES_PER_CHECKPOINT + len(trees)
                    >= _TREES_PER_CHECKPOINT
                ):
                    test.checkpoint()
                batch_errors = list(
                    map(math.fsum, zip(*test.map(lambda rows: rows.errors).collect()))
                )
                previous_test.unpersist()
                blocks.unpersist()
                errors += batch_errors
                yield from zip(trees, batch_errors)
    finally:
        for cached in (blocks, previous_test, test):
            cached.unpersist()


def as_model(
    spark: SparkSession, trees: Sequence[Tree], inputs: int, rules: GBTRegressor
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model."""
    nodes = spark.sparkContext.parallelize(
        list(enumerate(tree.nodes for tree in trees)), 1
    )
    weights = [tree.weight for tree in trees]
    return binning.to_mllib_model(
        spark, GBTRegressionModel, nodes, weights, inputs, rules
    )


def _cache_uncompressed(rows: RDD) -> RDD:
    """Cache blocks uncompressed, since they are reread for every tree level."""
    return rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _tasks(train_rows: int, cores: int) -> int:
    max_useful_tasks = math.ceil(train_rows / _MIN_ROWS_PER_TASK)
    return max(min(max_useful_tasks, cores), math.ceil(train_rows / _MAX_ROWS_PER_TASK))


def _digits(bins: Sequence[int]) -> list[_FeatureEncoding]:
    """Pack features into bundles using first-fit decreasing on their bin counts."""
    digits, cardinalities = {}, [1] * len(bins)
    for feature in sorted(range(len(bins)), key=lambda feature: -bins[feature]):
        bundle = next(
            i
            for i, size in enumerate(cardinalities)
            if size * bins[feature] <= _MOST_CODES
        )
        digits[feature] = _FeatureEncoding(bundle, cardinalities[bundle], bins[feature])
        cardinalities[bundle] *= bins[feature]
    return [digits[feature] for feature in range(len(bins))]


def _code_cardinalities(digits: Sequence[_FeatureEncoding]) -> list[int]:
    bundles = range(max(digit.line for digit in digits) + 1)
    return [
        math.prod(digit.bins for digit in digits if digit.line == bundle)
        for bundle in bundles
    ]


def _encode_block(
    digits: Sequence[_FeatureEncoding], is_test: bool, block: Block
) -> _EncodedBlock:
    row_indices = np.flatnonzero(block.is_test == is_test)
    codes = np.zeros((len(_code_cardinalities(digits)), len(row_indices)), np.uint16)
    for digit, bins in zip(digits, block.bins):
        codes[digit.line] += bins.take(row_indices).astype(np.uint16) * digit.unit
    return _EncodedBlock(
        codes, block.label.take(row_indices), block.lot.take(row_indices)
    )


def _repartition_round_robin(blocks: RDD, num_partitions: int, chunk_rows: int) -> RDD:
    """Distribute row chunks round-robin, since every tree level waits for the slowest task."""

    def enumerate_chunks(
        partition: int, partition_blocks: Iterable[_EncodedBlock]
    ) -> Iterator[tuple[int, _EncodedBlock]]:
        chunks = [
            chunk
            for block in partition_blocks
            for chunk in _split_block(block, chunk_rows)
        ]
        return enumerate(chunks, start=partition * len(chunks))

    return (
        blocks.mapPartitionsWithIndex(enumerate_chunks)
        .partitionBy(num_partitions)
        .values()
    )


def _split_block(block: _EncodedBlock, most_rows: int) -> Iterator[_EncodedBlock]:
    if num_chunks := math.ceil(len(block.lot) / most_rows):
        split_arrays = (
            np.array_split(array, num_chunks, axis=-1) for array in block[:3]
        )
        yield from (
            _EncodedBlock(*map(np.ascontiguousarray, chunk))
            for chunk in zip(*split_arrays)
        )


def _grow_trees(
    train: RDD,
    digits: Sequence[_FeatureEncoding],
    edges: Sequence[np.ndarray],
    rules: GBTRegressor,
) -> Iterator[Tree]:
    rng = np.random.default_rng(rules.getSeed())
    root_accumulator = train.context.accumulator({}, _KeyedAccumulatorParam())
    previous_train = train
    try:
        for iteration in range(rules.getMaxIter()):
            sampling_params = int(rng.integers(2**32)) | 1, int(
                rules.getSubsamplingRate() * (2**32 - 1)
            )
            train = _cache_uncompressed(
                train.mapPartitionsWithIndex(
                    partial(
                        _accumulate_root_histograms,
                        digits,
                        sampling_params,
                        root_accumulator,
                    )
                )
            )
            if iteration % _TREES_PER_CHECKPOINT == 0:
                train.checkpoint()
            root_histogram = _root(train, digits, sampling_params, root_accumulator)
            previous_train.unpersist()
            nodes = _nodes(
                train, digits, sampling_params, root_histogram, edges, rules, rng
            )
            tree = (
                Tree(_scale_to_gradient(nodes), rules.getStepSize())
                if iteration
                else Tree(nodes, 1.0)
            )
            yield tree
            previous_train, train = train, train.map(
                partial(_update_residuals, digits, tree)
            )
    finally:
        previous_train.unpersist()
        train.unpersist()


def _accumulate_root_histograms(
    digits: Sequence[_FeatureEncoding],
    draw: tuple[int, int],
    roots: Accumulator,
    partition: int,
    pieces: Iterable[_EncodedBlock],
) -> Iterator[_EncodedBlock]:
    """Yield chunks unchanged, accumulating root histograms as they are cached to save a pass."""
    histograms = _PartialHistograms(digits, draw, {}, [1])
    for chunk in pieces:
        histograms.add(chunk)
        yield chunk
    roots.add({(draw, partition): histograms.by_input()})


def _root(
    train: RDD,
    digits: Sequence[_FeatureEncoding],
    draw: tuple[int, int],
    roots: Accumulator,
) -> np.ndarray:
    """Materialise the ``train`` cache and merge the results of ``_accumulate_root_histograms``."""
    # Count on the JVM to avoid sending every row to a Python worker again.
    train._jrdd.count()
    partial_histograms = [
        roots.value.get((draw, partition))
        for partition in range(train.getNumPartitions())
    ]
    roots.value = {}
    # A retried task may find its partition already cached and skip the accumulator update.
    return (
        _merge_histograms(partial_histograms)
        if all(partial_histograms)
        else _summed(train, digits, draw, {}, [1])
    )[0]


def _nodes(
    train: RDD,
    digits: Sequence[_FeatureEncoding],
    draw: tuple[int, int],
    root: np.ndarray,
    edges: Sequence[np.ndarray],
    rules: GBTRegressor,
    random: np.random.Generator,
) -> dict[int, Node]:
    """Grow one tree level by level.

    Only the smaller child is aggregated from rows; its sibling uses histogram subtraction.
    """
    subset_size = math.ceil(float(rules.getFeatureSubsetStrategy()) * len(edges))
    nodes, level_histograms = {1: _make_leaf(root[:, 0])}, {1: root}
    for depth in range(1, rules.getMaxDepth() + 1):
        smaller_children = []
        for node_id, histogram in level_histograms.items():
            features = np.sort(random.choice(len(edges), subset_size, replace=False))
            gains = binning.compute_split_gains(
                histogram[:, features], rules.getMinInstancesPerNode()
            )
            subset_index, split_bin = divmod(int(gains.argmax()), _MAX_BINS)
            best_feature = int(features[subset_index])
            gain = float(gains[subset_index, split_bin])
            if gain > 0:
                nodes[node_id] = Node(
                    *nodes[node_id][:2],
                    best_feature,
                    split_bin,
                    float(edges[best_feature][split_bin]),
                    gain,
                )
                left, right = map(
                    _make_leaf,
                    np.split(histogram[:, best_feature], [split_bin + 1], axis=1),
                )
                nodes |= {2 * node_id: left, 2 * node_id + 1: right}
                smaller_children.append(2 * node_id + (right.rows < left.rows))
        if not smaller_children or depth == rules.getMaxDepth():
            break
        child_histograms = dict(
            zip(smaller_children, _summed(train, digits, draw, nodes, smaller_children))
        )
        level_histograms = child_histograms | {
            child ^ 1: level_histograms[child // 2] - histogram
            for child, histogram in child_histograms.items()
        }
    return nodes


def _scale_to_gradient(nodes: dict[int, Node]) -> dict[int, Node]:
    """Rescale nodes to the gradient (twice the residual), which MLlib fits after the first tree."""
    return {
        node_id: node._replace(value=2 * node.value, gain=4 * node.gain)
        for node_id, node in nodes.items()
    }


def _make_leaf(sums: np.ndarray) -> Node:
    row_count, residual_sum = sums.sum(axis=1).tolist()
    return Node(row_count, residual_sum / max(row_count, 1))


def _summed(
    train: RDD,
    digits: Sequence[_FeatureEncoding],
    draw: tuple[int, int],
    nodes: dict[int, Node],
    leaves: list[int],
) -> np.ndarray:
    """Aggregate each leaf's sampled training row counts and residuals by feature and bin."""

    def aggregate_partition(
        pieces: Iterable[_EncodedBlock],
    ) -> Iterator[list[np.ndarray]]:
        histograms = _PartialHistograms(digits, draw, nodes, leaves)
        for chunk in pieces:
            histograms.add(chunk)
        yield histograms.by_input()

    return _merge_histograms(train.mapPartitions(aggregate_partition).collect())


class _PartialHistograms:
    """One partition's histograms for ``_summed``.

    Values are complex: the real part is the row count and the imaginary part is the residual sum.
    """

    def __init__(
        self,
        digits: Sequence[_FeatureEncoding],
        draw: tuple[int, int],
        nodes: dict[int, Node],
        leaves: list[int],
    ):
        binning.expect_short_tasks()
        self._digits = digits
        self._nodes = nodes
        self._leaves = leaves
        self._factor, self._highest = map(np.uint32, draw)
        self._by_code = [
            np.zeros((len(leaves), size), complex)
            for size in _code_cardinalities(digits)
        ]

    def add(self, chunk: _EncodedBlock) -> None:
        leaf_ids = _find_leaf_ids(self._digits, self._nodes, chunk.codes)
        leaf_ids *= (chunk.lot * self._factor <= self._highest).view(np.uint8)
        indices_by_leaf = [np.flatnonzero(leaf_ids == leaf) for leaf in self._leaves]
        row_indices = np.concatenate(indices_by_leaf)
        leaf_positions = np.repeat(
            np.arange(len(indices_by_leaf), dtype=np.int32),
            list(map(len, indices_by_leaf)),
        )
        values = np.ones(len(row_indices), complex)
        values.imag = binning.quantise(chunk.residual.take(row_indices))
        for histogram, codes in zip(self._by_code, chunk.codes):
            flat_indices = (
                codes.take(row_indices) + leaf_positions * histogram.shape[1]
                if len(histogram) > 1
                else codes.take(row_indices)
            )
            np.add.at(histogram.ravel(), flat_indices, values)

    def by_input(self) -> list[np.ndarray]:
        return [
            self._by_code[bundle]
            .reshape(len(self._leaves), -1, bins, stride)
            .sum(axis=(1, 3))
            for bundle, stride, bins in self._digits
        ]


def _merge_histograms(partial_histograms: Sequence[list[np.ndarray]]) -> np.ndarray:
    by_feature = list(map(sum, zip(*partial_histograms)))
    merged = np.zeros((len(by_feature[0]), len(by_feature), _MAX_BINS), complex)
    for feature, histogram in enumerate(by_feature):
        merged[:, feature, : histogram.shape[1]] = histogram
    return np.stack([merged.real, merged.imag], axis=1)


def _find_leaf_ids(
    digits: Sequence[_FeatureEncoding], nodes: dict[int, Node], codes: np.ndarray
) -> np.ndarray:
    """Return the leaf node ID for each row."""
    leaf_ids = np.ones(codes.shape[1], np.uint8)
    remainders = {}
    for node_id, node in sorted(nodes.items()):
        if node.input >= 0:
            bundle, stride, bins = digits[node.input]
            if node.input not in remainders:
                # Floor division is many times faster than modulo in NumPy.
                remainders[node.input] = codes[bundle] - codes[bundle] // (
                    stride * bins
                ) * (stride * bins)
            goes_right = remainders[node.input] >= stride * (node.bin + 1)
            child_offset = goes_right.view(np.uint8) + np.uint8(node_id)
            leaf_ids += (leaf_ids == node_id).view(np.uint8) * child_offset
    return leaf_ids


def _update_residuals(
    digits: Sequence[_FeatureEncoding], tree: Tree, rows: _EncodedBlock
) -> _EncodedBlock:
    binning.expect_short_tasks()
    predictions = np.zeros(max(tree.nodes) + 1)
    predictions[list(tree.nodes)] = [
        tree.weight * node.value for node in tree.nodes.values()
    ]
    leaf_ids = _find_leaf_ids(digits, tree.nodes, rows.codes)
    return rows._replace(
        residual=rows.residual - predictions.take(leaf_ids, mode="wrap")
    )


def _evaluate_trees(
    digits: Sequence[_FeatureEncoding], trees: Sequence[Tree], rows: _EncodedBlock
) -> _EncodedBlock:
    errors = []
    for tree in trees:
        rows = _update_residuals(digits, tree, rows)
        errors.append(float(np.square(rows.residual).sum()))
    return rows._replace(errors=tuple(errors))
