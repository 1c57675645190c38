"""Shared utilities for large-scale tree training: feature binning, split gain and MLlib export.

MLlib caches several objects per row. Here rows are stored in blocks at one byte per feature, and
tasks aggregate their blocks into histograms by node, feature and bin.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import ArrayType

from brewlake.sources.scratch import ScratchFolder
from brewlake.sources.shipping import ship_library

TreeEstimator = GBTRegressor | RandomForestRegressor

_BATCHES_PER_BLOCK = 16
_MIN_SAMPLE_ROWS = 10_000

# Multiples of this step sum exactly, so the trees do not depend on how blocks are partitioned.
_QUANTISATION_STEP = 2.0**-16

_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class Node(NamedTuple):
    """A tree node with its sampled row count and mean. Feature values <= ``threshold`` go left."""

    rows: float
    value: float
    input: int = -1
    bin: int = -1
    threshold: float = 0.0
    gain: float = 0.0


class Tree(NamedTuple):
    """A weighted tree keyed by node ID. The root is 1; ``n`` has children ``2n`` and ``2n + 1``."""

    nodes: dict[int, Node]
    weight: float


class Block(NamedTuple):
    """A block of binned rows.

    ``bins`` has shape (features, rows). ``lot`` is a random value per row, used for sampling.
    """

    bins: np.ndarray
    label: np.ndarray
    lot: np.ndarray
    is_test: np.ndarray


def bin_examples(
    examples: DataFrame, train_rows: int, estimator: TreeEstimator
) -> tuple[list[np.ndarray], RDD]:
    """Return the candidate split thresholds per feature and all examples as binned blocks."""
    if not isinstance(examples.schema["features"].dataType, ArrayType):
        examples = examples.withColumn("features", vector_to_array("features"))
    edges = _compute_bin_edges(examples.filter("NOT is_test"), train_rows, estimator)
    return edges, _build_blocks(examples, edges, estimator.getSeed())


def quantise(values: np.ndarray) -> np.ndarray:
    """Round values to a fixed step so that their sum is independent of order."""
    return np.rint(values * (1 / _QUANTISATION_STEP)) * _QUANTISATION_STEP


def compute_split_gains(histograms: np.ndarray, min_rows_per_node: int) -> np.ndarray:
    """Return the variance reduction of a split after each bin, or 0 if a child is too small."""
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diff / np.maximum(left[0] + right[0], 1)) ** 2
    return np.where(np.minimum(left[0], right[0]) >= min_rows_per_node, gains, 0)


@cache
def expect_short_tasks() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after every task."""
    gc.collect()
    gc.freeze()


def to_mllib_model(
    spark: SparkSession,
    model_class: type[Model],
    nodes_by_tree: RDD,
    weights: Sequence[float],
    num_features: int,
    estimator: TreeEstimator,
) -> Model:
    """Build an MLlib model from (tree ID, nodes) pairs via MLlib's persistence format.

    Node impurity is not populated.
    """

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    def write(name: str, rows: RDD, schema: str, file_format: str = "parquet") -> None:
        df = spark.createDataFrame(rows, schema, verifySchema=False)
        df.write.save(f"{folder.path}/{name}", file_format)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        model_class.__name__, params, numFeatures=num_features, numTrees=len(weights)
    )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    trees = [(tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)]
    parallelize = spark.sparkContext.parallelize
    ship_library(spark)
    folder = ScratchFolder(spark)
    try:
        write("metadata", parallelize([(model_metadata,)], 1), "value string", "text")
        write(
            "treesMetadata",
            parallelize(trees, 1),
            "treeID int, metadata string, weights double",
        )
        write("data", nodes_by_tree.flatMapValues(_saved_nodes), _NODE_SCHEMA)
        return model_class.load(folder.path)
    finally:
        folder.discard()


def _saved_nodes(nodes: dict[int, Node]) -> Iterator[tuple]:
    index_by_id = {node_id: index for index, node_id in enumerate(sorted(nodes))}
    for node_id, node in nodes.items():
        moments = [node.rows * node.value**power for power in range(3)]
        children = index_by_id.get(2 * node_id, -1), index_by_id.get(
            2 * node_id + 1, -1
        )
        split = node.input, [node.threshold] if node.input >= 0 else [], -1
        yield index_by_id[node_id], node.value, 0.0, moments, int(
            node.rows
        ), node.gain, *children, split


def _compute_bin_edges(
    train: DataFrame, train_rows: int, estimator: TreeEstimator
) -> list[np.ndarray]:
    """Compute each feature's bin edges from a sample of bounded size, as MLlib does."""
    max_bins = estimator.getMaxBins()
    fraction = min(max(max_bins**2, _MIN_SAMPLE_ROWS) / train_rows, 1.0)
    sample = train.sample(fraction, estimator.getSeed()).select("features").toArrow()
    edges = []
    for values in _to_feature_major(sample["features"].combine_chunks()):
        distinct = np.unique(values)
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        if len(distinct) > max_bins:
            quantiles = np.quantile(
                values, np.arange(1, max_bins) / max_bins, method="lower"
            )
            midpoints = midpoints[np.isin(distinct[:-1], quantiles)]
        edges.append(midpoints)
    return edges


def _to_feature_major(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1).T


def _build_blocks(df: DataFrame, edges: Sequence[np.ndarray], seed: int) -> RDD:
    record_dtype = [
        ("bins", "u1", (len(edges),)),
        ("label", "f8"),
        ("lot", "u4"),
        ("is_test", "?"),
    ]

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = np.empty(len(batch), record_dtype)
        for feature, values in enumerate(_to_feature_major(batch["features"])):
            records["bins"][:, feature] = np.searchsorted(edges[feature], values)
        for name in Block._fields[1:]:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        return pa.record_batch({"records": [records.tobytes()]})

    def merge_batches(batches: Iterable[tuple]) -> Iterator[Block]:
        for group in batched(batches, _BATCHES_PER_BLOCK):
            records = np.frombuffer(
                b"".join(payload for (payload,) in group), record_dtype
            )
            yield Block(
                *(np.ascontiguousarray(records[name].T) for name in Block._fields)
            )

    ship_library(df.sparkSession)
    with_random = df.withColumn("lot", floor(rand(seed) * 2**32))
    packed_batches = with_random.mapInArrow(
        lambda batches: map(pack_batch, batches), "records binary"
    )
    return packed_batches.rdd.mapPartitions(merge_batches)
