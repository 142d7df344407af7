"""Block-based training of random forests and gradient-boosted trees on large datasets.

MLlib processes each row as an object, once per level of each tree. Here rows are cached as byte
blocks, tasks compute each level's histograms block by block, and only the aggregated histograms are
shuffled. Sampling and split selection follow MLlib, so the resulting model is the same.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, Row

from tetralens.classify.draws import SUPPORTED_SPARK_VERSIONS, Draws
from tetralens.classify.model_files import to_mllib_model
from tetralens.classify.trees import GiniImpurity, Tree, VarianceImpurity
from tetralens.operators.python_tasks import Batches, Columns, map_batches

# Below this row count, the startup overhead of a Python task outweighs the benefit.
MIN_TASK_ROWS = 50_000

# A boosting pass does little work per row, so it uses larger tasks.
_BOOSTING_TASK_ROWS = 300_000
_MAX_TASK_ROWS = 2_000_000
# Small blocks keep temporary arrays in the CPU cache.
_BATCHES_PER_BLOCK = 2
# MLlib targets 32 bins per feature but can produce a few more.
_MAX_BINS = 40
# Boosting re-caches margins at this tree interval; each pass adds the newer trees' predictions.
_TREES_PER_CACHE = 10
_SUPPORTED_PARAMS = {
    RandomForestClassifier: {"numTrees", "maxDepth", "featureSubsetStrategy", "seed"},
    GBTClassifier: {"maxIter", "maxDepth", "stepSize", "seed"},
}
_MAX_DEPTH = 10


class _Block(NamedTuple):
    """Columnar row block: labels, bins per feature, sample counts per tree and boosting margins."""

    bin_count: int
    labels: np.ndarray
    bins: np.ndarray
    counts: np.ndarray
    margins: np.ndarray | None = None


def fit_ensemble(estimator: Estimator, rows: DataFrame, row_count: int) -> Model:
    """Fit a binary classifier equivalent to ``estimator.fit(rows)``, up to floating-point error.

    Random forest sums are exact. In boosting, ties in gain go to the first split, whereas in MLlib
    they depend on rounding. Falls back to MLlib for small inputs, deep trees and unsupported
    estimators or params.
    """
    if row_count <= MIN_TASK_ROWS or not _supports_block_training(estimator, rows):
        return estimator.fit(rows)
    spark = rows.sparkSession
    is_gbt = isinstance(estimator, GBTClassifier)
    draws = Draws(estimator, rows, 1 if is_gbt else estimator.getNumTrees())
    target_tasks = 1 + math.ceil(
        row_count / (_BOOSTING_TASK_ROWS if is_gbt else MIN_TASK_ROWS)
    )
    num_tasks = min(target_tasks, spark.sparkContext.defaultParallelism)
    binned_df = draws.binned_rows().coalesce(
        max(num_tasks, math.ceil(row_count / _MAX_TASK_ROWS))
    )
    blocks_df = map_batches(
        binned_df, _serialize_blocks, "labels binary, bins binary, counts binary"
    )
    bin_count = max(map(len, draws.thresholds)) + 1
    blocks = blocks_df.rdd.map(partial(_deserialize_block, bin_count)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trees = (
            _fit_boosted_trees(estimator, blocks)
            if is_gbt
            else _fit_forest(estimator, blocks, draws)
        )
    finally:
        blocks.unpersist()
    return to_mllib_model(
        spark, estimator, [tree.pruned() for tree in trees], draws.thresholds
    )


def _supports_block_training(estimator: Estimator, rows: DataFrame) -> bool:
    supported = _SUPPORTED_PARAMS.get(type(estimator))
    if not supported or not rows.sparkSession.version.startswith(
        SUPPORTED_SPARK_VERSIONS
    ):
        return False
    set_params = {param.name for param in estimator.params if estimator.isSet(param)}
    ml_attr = rows.schema["features"].metadata["ml_attr"]
    depth = estimator.getMaxDepth()
    if (
        set_params - supported
        or set(ml_attr["attrs"]) != {"numeric"}
        or not 0 < depth <= _MAX_DEPTH
    ):
        return False
    if isinstance(estimator, GBTClassifier):
        return estimator.getMaxIter() > 0
    # If a level's histograms exceed maxMemoryInMB, MLlib no longer samples features level by level.
    max_nodes = estimator.getNumTrees() * 2 ** (depth - 1)
    level_bytes = (
        max_nodes * math.ceil(math.sqrt(ml_attr["num_attrs"])) * _MAX_BINS * 2 * 8
    )
    return (
        estimator.getNumTrees() > 1
        and estimator.getFeatureSubsetStrategy() == "sqrt"
        and level_bytes <= estimator.getMaxMemoryInMB() * 2**20
    )


def _fit_forest(
    estimator: RandomForestClassifier, blocks: RDD, draws: Draws
) -> list[Tree]:
    """Grow all trees together, with one pass over the data per level."""
    trees = {tree_id: Tree(GiniImpurity) for tree_id in range(estimator.getNumTrees())}
    for _ in range(estimator.getMaxDepth()):
        if active_trees := {
            tree_id: tree for tree_id, tree in trees.items() if tree.open_nodes
        }:
            open_nodes = {
                tree_id: tree.open_nodes for tree_id, tree in active_trees.items()
            }
            trees |= _grow_one_level(
                blocks, active_trees, draws.next_features(open_nodes)
            )
    return list(trees.values())


def _grow_one_level(
    blocks: RDD, trees: dict[int, Tree], subsets: dict[int, list]
) -> dict[int, Tree]:
    """Reduce the histograms by tree ID and split each tree's open nodes on the executors."""

    def sum_histograms(partition: Iterable[_Block]) -> Iterable[tuple[int, np.ndarray]]:
        sums = defaultdict(float)
        for block in partition:
            for idx, tree in trees.items():
                sums[idx] += _class_histograms(
                    tree, subsets[idx], block.counts[idx], block
                )
        return sums.items()

    def split_nodes(item: tuple[int, np.ndarray]) -> tuple[int, Tree]:
        idx, histograms = item
        return idx, trees[idx].deepened(histograms, subsets[idx])

    return (
        blocks.mapPartitions(sum_histograms)
        .reduceByKey(add)
        .map(split_nodes)
        .collectAsMap()
    )


def _fit_boosted_trees(estimator: GBTClassifier, blocks: RDD) -> list[Tree]:
    """Fit trees sequentially, with one pass per level of each tree. The first tree has weight 1."""
    trees, scored_rdd, num_cached = (), blocks, 0
    try:
        for _ in range(estimator.getMaxIter()):
            if len(trees) - num_cached == _TREES_PER_CACHE:
                if num_cached:
                    scored_rdd.unpersist()
                # Recompute from the base RDD to keep the lineage short without checkpointing.
                scored_rdd, num_cached = blocks.map(
                    partial(_update_margins, trees)
                ), len(trees)
                scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            tree = Tree(VarianceImpurity, estimator.getStepSize() if trees else 1.0)
            for _ in range(estimator.getMaxDepth()):
                if tree.open_nodes:
                    hists = scored_rdd.map(
                        partial(_residual_histograms, tree, trees[num_cached:])
                    )
                    tree = tree.deepened(hists.reduce(add))
            trees += (tree,)
    finally:
        if num_cached:
            scored_rdd.unpersist()
    return list(trees)


def _class_histograms(
    tree: Tree, subsets: list, counts: np.ndarray, block: _Block
) -> np.ndarray:
    """Compute per-class count histograms over the tree's bootstrap sample."""
    row_idx = np.flatnonzero(counts > 0)
    node_idx = tree.open_places(block.bins).take(row_idx)
    offsets = np.array(subsets).T * len(counts)
    columns = (
        block.bins.take(offset.take(node_idx, mode="clip") + row_idx)
        for offset in offsets
    )
    positives = counts * block.labels
    weights = [
        arr.take(row_idx).astype(float) for arr in (counts - positives, positives)
    ]
    return _histograms(tree, node_idx, columns, weights, block.bin_count)


def _residual_histograms(
    tree: Tree, newer: Iterable[Tree], block: _Block
) -> np.ndarray:
    """Compute histograms of the count, sum and sum of squares of the boosting targets.

    Targets are the labels as -1 and 1 for the first tree, then the negative log-loss gradient.
    """
    signs = 2.0 * block.labels - 1
    margins = _update_margins(newer, block).margins
    with np.errstate(over="ignore"):
        targets = (
            signs if margins is None else 4 * signs / (1 + np.exp(2 * signs * margins))
        )
    weights = [None, targets, targets * targets]
    return _histograms(
        tree, tree.open_places(block.bins), block.bins, weights, block.bin_count
    )


def _histograms(
    tree: Tree,
    node_idx: np.ndarray,
    columns: Iterable[np.ndarray],
    weights: list,
    bin_count: int,
) -> np.ndarray:
    """Sum each weight array by open node, column and bin; a ``None`` weight counts rows."""
    offsets = node_idx * bin_count
    size = len(tree.open_nodes) * bin_count
    sums = [
        [
            np.bincount(flat_idx, weight, size)[:size].reshape(-1, bin_count)
            for weight in weights
        ]
        for flat_idx in (offsets + column for column in columns)
    ]
    return np.array(sums, float).transpose(1, 2, 0, 3)


def _update_margins(trees: Iterable[Tree], block: _Block) -> _Block:
    margins = block.margins
    for tree in trees:
        predictions = tree.predict(block.bins)
        margins = (
            predictions
            if margins is None
            else np.add(margins, predictions, out=predictions)
        )
    return block._replace(margins=margins)


def _serialize_blocks(batches: Batches) -> Iterator[Columns]:
    def to_uint8_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
        columns = (batch["label"], batch["bins"].flatten(), batch["counts"].flatten())
        return [
            column.to_numpy().astype(np.uint8).reshape(len(batch), -1)
            for column in columns
        ]

    for group in batched(
        map(to_uint8_arrays, filter(len, batches)), _BATCHES_PER_BLOCK
    ):
        yield [
            [np.concatenate(chunks).T.tobytes()] for chunks in zip(*group, strict=True)
        ]


def _deserialize_block(bin_count: int, row: Row) -> _Block:
    labels, bins, counts = (np.frombuffer(column, np.uint8) for column in row)
    return _Block(
        bin_count,
        labels,
        bins.reshape(-1, len(labels)),
        counts.reshape(-1, len(labels)),
    )
