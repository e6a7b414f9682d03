"""Histogram-based gradient boosting for large datasets.

Spark ML stores several objects per row and scans them all at every level of every tree. This module
stores each row as one byte per feature plus its residual. Each level is still one Spark job, but it
aggregates only the smaller child of each split and derives the sibling by histogram subtraction.
Only histograms are returned to the driver.

Bin edges, random sampling and split selection follow Spark ML, so the fitted model is the same up
to rounding and tie-breaking between equally good splits.
"""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, xxhash64

from yearahead.models import histograms
from yearahead.models.hyperparams import Hyperparams
from yearahead.models.spark_trees import (
    ModelBuilder,
    generate_feature_subsets,
    sample_for_split_candidates,
)
from yearahead.session import materialize

# Sample size for computing bin edges. The squared bin count is used instead if it is larger.
_SAMPLE_ROWS = 10_000

# Use one task per core within these rows-per-task bounds, as every tree level relaunches all tasks.
_MIN_TASK_ROWS = 200_000
_MAX_TASK_ROWS = 8_000_000

# Merge histograms with reduce for up to this many tasks, and with a two-level treeReduce for more.
_MAX_DIRECT_TASKS = 64

# Maximum number of histogram bins per job, across all nodes and features.
_MAX_BINS_PER_JOB = 200_000

# Intervals, in trees, for caching updated residuals and for checkpointing to truncate lineage.
_TREES_PER_CACHE, _TREES_PER_CHECKPOINT = 2, 26

# Gains this close to the best are treated as tied, so summation order cannot change a split.
_TIE_TOLERANCE = 1e-10


def compute_bin_edges(sample: np.ndarray, n_expected: float, n_bins: int) -> np.ndarray:
    """Return midpoints between sampled values that form approximately equal-frequency bins.

    As in Spark ML, the zero count is the expected sample size minus the number of non-zero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = n_expected - counts.sum()
    if n_zeros > 100 * sys.float_info.epsilon * counts.sum():
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(1.0 * counts, zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = stride = n_expected / n_bins
    for midpoint, prev_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(prev_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += stride
    return np.array(edges)


@dataclass
class Node:
    """A tree node during training, with its row count and sum of residuals (``total``)."""

    path: tuple = ()
    n_rows: float = 0
    total: float = 0
    summary: np.ndarray | None = None
    gain: float = 0
    children: tuple[Node, ...] = ()

    @property
    def mean(self) -> float:
        return float(self.total / self.n_rows)

    @property
    def variance(self) -> float:
        """The residual variance, or NaN at the last level, where no histograms are computed."""
        sum_of_squares = math.nan if self.summary is None else self.summary[-1]
        return float(sum_of_squares / self.n_rows - self.mean * self.mean)

    @property
    def cut(self) -> tuple[int, int]:
        """The split feature's index and the highest bin assigned to the left child."""
        return self.children[0].path[-1][:2]

    def as_tree(self, weight: float) -> tuple | float:
        """Convert this subtree to nested tuples for executors, scaling leaf values by ``weight``."""
        if not self.children:
            return weight * self.mean
        return (*self.cut, *(child.as_tree(weight) for child in self.children))

    def split(self, inputs: Sequence[int], n_bins: int, min_leaf_rows: int) -> None:
        """Split on the feature in ``inputs`` with the largest variance reduction, if positive."""
        n_left, left_sum = (
            self.summary[:-1].reshape(2, -1, n_bins)[:, inputs].cumsum(axis=2)
        )
        n_right = self.n_rows - n_left
        right_sum = self.total - left_sum
        mean_diff = left_sum / np.maximum(n_left, 1) - right_sum / np.maximum(
            n_right, 1
        )
        gains = n_left * n_right * (mean_diff / self.n_rows) ** 2
        gains[np.minimum(n_left, n_right) < min_leaf_rows] = 0
        best_idx = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))), n_bins
        )
        if gains[best_idx] > 0:
            self.gain, best_split = float(gains[best_idx]), (
                inputs[best_idx[0]],
                best_idx[1],
            )
            self.children = (
                Node(
                    (*self.path, (*best_split, False)),
                    n_left[best_idx],
                    left_sum[best_idx],
                ),
                Node(
                    (*self.path, (*best_split, True)),
                    n_right[best_idx],
                    right_sum[best_idx],
                ),
            )


class _Residuals:
    """Cached residual blocks for one fit. Trees added since the last cache are applied on read."""

    def __init__(self, blocks_rdd: RDD, n_features: int, n_bins: int) -> None:
        self.n_bins = n_bins
        self._nodes_per_job = max(_MAX_BINS_PER_JOB // (n_features * n_bins), 1)
        self._cached = [blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._latest, self._n_trees = (), 0

    def _blocks(self) -> RDD:
        return self._cached[-1].map(partial(histograms.subtract, trees=self._latest))

    def subtract(self, tree: tuple | float) -> None:
        self._latest, self._n_trees = (*self._latest, tree), self._n_trees + 1
        if len(self._latest) == _TREES_PER_CACHE:
            self._cached.append(
                self._blocks().persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            self._latest = ()
            if self._n_trees % _TREES_PER_CHECKPOINT == 0:
                self._cached[-1].checkpoint()

    def summarise(self, nodes: Sequence[Node]) -> None:
        for start in range(0, len(nodes), self._nodes_per_job):
            batch = nodes[start : start + self._nodes_per_job]
            paths = [node.path for node in batch]
            build_histograms = partial(
                histograms.summarise, paths=paths, n_bins=self.n_bins
            )
            partials_rdd = self._blocks().map(build_histograms)
            reduce_fn = (
                partials_rdd.treeReduce
                if partials_rdd.getNumPartitions() > _MAX_DIRECT_TASKS
                else partials_rdd.reduce
            )
            for node, summary in zip(batch, reduce_fn(np.add)):
                node.summary = summary
        self.release(keep=1)

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _grow_tree(
    residuals: _Residuals,
    hyperparams: Hyperparams,
    feature_subsets: Iterator[list[int]],
) -> Node:
    """Grow one tree level by level and return its root."""
    root = Node()
    residuals.summarise([root])
    root.n_rows, root.total = (
        root.summary[:-1].reshape(2, -1, residuals.n_bins)[:, 0].sum(axis=1)
    )
    if not math.isfinite(root.total):
        raise ValueError("the labels must be finite, and so must their sum")
    level = [root]
    for depth in range(1, hyperparams.max_depth + 1):
        for node in level:
            if node.variance >= sys.float_info.epsilon:
                node.split(
                    next(feature_subsets), residuals.n_bins, hyperparams.min_leaf_rows
                )
        parents = [node for node in level if node.children]
        if depth == hyperparams.max_depth or not parents:
            break
        sibling_pairs = [
            sorted(node.children, key=lambda child: child.n_rows) for node in parents
        ]
        residuals.summarise([smaller for smaller, _ in sibling_pairs])
        for parent, (smaller, larger) in zip(parents, sibling_pairs):
            larger.summary = parent.summary - smaller.summary
        # Reverse so the most recently created node samples its features first, as in Spark ML.
        level = [child for node in parents for child in node.children][::-1]
    return root


class BinnedRows:
    """Training data that is binned once and reused across fits with the same bin count and seed.

    Args:
        df: ``(stock, date, label, <features>)`` with no missing values. Should be cheap to rescan.
        n_rows: The row count of ``df``.
        with_ticker_effect: Adds the last feature, ``ticker_effect``, to any DataFrame with ``stock``.
        order_deterministically: Orders a DataFrame by ``stock`` and ``date`` for repeatable sampling.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        with_ticker_effect: Callable[[DataFrame], DataFrame],
        order_deterministically: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._rows, self._n_rows = df, n_rows
        self._with_effect = with_ticker_effect
        self._in_fixed_order = order_deterministically
        self._samples = {}
        self._binned = {}
        self._preparing = threading.Lock()

    def _sample(self, fraction: float, seed: int) -> list[np.ndarray]:
        """Sample rows and return one array per feature. Sampling shuffles only the row keys."""
        key = xxhash64("stock", "date").alias("key")
        keys_df = self._in_fixed_order(self._rows.select("stock", "date")).select(key)
        sampled_keys_df = materialize(
            sample_for_split_candidates(keys_df, fraction, seed).groupBy("key").count()
        )
        sample_df = self._rows.select("*", key).join(broadcast(sampled_keys_df), "key")
        sample_df = self._with_effect(sample_df.dropDuplicates(["key"]))
        counts, *features = sample_df.select(
            "count", *self._rows.columns[3:], "ticker_effect"
        ).toArrow()
        return [np.repeat(values.to_numpy(), counts.to_numpy()) for values in features]

    def _bin(self, n_bins: int, seed: int) -> tuple[list[np.ndarray], DataFrame]:
        """Return each feature's bin edges and the binned rows.

        Rows are packed by stock before the ticker effect is joined.
        """
        fraction = min(max(n_bins**2, _SAMPLE_ROWS) / self._n_rows, 1.0)
        if (fraction, seed) not in self._samples:
            self._samples[fraction, seed] = self._sample(fraction, seed)
        n_expected = fraction * self._n_rows
        edges = [
            compute_bin_edges(values, n_expected, n_bins)
            for values in self._samples[fraction, seed]
        ]
        pack_batch = partial(histograms.pack_by_stock, edges=edges)
        # Spark recomputes every Arrow column's size for each row, so one array is far cheaper to send.
        label_and_features = array(*self._rows.columns[2:]).alias("numbers")
        packed_df = self._rows.select("stock", label_and_features).mapInArrow(
            lambda batches: map(pack_batch, batches), histograms.PACKED_SCHEMA
        )
        n_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        max_partitions, min_partitions = (
            math.ceil(self._n_rows / n) for n in (_MIN_TASK_ROWS, _MAX_TASK_ROWS)
        )
        partitioned_df = self._with_effect(packed_df).repartition(
            max(min(n_cores, max_partitions), min_partitions), "stock"
        )
        blocks_df = partitioned_df.select("bins", "labels", "ticker_effect").mapInArrow(
            partial(histograms.merge_into_blocks, edges=edges), histograms.BLOCK_SCHEMA
        )
        return edges, materialize(blocks_df)

    def prepare(self, max_bins: int, seed: int) -> tuple[list[np.ndarray], DataFrame]:
        """Return the bin edges and binned rows, cached per ``(max_bins, seed)``."""
        with self._preparing:
            if (max_bins, seed) not in self._binned:
                self._binned[max_bins, seed] = self._bin(
                    min(max_bins, self._n_rows), seed
                )
            return self._binned[max_bins, seed]

    def boost(self, hyperparams: Hyperparams, seed: int) -> GBTRegressionModel:
        """Fit gradient-boosted trees on all rows with squared-error loss."""
        spark = self._rows.sparkSession
        edges, blocks_df = self.prepare(hyperparams.max_bins, seed)
        blocks_rdd = blocks_df.rdd.map(partial(histograms.decode_block, edges=edges))
        residuals = _Residuals(blocks_rdd, len(edges), max(map(len, edges)) + 1)
        builder = ModelBuilder(spark, edges)
        try:
            for tree_idx in range(hyperparams.n_trees):
                feature_fraction = hyperparams.feature_fraction
                feature_subsets = generate_feature_subsets(
                    spark, len(edges), feature_fraction, seed + tree_idx
                )
                root = _grow_tree(residuals, hyperparams, feature_subsets)
                weight = hyperparams.learning_rate if tree_idx else 1.0
                builder.add(root, weight)
                residuals.subtract(root.as_tree(weight))
        finally:
            residuals.release()
        return builder.build()
