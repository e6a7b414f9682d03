"""Spark ML's random sampling and model class, adapted for histogram-based trees.

Reusing them makes a seed produce the same model whichever trainer the data size selects, and lets
all models be scored and saved the same way. PySpark wraps neither, so they are accessed via Py4J.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import TYPE_CHECKING

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

if TYPE_CHECKING:
    from yearahead.models.boosting import Node

_GENERATOR = "org.apache.spark.util.random.XORShiftRandom"


def sample_for_split_candidates(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows that Spark ML would use to find split candidates."""
    spark = df.sparkSession
    sample_seed = getattr(spark._jvm, _GENERATOR)(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def generate_feature_subsets(
    spark: SparkSession, n_features: int, fraction: float, seed: int
) -> Iterator[list[int]]:
    """Return an iterator of candidate feature subsets, one per node of the tree with this seed."""
    subset_size = math.ceil(fraction * n_features)
    if subset_size == n_features:
        return repeat(list(range(n_features)))
    seed_rng = spark._jvm.java.util.Random(seed)
    rng_class = getattr(spark._jvm, _GENERATOR)

    def sample_subset() -> list[int]:
        reservoir = list(range(subset_size))
        rng = rng_class(seed_rng.nextLong())
        for candidate in range(subset_size, n_features):
            index = int(rng.nextDouble() * (candidate + 1))
            if index < subset_size:
                reservoir[index] = candidate
        return reservoir

    return iter(sample_subset, None)


class ModelBuilder:
    """Builds a Spark ML model over raw feature values from trees fitted on binned features."""

    def __init__(self, spark: SparkSession, edges: Sequence[np.ndarray]) -> None:
        self._edges = edges
        self._gateway = spark.sparkContext._gateway
        spark_package = spark._jvm.org.apache.spark
        self._double = spark._jvm.double
        tree_package = spark_package.ml.tree
        self._models = spark_package.ml.regression
        self._leaf = tree_package.LeafNode
        self._inner = tree_package.InternalNode
        self._split = tree_package.ContinuousSplit
        self._statistics = spark_package.mllib.tree.impurity.VarianceCalculator
        self._name = f"gbtr_{uuid.uuid4().hex[:12]}"
        self._trees = []
        self._weights = []

    def _array(self, element_type, items: Sequence):
        array = self._gateway.new_array(element_type, len(items))
        array[:] = items
        return array

    def _node(self, node: Node, scale: int):
        n_rows = float(node.n_rows)
        mean = scale * node.mean
        variance = scale**2 * node.variance
        sums = [n_rows, n_rows * mean, n_rows * (variance + mean * mean)]
        statistics = self._statistics(self._array(self._double, sums), int(n_rows))
        if not node.children:
            return self._leaf(mean, variance, statistics)
        feature, split_bin = node.cut
        split = self._split(feature, float(self._edges[feature][split_bin]))
        left, right = (self._node(child, scale) for child in node.children)
        return self._inner(
            mean, variance, scale**2 * node.gain, left, right, split, statistics
        )

    def add(self, root: Node, weight: float) -> None:
        """Append a tree to the ensemble with the given ``weight``."""
        # After the first tree, Spark ML stores twice the values at half the weight.
        scale = 2 if self._trees else 1
        uid = f"{self._name}_{len(self._trees)}"
        jroot = self._node(root, scale)
        self._trees.append(
            self._models.DecisionTreeRegressionModel(uid, jroot, len(self._edges))
        )
        self._weights.append(weight / scale)

    def build(self) -> GBTRegressionModel:
        trees = self._array(self._models.DecisionTreeRegressionModel, self._trees)
        weights = self._array(self._double, self._weights)
        jmodel = self._models.GBTRegressionModel(
            self._name, trees, weights, len(self._edges)
        )
        return GBTRegressionModel(jmodel)
