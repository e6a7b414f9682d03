"""Hyperparameters for the gradient-boosted tree model."""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields

from pyspark.sql import SparkSession

from yearahead.sources import filesystem

HYPERPARAMS_FILE = "hyperparams.json"

# Names that other boosting libraries use for the same hyperparameters.
_ALIASES = {
    "n_estimators": "n_trees",
    "min_child_samples": "min_leaf_rows",
    "colsample_bytree": "feature_fraction",
    "max_bin": "max_bins",
}

# Other libraries' L1 and L2 penalties on leaf values, which Spark's trees do not support.
_UNSUPPORTED = ("reg_alpha", "reg_lambda")


@dataclass(frozen=True)
class Hyperparams:
    """Defaults give a standard full-size model: 100 trees of up to 32 leaves, no shrinkage.

    Attributes:
        feature_fraction: Fraction of the features considered at each split.
        shrinkage: Factor that scales the predicted deviation from the mean label.
            The learning rate alone cannot do this, as the first tree always has full weight.
    """

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    feature_fraction: float = 1.0
    max_bins: int = 32
    shrinkage: float = 1.0

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.min_leaf_rows, self.max_bins - 1) < 1:
            raise ValueError(f"counts must be positive and bins at least 2: {self}")
        if not all(
            0 < x <= 1
            for x in (self.learning_rate, self.feature_fraction, self.shrinkage)
        ):
            raise ValueError(f"rates and shares must be above 0 and at most 1: {self}")

    @classmethod
    def of(cls, params: Hyperparams | Mapping) -> Hyperparams:
        """Build from a mapping, filling in defaults. Accepts aliases from other libraries."""
        if isinstance(params, cls):
            return params
        values = {_ALIASES.get(name, name): value for name, value in params.items()}
        if "num_leaves" in values:
            values.setdefault(
                "max_depth", math.ceil(math.log2(values.pop("num_leaves")))
            )
        if "log_max_bin" in values:
            values.setdefault("max_bins", 2 ** values.pop("log_max_bin") - 1)
        for name in _UNSUPPORTED:
            if values.pop(name, 0):
                warnings.warn(
                    f"{name} has no effect; use shrinkage instead", stacklevel=2
                )
        unknown = values.keys() - {field.name for field in fields(cls)}
        if unknown:
            raise ValueError(f"unknown hyperparameters: {sorted(unknown)}")
        return cls(**values)

    @classmethod
    def from_json(cls, text: str) -> Hyperparams:
        return cls.of(json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the hyperparameters to a JSON file in ``folder``."""
        filesystem.write_text(spark, f"{folder}/{HYPERPARAMS_FILE}", self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Hyperparams:
        """Load the hyperparameters written by :meth:`save`."""
        return cls.from_json(
            filesystem.read_text(spark, f"{folder}/{HYPERPARAMS_FILE}")
        )


# Default for jobs that neither tune nor receive hyperparameters. Annual returns are mostly noise,
# so a few trees with shrinkage forecast as well as the full-size model.
SMALL_MODEL = Hyperparams(n_trees=6, max_depth=3, learning_rate=0.2, shrinkage=0.7)
