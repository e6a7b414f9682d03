"""Distributed training of a single gradient-boosted tree model for all stocks.

Two encodings keep it independent of the number of stocks and of gaps in their histories:

* The ticker is target-encoded as its mean training label. Ordering categories by their mean label
  gives the best squared-error splits, and the means stay in a DataFrame, whereas an indexer would
  have to hold every ticker in memory.
* Missing features are filled with a sentinel below all real values, so a split can isolate them.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from yearahead.models.boosting import BinnedRows
from yearahead.models.hyperparams import Hyperparams
from yearahead.session import broadcast_if_small, materialize, call_concurrently
from yearahead.sources import filesystem

MISSING_FEATURE = -1e9

# Prior weight, in rows, used to smooth each ticker's mean towards the global mean.
TICKER_PRIOR_ROWS = 12

# Means are rounded to this many decimals so that summation order cannot change a model.
_MEAN_DECIMALS = 10

# Every tree level is a Spark job, so a task needs this many rows to justify its startup overhead.
_ROWS_PER_TASK = 40_000

# Above this row count, histogram-based training builds the same trees faster than Spark ML.
BINNED_FIT_ROWS = 250_000

# A fit caches all its rows. Above this row count one fit saturates the cluster, and concurrent
# fits would only evict each other's cached data, so they run one at a time.
LARGE_FIT_ROWS = 2_000_000
_large_fit_lock = threading.Lock()

_TICKER_SCHEMA = "stock string, ticker_effect double"


class NoLabelsError(ValueError):
    """There is no labelled row to learn from or to validate on."""


def ticker_totals(rows: DataFrame, *by: str) -> DataFrame:
    """Compute and materialize each stock's label count (``n``) and label sum (``total``)."""
    grouped = rows.filter("target IS NOT NULL").groupBy(*by, "stock")
    return materialize(
        grouped.agg(count("*").alias("n"), F.sum("target").alias("total"))
    )


@dataclass(frozen=True)
class InputEncoder:
    """Encodes a ticker and its features as the model's input vector.

    Attributes:
        ticker_effects: Smoothed mean label minus ``mean_target``, per ticker seen in training.
    """

    features: list[str]
    n_rows: int
    n_tickers: int
    mean_target: float
    ticker_effects: DataFrame

    @classmethod
    def fit(cls, totals: DataFrame, features: Sequence[str]) -> InputEncoder:
        """Fit the encoder on the :func:`ticker_totals` of the training rows."""
        n_tickers, n_rows, total = totals.agg(
            count("*"), F.sum("n"), F.sum("total")
        ).first()
        if not n_rows:
            raise NoLabelsError(
                "no labelled row to fit on: check the train months and label scope"
            )
        mean = round(total / n_rows, _MEAN_DECIMALS)
        effect = (col("total") - col("n") * mean) / (col("n") + TICKER_PRIOR_ROWS)
        effects = totals.select(
            "stock", F.round(effect, _MEAN_DECIMALS).alias("ticker_effect")
        )
        return cls(list(features), n_rows, n_tickers, mean, effects)

    @property
    def feature_values(self) -> list[str]:
        """SQL expressions for all inputs except the last one, the ticker effect."""
        return [
            f"coalesce(double(`{name}`), {MISSING_FEATURE}D)" for name in self.features
        ]

    def with_effect(self, rows: DataFrame) -> DataFrame:
        """Add ``ticker_effect`` and a ``seen`` flag; tickers unseen in training get effect 0."""
        effects = broadcast_if_small(self.ticker_effects, self.n_tickers)
        effect = col("ticker_effect")
        new_columns = {
            "seen": effect.isNotNull(),
            "ticker_effect": coalesce(effect, lit(0.0)),
        }
        return rows.join(effects, "stock", "left").withColumns(new_columns)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``inputs`` vector and a ``seen`` flag for tickers present in training."""
        inputs = array_to_vector(
            expr(f"array({', '.join(self.feature_values)}, ticker_effect)")
        )
        return self.with_effect(rows).withColumn("inputs", inputs).drop("ticker_effect")


@dataclass(frozen=True)
class ReturnModel:
    """A fitted model with the encoder and hyperparameters needed to score new rows."""

    encoder: InputEncoder
    trees: GBTRegressionModel
    hyperparams: Hyperparams

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted return as ``output_col``; finite even for unseen tickers or nulls."""
        return self.predict_encoded(self.encoder.encode(rows), output_col).drop(
            "seen", "inputs"
        )

    def predict_encoded(
        self, encoded: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Like :meth:`predict`, for already encoded rows. Keeps ``inputs`` for other models."""
        prediction = (
            col("_deviation") * self.hyperparams.shrinkage + self.encoder.mean_target
        )
        return (
            self.trees.transform(encoded)
            .withColumn(output_col, prediction)
            .drop("_deviation")
        )

    def errors_by_tree(self, rows: DataFrame) -> list[float]:
        """Return the mean squared error on labelled ``rows`` after each boosting iteration."""
        shrinkage = self.hyperparams.shrinkage
        label = (col("target") - self.encoder.mean_target) / shrinkage
        examples = self.encoder.encode(rows).select("inputs", label.alias("label"))
        return [
            shrinkage**2 * mse
            for mse in self.trees.evaluateEachIteration(examples, "squared")
        ]

    def save(self, folder: str) -> None:
        """Write the trees, ticker encoding, feature order and hyperparameters under ``folder``.

        Each save creates a new version, so jobs that loaded an earlier one are unaffected.
        """
        encoder_fields = dict(vars(self.encoder))
        effects = encoder_fields.pop("ticker_effects")
        spark = effects.sparkSession
        with filesystem.new_version(spark, folder) as path:
            call_concurrently(
                spark,
                lambda: effects.write.parquet(f"{path}/tickers"),
                lambda: self.trees.save(f"{path}/trees"),
            )
            filesystem.write_text(
                spark, f"{path}/encoder.json", json.dumps(encoder_fields)
            )
            self.hyperparams.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ReturnModel:
        """Load the latest complete version written by :meth:`save`."""
        path = filesystem.latest_version(spark, folder)
        encoder_fields = json.loads(filesystem.read_text(spark, f"{path}/encoder.json"))
        effects = spark.read.schema(_TICKER_SCHEMA).parquet(f"{path}/tickers")
        return cls(
            InputEncoder(**encoder_fields, ticker_effects=effects),
            GBTRegressionModel.load(f"{path}/trees"),
            Hyperparams.load(spark, path),
        )


def _in_fixed_order(rows: DataFrame, n_rows: int) -> DataFrame:
    repartitioned = rows.repartition(
        math.ceil(n_rows / _ROWS_PER_TASK), "stock", "date"
    )
    return repartitioned.sortWithinPartitions("stock", "date")


class TrainingData:
    """The labelled subset of materialized ``rows``, encoded once and reused across fits.

    Spark samples split candidates per partition, so rows are partitioned and sorted by content
    alone. This makes a fit deterministic regardless of input order or cluster size.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str], totals: DataFrame | None = None
    ) -> None:
        labelled = rows.filter("target IS NOT NULL")
        self.encoder = InputEncoder.fit(
            ticker_totals(rows) if totals is None else totals, features
        )
        label = (col("target") - self.encoder.mean_target).alias("label")
        self._binned = self._examples = None
        if self.encoder.n_rows > BINNED_FIT_ROWS:
            values = [
                expr(f"{sql} AS _{i}")
                for i, sql in enumerate(self.encoder.feature_values)
            ]
            self._binned = BinnedRows(
                labelled.select("stock", "date", label.cast("double"), *values),
                self.encoder.n_rows,
                self.encoder.with_effect,
                partial(_in_fixed_order, n_rows=self.encoder.n_rows),
            )
        else:
            ordered = _in_fixed_order(
                self.encoder.encode(labelled), self.encoder.n_rows
            )
            self._examples = materialize(ordered.select("inputs", label))

    def fit(self, hyperparams: Hyperparams | Mapping, seed: int) -> ReturnModel:
        """Fit gradient-boosted trees with squared-error loss."""
        hyperparams = Hyperparams.of(hyperparams)
        fit_trees = self._boost_examples
        if self._binned:
            # Binning caches nothing, so it can run outside the lock.
            self._binned.prepare(hyperparams.max_bins, seed)
            fit_trees = self._boost_binned
        with _large_fit_lock if self.encoder.n_rows > LARGE_FIT_ROWS else nullcontext():
            return ReturnModel(self.encoder, fit_trees(hyperparams, seed), hyperparams)

    def _boost_examples(
        self, hyperparams: Hyperparams, seed: int
    ) -> GBTRegressionModel:
        estimator = GBTRegressor(
            featuresCol="inputs",
            predictionCol="_deviation",
            lossType="squared",
            maxIter=hyperparams.n_trees,
            maxDepth=hyperparams.max_depth,
            # Spark fits twice the residual, so halve the step to get the intended learning rate.
            stepSize=hyperparams.learning_rate / 2,
            minInstancesPerNode=hyperparams.min_leaf_rows,
            featureSubsetStrategy=str(float(hyperparams.feature_fraction)),
            maxBins=hyperparams.max_bins,
            seed=seed,
        )
        return estimator.fit(self._examples)

    def _boost_binned(self, hyperparams: Hyperparams, seed: int) -> GBTRegressionModel:
        trees = self._binned.boost(hyperparams, seed)
        return trees.setFeaturesCol("inputs").setPredictionCol("_deviation")
