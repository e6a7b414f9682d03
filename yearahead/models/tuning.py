"""Time-series cross-validation and hyperparameter search.

Spark's ``CrossValidator`` trains each fold on all others, including later ones, so it cannot do
expanding-window folds. Here every fit is a distributed job, and only its metrics are collected.
"""

from __future__ import annotations

import logging
import math
import random
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations_with_replacement
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, explode, when

from yearahead.config import RunConfig
from yearahead.functions.months import MonthRange
from yearahead.models.hyperparams import Hyperparams
from yearahead.models.trees import NoLabelsError, TrainingData, ticker_totals
from yearahead.operators.splits import Fold, expanding_folds
from yearahead.session import map_concurrently

logger = logging.getLogger(__name__)

# The hyperparameter grid, and the low-cost configuration that the search starts from.
SEARCH_SPACE = {
    "n_trees": (4, 8, 16, 32, 64, 128, 256),
    "max_depth": (2, 3, 4, 5, 6, 8),
    "learning_rate": (0.05, 0.1, 0.2, 0.4, 0.8),
    "min_leaf_rows": (5, 20, 80, 320, 1280),
    "feature_fraction": (0.4, 0.6, 0.8, 1.0),
    "max_bins": (16, 32, 64, 128),
}
FIRST_TRIAL = Hyperparams(n_trees=4, max_depth=3, learning_rate=0.2)

# Changing the shrinkage needs no refit, so every trial uses the best of these values.
SHRINKAGES = tuple(step / 20 for step in range(1, 21))


class FoldScore(NamedTuple):
    """Means over a fold's validation rows, with labels centred on the mean training label.

    Attributes:
        baseline_mse: Mean squared label, which is the MSE of a constant forecast.
        agreement: Mean product of the label and the ensemble output.
        boldness: Mean squared ensemble output.
    """

    fold: int
    n_fit: int
    n_validate: int
    baseline_mse: float
    agreement: float
    boldness: float

    def mse(self, shrinkage: float) -> float:
        """Return the validation MSE for the given shrinkage."""
        gain = shrinkage * (2 * self.agreement - shrinkage * self.boldness)
        return max(self.baseline_mse - gain, 0.0)


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its per-fold scores."""

    hyperparams: Hyperparams
    folds: tuple[FoldScore, ...]

    @property
    def errors(self) -> list[float]:
        return [fold.mse(self.hyperparams.shrinkage) for fold in self.folds]

    @property
    def cv_mse(self) -> float:
        return fmean(self.errors)

    @property
    def baseline_mse(self) -> float:
        return fmean(fold.baseline_mse for fold in self.folds)

    @property
    def n_fit(self) -> int:
        return sum(fold.n_fit for fold in self.folds)

    def with_shrinkage(self, shrinkage: float) -> Trial:
        return replace(self, hyperparams=replace(self.hyperparams, shrinkage=shrinkage))


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest cross-validation MSE; ties go to the earliest."""
    return min(trials, key=lambda trial: trial.cv_mse)


class CrossValidation:
    """Folds of a materialized training set, each with an encoder fitted on its own training rows.

    A fold with no labelled training or validation rows is an error unless ``skip_empty`` is set.
    """

    def __init__(
        self, train: DataFrame, config: RunConfig, skip_empty: bool = False
    ) -> None:
        self._train = train
        self._config = config
        self.folds = []
        n_labels = dict(train.groupBy("date").agg(count("target")).collect())
        months = MonthRange.around(
            min(n_labels, default=None), max(n_labels, default=None)
        )
        for fold in expanding_folds(months, config.tuning.folds, config.tuning.gap):
            if any(map(n_labels.get, fold.fit)) and any(
                map(n_labels.get, fold.validate)
            ):
                self.folds.append(fold)
            elif not skip_empty:
                raise NoLabelsError(
                    f"fold {fold.number} has no labelled row to fit or validate on"
                )
        self._fit_data = self._prepare() if self.folds else []

    def _prepare(self) -> list[TrainingData]:
        fold_ids = array(*(when(fold.fit.covers(), fold.number) for fold in self.folds))
        by_fold = self._train.withColumn("fold", explode(fold_ids)).filter(
            "fold IS NOT NULL"
        )
        totals = ticker_totals(by_fold, "fold")
        features = self._config.features.names

        def encode_fold(fold: Fold) -> TrainingData:
            fold_totals = totals.filter(col("fold") == fold.number)
            return TrainingData(
                self._train.filter(fold.fit.covers()), features, fold_totals
            )

        return map_concurrently(self._train.sparkSession, encode_fold, self.folds)

    def _score(
        self, candidates: Sequence[Hyperparams], fold: Fold, data: TrainingData
    ) -> list[FoldScore]:
        """Fit every candidate on one fold and score all in one pass over its validation rows."""
        without_shrinkage = [
            replace(candidate, shrinkage=1.0) for candidate in candidates
        ]
        fit = partial(data.fit, seed=self._config.seed)
        models = map_concurrently(self._train.sparkSession, fit, without_shrinkage)
        validation_df = self._train.filter(fold.validate.covers()).filter(
            "target IS NOT NULL"
        )
        validation_df = data.encoder.encode(validation_df)
        mean = data.encoder.mean_target
        label, moment_exprs = col("target") - mean, []
        for index, model in enumerate(models):
            validation_df = model.predict_encoded(validation_df, f"_prediction_{index}")
            output = col(f"_prediction_{index}") - mean
            pairs = combinations_with_replacement((label, output), 2)
            moment_exprs.append(array(*(avg(a * b) for a, b in pairs)))
        n_validate, *scores = validation_df.agg(count("*"), *moment_exprs).first()
        return [
            FoldScore(fold.number, data.encoder.n_rows, n_validate, *score)
            for score in scores
        ]

    def evaluate(self, candidates: Sequence[Hyperparams]) -> list[Trial]:
        """Fit and score every candidate on every fold concurrently."""
        spark = self._train.sparkSession
        folds = zip(self.folds, self._fit_data)
        results = map_concurrently(
            spark, lambda fold: self._score(candidates, *fold), folds
        )
        return [
            Trial(candidate, tuple(scores))
            for candidate, *scores in zip(candidates, *results)
        ]


def _find_untried_neighbour(
    start: Hyperparams, tried: Sequence[Hyperparams], rng: random.Random
) -> Hyperparams:
    """Random-walk from ``start`` to an untried configuration, stepping two parameters at a time."""
    candidate = start
    while candidate in tried:
        for name in rng.sample(list(SEARCH_SPACE), 2):
            values = SEARCH_SPACE[name]
            index = values.index(getattr(candidate, name)) + rng.choice((-1, 1))
            candidate = replace(
                candidate, **{name: values[min(max(index, 0), len(values) - 1)]}
            )
    return candidate


def search(cv: CrossValidation, config: RunConfig) -> list[Trial]:
    """Minimise the cross-validation MSE within the ``config.tuning`` budget; return all trials.

    This seeded local search starts from a low-cost configuration and only tries neighbours of the
    best one so far, so models get more expensive only while the error improves.
    """
    start_time = time.monotonic()
    tuning = config.tuning
    rng = random.Random(config.seed)
    max_trials = min(
        tuning.max_trials or math.inf, math.prod(map(len, SEARCH_SPACE.values()))
    )
    trials: list[Trial] = []
    candidates: list[Hyperparams] = []
    while True:
        best_params = (
            candidates[trials.index(best_trial(trials))] if trials else FIRST_TRIAL
        )
        for _ in range(min(tuning.parallel_trials, max_trials - len(trials))):
            candidates.append(_find_untried_neighbour(best_params, candidates, rng))
        for trial in cv.evaluate(candidates[len(trials) :]):
            trials.append(
                best_trial(
                    [trial.with_shrinkage(shrinkage) for shrinkage in SHRINKAGES]
                )
            )
        elapsed = time.monotonic() - start_time
        logger.info(
            "%d trials in %.0f s, best %g",
            len(trials),
            elapsed,
            best_trial(trials).cv_mse,
        )
        timed_out = (
            tuning.budget_seconds is not None and elapsed >= tuning.budget_seconds
        )
        if timed_out or len(trials) == max_trials:
            return trials


def tune_hyperparams(train: DataFrame, config: RunConfig) -> Hyperparams:
    """Return the best hyperparameters on the labelled folds, or the defaults if there are none."""
    cv = CrossValidation(train, config, skip_empty=True)
    return best_trial(search(cv, config)).hyperparams if cv.folds else Hyperparams()
