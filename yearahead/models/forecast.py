"""Pipeline for forecasting expected returns from a return panel: split, tune, fit and score."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from yearahead.config import DEFAULTS, RunConfig
from yearahead.functions.months import MonthRange, shift_months
from yearahead.models.hyperparams import Hyperparams
from yearahead.models.trees import (
    NoLabelsError,
    ReturnModel,
    TrainingData,
    ticker_totals,
)
from yearahead.models.tuning import tune_hyperparams
from yearahead.operators.panel import Panel
from yearahead.operators.splits import DatasetSplits, build_splits, build_model_table
from yearahead.session import (
    materialize,
    map_concurrently,
    call_concurrently,
    small_table,
)

logger = logging.getLogger(__name__)


def train_model(
    train: DataFrame,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping | None = None,
    totals: DataFrame | None = None,
) -> ReturnModel:
    """Fit a model on all labelled rows of ``train``, which should be materialized.

    If ``hyperparams`` is None, they are tuned first; an empty mapping selects the defaults. The
    values used are stored in the model's ``hyperparams``. Pass ``totals`` to reuse precomputed
    :func:`ticker_totals` for these rows.
    """
    prepare_data = partial(TrainingData, train, config.features.names, totals)
    if hyperparams is not None:
        return prepare_data().fit(hyperparams, config.seed)
    tune = partial(tune_hyperparams, train, config)
    training_data, tuned_hyperparams = call_concurrently(
        train.sparkSession, prepare_data, tune
    )
    return training_data.fit(tuned_hyperparams, config.seed)


def train_if_labelled(
    train: DataFrame, config: RunConfig, hyperparams: Hyperparams | Mapping | None
) -> ReturnModel | None:
    """Call :func:`train_model`, returning None instead of raising if there are no labels."""
    try:
        return train_model(train, config, hyperparams)
    except NoLabelsError as error:
        logger.warning("no model is fitted: %s", error)
        return None


def with_prediction(df: DataFrame, model: ReturnModel | None) -> DataFrame:
    """Add the model's ``prediction`` column, which is null if ``model`` is None."""
    if model is None:
        return df.withColumn("prediction", lit(None).cast("double"))
    return model.predict(df)


@dataclass(frozen=True)
class Forecast:
    """A model fitted on the training set only, with predictions for the test and forecast sets."""

    sets: DatasetSplits
    model: ReturnModel

    @property
    def predictions(self) -> DataFrame:
        """``(split, stock, date, target, prediction)`` for the test and forecast rows."""
        predictions_df = self.model.predict(self.sets.held_out())
        return predictions_df.select("split", "stock", "date", "target", "prediction")

    @property
    def test_predictions(self) -> DataFrame:
        """``(stock, date, prediction)`` for the test months."""
        return self.model.predict(self.sets.test).select("stock", "date", "prediction")

    @property
    def expected_returns(self) -> DataFrame:
        """``(stock, date, mu_forecast)`` for the panel's last month."""
        predictions_df = self.model.predict(self.sets.forecast, "mu_forecast")
        return predictions_df.select("stock", "date", "mu_forecast")

    @property
    def learning_curve(self) -> DataFrame:
        """Train and test MSE by tree count, with a baseline predicting the mean training label."""
        trees = self.model.trees.trees
        spark = self.sets.train.sparkSession

        def evaluate_split(df: DataFrame) -> tuple:
            labelled_df = df.filter("target IS NOT NULL")
            squared_error = (col("target") - self.model.encoder.mean_target) ** 2
            n_rows, baseline_mse = labelled_df.agg(
                count("*"), avg(squared_error)
            ).first()
            mse_by_tree = (
                self.model.errors_by_tree(labelled_df)
                if n_rows
                else [None] * len(trees)
            )
            return n_rows, baseline_mse, mse_by_tree

        counts, baseline_mse, mse_by_tree = zip(
            *map_concurrently(spark, evaluate_split, self.sets[:2])
        )
        best_idx = mse_by_tree[1].index(min(mse_by_tree[1])) if counts[1] else None
        rows = [
            (
                tree_idx + 1,
                (tree.numNodes + 1) // 2,
                *counts,
                *baseline_mse,
                *mse,
                tree_idx == best_idx,
            )
            for tree_idx, (tree, *mse) in enumerate(zip(trees, *mse_by_tree))
        ]
        schema = (
            "n_trees int, n_leaves int, n_train bigint, n_test bigint, target_var double,"
            " baseline_mse double, train_mse double, test_mse double, best boolean"
        )
        return small_table(spark, rows, schema)


def forecast_returns(
    panel: Panel,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping | None = None,
) -> Forecast:
    """Forecast returns for every stock in a panel, tuning first unless ``hyperparams`` are given."""
    splits = build_splits(panel, config)
    return Forecast(splits, train_model(splits.train, config, hyperparams))


def compare_with_refit(
    splits: DatasetSplits, config: RunConfig, hyperparams: Hyperparams
) -> DataFrame:
    """Compare each stock's forecasts from the train-only model and one refitted on train and test."""
    train_test_df = splits.train.withColumn("is_train", lit(True)).unionByName(
        splits.test.withColumn("is_train", lit(False))
    )
    split_totals_df = ticker_totals(train_test_df, "is_train")
    combined_totals_df = materialize(
        split_totals_df.groupBy("stock").agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            expr("sum(IF(is_train, n, 0)) AS n_train"),
        )
    )
    train_only_model, refitted_model = call_concurrently(
        train_test_df.sparkSession,
        partial(
            train_model,
            splits.train,
            config,
            hyperparams,
            split_totals_df.filter("is_train"),
        ),
        partial(train_model, train_test_df, config, hyperparams, combined_totals_df),
    )
    forecast_df = refitted_model.predict(
        train_only_model.predict(splits.forecast, "mu_train_only"), "mu_forecast"
    )
    counts_df = combined_totals_df.selectExpr(
        "stock", "n_train", "n - n_train AS n_test"
    )
    forecast_df = forecast_df.join(counts_df, "stock", "left").fillna(
        {"n_train": 0, "n_test": 0}
    )
    return forecast_df.select(
        "stock", "date", "n_train", "n_test", "mu_train_only", "mu_forecast"
    )


def walk_forward(
    panel: Panel, config: RunConfig, hyperparams: Hyperparams, years: Sequence[int]
) -> DataFrame:
    """Predict each year with a model fitted only on labels fully realised by that January."""
    months = MonthRange(config.train.first, date(max(years), 12, 1))
    dataset_df = materialize(build_model_table(panel, config, months))

    def predict_year(year: int) -> DataFrame:
        test_months = MonthRange(date(year, 1, 1), date(year, 12, 1))
        train_months = MonthRange(
            months.first, shift_months(test_months.first, -config.horizon)
        )
        model = train_model(
            dataset_df.filter(train_months.covers()), config, hyperparams
        )
        return model.predict(dataset_df.filter(test_months.covers())).select(
            "stock",
            "date",
            lit(year).alias("test_year"),
            lit(model.encoder.n_rows).cast("bigint").alias("n_train"),
            "target",
            "prediction",
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(dataset_df.sparkSession, predict_year, years),
    )
