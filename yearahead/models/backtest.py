"""Backtest forecasts against realised returns and select the best model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct

from yearahead.config import RunConfig
from yearahead.functions.months import MonthRange
from yearahead.models import autoregression
from yearahead.models.benchmarks import (
    AVERAGE_WINDOWS,
    ENSEMBLE_WINDOW,
    average_forecasts,
    get_latest_forecasts,
    ensemble,
)
from yearahead.models.forecast import forecast_returns
from yearahead.models.hyperparams import Hyperparams
from yearahead.operators.panel import STOCK_MONTH, Panel
from yearahead.session import materialize, call_concurrently

# Prevents selecting a model that forecasts only a few easy-to-predict stocks.
MIN_COVERAGE = 0.5

# Errors that are equal when rounded to this many decimals are treated as tied.
_TIE_DECIMALS = 12

_ROW_KEY = ["split", *STOCK_MONTH]
_ROW_COLUMNS = [*_ROW_KEY, "target"]
_LABELLED_TEST_FILTER = "split = 'test' AND target IS NOT NULL"


@dataclass(frozen=True)
class Backtest:
    """Predictions from several models for the same test and forecast rows.

    Attributes:
        rows: The ``(split, stock, date, target)`` rows that each model is expected to cover.
        candidates: The same columns plus ``model`` and a non-null ``prediction``.
    """

    rows: DataFrame
    candidates: DataFrame

    @property
    def _errors(self) -> DataFrame:
        return self.candidates.filter(_LABELLED_TEST_FILTER).withColumn(
            "error", expr("prediction - target")
        )

    @cached_property
    def _scores(self) -> DataFrame:
        n_test_rows = self.rows.filter(_LABELLED_TEST_FILTER).agg(count("*")).scalar()
        scores_df = self._errors.groupBy("model").agg(
            count("*").alias("n_rows"),
            expr("avg(error * error) AS mse"),
            expr("avg(abs(error)) AS mae"),
            avg("error").alias("bias"),
        )
        coverage = (col("n_rows") / n_test_rows).alias("coverage")
        return materialize(
            scores_df.select("model", "n_rows", coverage, "mse", "mae", "bias")
        )

    @cached_property
    def winner(self) -> str | None:
        """The lowest-MSE model that meets ``MIN_COVERAGE``, or None if no model qualifies."""
        eligible_df = self._scores.filter(col("coverage") >= MIN_COVERAGE)
        best_row = eligible_df.orderBy("mse", "model").first()
        return best_row.model if best_row else None

    def scores(self) -> DataFrame:
        """Return each model's scored row count, coverage, MSE, MAE, bias and ``chosen`` flag."""
        return self._scores.withColumn("chosen", col("model").eqNullSafe(self.winner))

    def expected_returns(self) -> DataFrame:
        """Return the selected model's ``(stock, date, model, mu_forecast)`` for the last month."""
        latest_df = self.candidates.filter("split = 'forecast'").filter(
            col("model") == self.winner
        )
        return latest_df.selectExpr(
            "stock", "date", "model", "prediction AS mu_forecast"
        )

    def winner_per_stock(self) -> DataFrame:
        """Return each stock's lowest-MSE model among those covering all its labelled test rows."""
        expected_counts_df = (
            self.rows.filter(_LABELLED_TEST_FILTER)
            .groupBy("stock")
            .agg(count("*").alias("n_rows"))
        )
        sort_key = struct(F.round("mse", _TIE_DECIMALS), "model", "mse")
        return (
            self._errors.groupBy("stock", "model")
            .agg(
                count("*").cast("int").alias("n_rows"),
                expr("avg(error * error) AS mse"),
            )
            .join(expected_counts_df, ["stock", "n_rows"])
            .groupBy("stock", "n_rows")
            .agg(
                count("*").cast("int").alias("n_candidates"),
                F.min(sort_key).alias("best"),
            )
            .select("stock", "best.model", "n_rows", "n_candidates", "best.mse")
        )


def _unpivot_predictions(
    wide_df: DataFrame, model_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per non-null prediction. ``model_columns`` maps model names to columns."""
    columns = [col(column).alias(name) for name, column in model_columns.items()]
    return wide_df.unpivot(_ROW_COLUMNS, columns, "model", "prediction").filter(
        "prediction IS NOT NULL"
    )


def backtest_external_models(
    panel: Panel, submissions_df: DataFrame, config: RunConfig
) -> Backtest:
    """Backtest the trailing averages and each external model, alone and ensembled with an average."""
    benchmarks_df = materialize(average_forecasts(panel, config))
    averages_df = _unpivot_predictions(
        benchmarks_df, {f"{w}m_avg": f"avg_{w}" for w in AVERAGE_WINDOWS}
    )

    def build_external_candidates(split: str, months: MonthRange) -> DataFrame:
        return (
            get_latest_forecasts(submissions_df.filter(months.covers("as_of")))
            .withColumns({"split": lit(split), "outside": col("predicted")})
            .join(benchmarks_df, _ROW_KEY)
            .withColumn("ensemble", ensemble("outside", f"avg_{ENSEMBLE_WINDOW}"))
            .selectExpr(
                "*",
                "stack(2, 'outside:', outside, 'ensemble:', ensemble) AS (kind, mu)",
            )
            .selectExpr(
                *_ROW_COLUMNS, "concat(kind, model_name) AS model", "mu AS prediction"
            )
            .filter("prediction IS NOT NULL")
        )

    # Use one union branch per split, so filtering on a split scans only that split's submissions.
    external_df = build_external_candidates("test", config.test).unionByName(
        build_external_candidates("forecast", panel.last_month)
    )
    return Backtest(benchmarks_df, averages_df.unionByName(external_df))


def backtest_tree_model(
    panel: Panel, config: RunConfig, hyperparams: Hyperparams | Mapping | None = None
) -> tuple[Backtest, Hyperparams]:
    """Backtest the tree model, an AR model, two trailing averages and a tree/average ensemble.

    All five are scored on the test rows where every model has a prediction. Also returns the tree
    model's hyperparameters, which are tuned on the training set unless provided.
    """

    def forecast_baselines() -> DataFrame:
        ar_df = autoregression.forecast(panel, config).withColumnRenamed(
            "prediction", "lagged"
        )
        return materialize(
            average_forecasts(panel, config, (12, 60)).join(ar_df, _ROW_KEY)
        )

    baselines_df, tree_forecast = call_concurrently(
        panel.records.sparkSession,
        forecast_baselines,
        lambda: forecast_returns(panel, config, hyperparams),
    )
    wide_df = materialize(
        tree_forecast.predictions.selectExpr(*_ROW_KEY, "prediction AS trees")
        .join(baselines_df, _ROW_KEY)
        .withColumn("ensemble", ensemble("trees", f"avg_{ENSEMBLE_WINDOW}"))
    )
    model_columns = {
        "trees": "trees",
        "autoregressive": "lagged",
        "12m_avg": "avg_12",
        "60m_avg": "avg_60",
        "ensemble": "ensemble",
    }
    has_all_predictions = " AND ".join(
        f"{column} IS NOT NULL" for column in model_columns.values()
    )
    backtest_df = wide_df.filter(f"split = 'forecast' OR {has_all_predictions}")
    return (
        Backtest(backtest_df, _unpivot_predictions(backtest_df, model_columns)),
        tree_forecast.model.hyperparams,
    )
