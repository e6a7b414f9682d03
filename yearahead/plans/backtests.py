"""Jobs that generate benchmark forecasts and compare models on the test months."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from yearahead.config import DEFAULTS, RunConfig
from yearahead.functions.months import MonthRange
from yearahead.models import arima, autoregression, backtest, benchmarks, cross_section
from yearahead.models.hyperparams import SMALL_MODEL, Hyperparams
from yearahead.operators.labels import build_labels
from yearahead.plans.inputs import load_resolved_panel, load_supplier_panel
from yearahead.sources.tables import read_table


def historical_average_forecast(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute benchmark forecasts from each stock's trailing average return.

    One row per ``split`` (test or forecast), ``stock`` and month (``date``), with a forecast
    ``avg_<window>`` per lookback window.
    """
    return benchmarks.average_forecasts(
        load_supplier_panel(spark, data_dir), config
    ).drop("target")


def autoregressive_forecast(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, order: int = 3
) -> DataFrame:
    """Forecast compounded returns with an autoregressive model fitted to each stock.

    One row per ``split`` (test or forecast), ``stock`` and month (``date``), with ``n_obs`` and
    ``prediction``.
    """
    return autoregression.forecast(load_supplier_panel(spark, data_dir), config, order)


def autoregressive_order_selection(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, max_order: int = 3
) -> DataFrame:
    """Select each stock's best ARIMA(p, d, 0) order by AIC.

    One row per ``stock`` that has enough history, with ``p``, ``d``, ``n_obs``, ``resid_var`` and
    ``aic``.
    """
    return autoregression.select_orders(
        load_supplier_panel(spark, data_dir), config, max_order
    )


def auto_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    max_p: int = 2,
    max_q: int = 2,
) -> DataFrame:
    """Forecast compounded returns with a full ARIMA model, selecting the orders per stock.

    One row per ``split`` (test or forecast), ``stock`` and month (``date``), with the orders ``p``,
    ``d`` and ``q``, ``n_obs``, ``aicc`` and ``prediction``.
    """
    return arima.forecast(load_supplier_panel(spark, data_dir), config, max_p, max_q)


def ensemble_forecast(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Average each external forecast with the 12-month benchmark.

    One row per ``model_name``, ``stock`` and month (``date``), with ``predicted``, ``benchmark``
    and ``ensemble``.
    """
    submissions = read_table(spark, data_dir, "outside_forecasts")
    panel = load_supplier_panel(spark, data_dir)
    return benchmarks.with_benchmark_ensemble(submissions, panel, config.horizon)


def _run_external_backtest(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> backtest.Backtest:
    submissions = read_table(spark, data_dir, "outside_forecasts")
    return backtest.backtest_external_models(
        load_supplier_panel(spark, data_dir), submissions, config
    )


def backtest_models(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Evaluate benchmarks, external models and their ensembles, and select the best.

    One row per ``model``, with the ``n_rows`` evaluated, their ``coverage`` of the test labels,
    ``mse``, ``mae``, ``bias`` and ``chosen``.
    """
    return _run_external_backtest(spark, data_dir, config).scores()


def selected_expected_returns(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the latest forecasts of the model selected by :func:`backtest_models`.

    One row per ``stock`` that the ``model`` forecasts in the last month (``date``), with
    ``mu_forecast``.
    """
    return _run_external_backtest(spark, data_dir, config).expected_returns()


def best_model_per_stock(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Select the model with the lowest test error for each stock.

    One row per ``stock``, with the best ``model``, its ``mse`` over ``n_rows``, and
    ``n_candidates``.
    """
    return _run_external_backtest(spark, data_dir, config).winner_per_stock()


def backtest_trees_against_benchmarks(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping | None = SMALL_MODEL,
) -> DataFrame:
    """Evaluate the tree model, benchmarks and an ensemble on the same rows, and select the best.

    One row per ``model``, with ``n_rows``, ``mse``, ``chosen``, and ``benchmark_mse`` for the
    non-tree models.

    ``hyperparams=None`` tunes the tree model first.
    """
    results, _ = backtest.backtest_tree_model(
        load_resolved_panel(spark, data_dir), config, hyperparams
    )
    benchmark_mse = when(~col("model").isin("trees", "ensemble"), col("mse"))
    return results.scores().select(
        "model", "n_rows", benchmark_mse.alias("benchmark_mse"), "mse", "chosen"
    )


def _forecasts_and_labels(
    spark: SparkSession, data_dir: str, config: RunConfig
) -> tuple[DataFrame, DataFrame]:
    submissions = read_table(spark, data_dir, "outside_forecasts")
    months = MonthRange.of(submissions, "as_of")
    labels_df = build_labels(
        load_supplier_panel(spark, data_dir), config.horizon, config.label_scope, months
    )
    return benchmarks.get_latest_forecasts(submissions), labels_df


def monthly_rank_correlation(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each external model's monthly rank correlation with realised returns.

    One row per ``model_name`` and month (``date``), with ``n_stocks``, Spearman's ``rank_corr`` and
    the directional accuracy, ``hit_rate``.
    """
    return cross_section.rank_correlations(
        *_forecasts_and_labels(spark, data_dir, config)
    )


def forecast_decile_returns(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare predicted and realised returns by decile of each external model's monthly forecasts.

    One row per ``model_name``, month (``date``) and ``decile``, with ``n_stocks``,
    ``mean_predicted``, ``n_labelled`` and ``mean_target``.
    """
    return cross_section.decile_returns(*_forecasts_and_labels(spark, data_dir, config))


def top_expected_returns(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return each external model's top stocks by monthly forecast, flagging new entries.

    One row per ``model_name``, month (``date``) and rank (``place``), with ``stock``, ``predicted``
    and ``is_new``.
    """
    submissions = read_table(spark, data_dir, "outside_forecasts")
    return cross_section.select_top_forecasts(
        benchmarks.get_latest_forecasts(submissions), size
    )
