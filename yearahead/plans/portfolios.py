"""Jobs for risk estimation and portfolio construction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.models import backtest
from yearahead.models.hyperparams import Hyperparams
from yearahead.operators.panel import Panel
from yearahead.plans.inputs import load_resolved_panel, load_supplier_panel
from yearahead.portfolio import factors, shrinkage, similarity
from yearahead.portfolio.allocation import (
    Allocation,
    allocate,
    realised_risk,
    rebalanced_backtest,
)
from yearahead.portfolio.covariance import PortfolioRisk, pairwise_covariances
from yearahead.portfolio.members import PortfolioLabels, return_matrices
from yearahead.session import resolve_output_dir, call_concurrently
from yearahead.sources.tables import read_table, save_result


def _members_and_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Panel]:
    return read_table(spark, data_dir, "portfolio_members"), load_resolved_panel(
        spark, data_dir
    )


def portfolio_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide return panel for each portfolio, with members in list order.

    One row per ``portfolio_id`` and month (``date``), with the arrays ``stocks`` and ``rets``.
    """
    return return_matrices(*_members_and_panel(spark, data_dir))


def portfolio_complete_labels(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return each portfolio's labels for the months in which every member is labelled.

    One row per ``portfolio_id``, ``stock`` and fully labelled month (``date``), with ``target``.
    """
    return PortfolioLabels.of(
        *_members_and_panel(spark, data_dir), config.horizon
    ).complete()


def label_blockers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report how each member's missing labels reduce its portfolio's label coverage.

    One row per ``portfolio_id`` and ``stock``, counting the months in which all members are
    labelled (``n_complete``), this member is unlabelled (``n_unlabelled``) and only this member is
    unlabelled (``n_sole``). Dropping the member would recover ``n_sole`` months.
    """
    labels = PortfolioLabels.of(*_members_and_panel(spark, data_dir), config.horizon)
    return labels.blockers(config.horizon)


def pairwise_covariance(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute training-period covariance and correlation for stock pairs that share a portfolio.

    One row per ``stock_a`` and ``stock_b``, with ``n_portfolios``, the overlapping ``n_months``,
    the monthly ``covariance`` and ``correlation``.
    """
    return pairwise_covariances(*_members_and_panel(spark, data_dir), config.train)


def portfolio_covariance(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate each portfolio's annualised covariance matrix over the training period.

    One row per ``portfolio_id``, ``stock_a`` and ``stock_b`` in the upper triangle, with the
    portfolio's overlapping ``n_months`` and the ``covariance``.
    """
    return PortfolioRisk(
        *_members_and_panel(spark, data_dir), config.train
    ).covariances()


def minimum_variance_portfolio(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's minimum-variance weights, which require no forecast.

    One row per ``portfolio_id`` and ``stock``, with a ``status`` of ok or singular, ``weight``,
    ``volatility`` and ``equal_weight_volatility``.
    """
    risk = PortfolioRisk(*_members_and_panel(spark, data_dir), config.train)
    return Allocation(risk).minimum_variance()


def covariance_backtest(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare each portfolio's training-period volatility with its out-of-sample volatility.

    One row per solvable ``portfolio_id`` and ``strategy`` (minimum_variance or equal), with the
    out-of-sample ``n_months``, the ``n_missing`` returns treated as 0, ``promised_volatility``,
    ``realised_volatility`` and their ``risk_ratio``.
    """
    members, panel = _members_and_panel(spark, data_dir)
    return realised_risk(
        PortfolioRisk(members, panel, config.train), panel, config.train.last
    )


def _get_best_model_forecasts(
    spark: SparkSession, data_dir: str, panel: Panel, config: RunConfig
) -> DataFrame:
    external_forecasts = read_table(spark, data_dir, "outside_forecasts")
    return backtest.backtest_external_models(
        panel, external_forecasts, config
    ).expected_returns()


def _build_allocation(
    spark: SparkSession, data_dir: str, config: RunConfig, rates: bool
) -> Allocation:
    """Build an ``Allocation`` from training covariances and the best model's expected returns."""
    members, panel = _members_and_panel(spark, data_dir)
    risk, forecasts = call_concurrently(
        spark,
        lambda: PortfolioRisk(members, panel, config.train),
        lambda: _get_best_model_forecasts(spark, data_dir, panel, config),
    )
    return Allocation(
        risk, forecasts, read_table(spark, data_dir, "portfolios") if rates else None
    )


def tangent_portfolio(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's maximum-Sharpe weights, allowing short sales.

    One row per ``portfolio_id`` and ``stock`` that has a forecast, with a ``status`` of ok,
    singular or no_tangent, ``weight``, and the portfolio's ``expected_return``, ``volatility`` and
    ``sharpe``.
    """
    return _build_allocation(spark, data_dir, config, rates=True).tangent()


def efficient_frontier(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute 11 points on each portfolio's efficient frontier, allowing short sales.

    One row per ``portfolio_id``, ``point`` and ``stock``, with ``target_return``, ``volatility``
    and ``weight``.
    """
    return _build_allocation(spark, data_dir, config, rates=False).frontier()


def long_only_tangent_portfolio(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's long-only maximum-Sharpe weights.

    One row per solvable ``portfolio_id`` and ``stock``, with ``weight`` and ``sharpe``.
    """
    return _build_allocation(spark, data_dir, config, rates=True).long_only_tangent()


def long_only_frontier(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute 11 points on each portfolio's long-only efficient frontier.

    One row per ``portfolio_id``, ``point`` and ``stock``, with ``weight``, ``expected_return`` and
    ``volatility``.
    """
    return _build_allocation(spark, data_dir, config, rates=False).long_only_frontier()


def shrunk_tangent_portfolio(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute maximum-Sharpe weights using shrinkage, even if the sample covariance is singular.

    One row per ``portfolio_id`` and ``stock`` that has a forecast, with the portfolio's
    ``shrinkage`` and ``weight``.
    """
    members, panel = _members_and_panel(spark, data_dir)
    forecasts = _get_best_model_forecasts(spark, data_dir, panel, config)
    portfolios = read_table(spark, data_dir, "portfolios")
    return shrinkage.shrunk_tangents(
        members, panel, config.train, forecasts, portfolios
    )


def rebalanced_portfolio_backtest(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, window: int = 60
) -> DataFrame:
    """Backtest monthly rebalanced tangent portfolios against equal weights over the test period.

    One row per ``portfolio_id`` and month (``date``) that has weights, with ``n_assets``, next
    month's ``tangent_ret`` and ``equal_ret``, and ``turnover``.
    """
    members, panel = _members_and_panel(spark, data_dir)
    risk = PortfolioRisk(members, panel, config.train)
    portfolios = read_table(spark, data_dir, "portfolios")
    return rebalanced_backtest(risk, panel, portfolios, config, window)


def forecast_to_allocation(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and backtest the models, then compute weights from the best model's forecasts.

    One row per ``portfolio_id`` and ``stock``, with the selected ``model``, ``mu_forecast``,
    ``variance``, ``status`` and ``weight``.

    Saves the backtest scores and the hyperparameters, which are tuned if not provided.
    """
    members, panel = _members_and_panel(spark, data_dir)
    risk, (results, selected_hyperparams) = call_concurrently(
        spark,
        lambda: PortfolioRisk(members, panel, config.train),
        lambda: backtest.backtest_tree_model(panel, config, hyperparams),
    )
    job_dir = resolve_output_dir(spark, output_dir, "forecast_to_allocation")
    save_result(results.scores(), job_dir, "backtest")
    selected_hyperparams.save(spark, job_dir)
    portfolios = read_table(spark, data_dir, "portfolios")
    return allocate(risk, results.expected_returns(), portfolios, results.winner)


def market_betas(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Estimate each stock's market beta and idiosyncratic risk over the training period.

    One row per ``stock`` that has enough history, with ``n_months`` and the monthly ``alpha``,
    ``beta`` and ``resid_var``.
    """
    return factors.SingleIndexModel(
        load_supplier_panel(spark, data_dir), config.train
    ).betas()


def universe_tangent_portfolio(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Build one maximum-Sharpe portfolio over all stocks using the single-index risk model.

    One row per ``stock`` that has a forecast and non-zero idiosyncratic risk, with ``mu_forecast``,
    ``weight`` and ``sharpe``.
    """
    panel = load_resolved_panel(spark, data_dir)
    forecasts = _get_best_model_forecasts(spark, data_dir, panel, config)
    return factors.SingleIndexModel(panel, config.train).tangent(forecasts)


def principal_risk_factors(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, count: int = 3
) -> DataFrame:
    """Extract the top statistical risk factors across all stocks, with each stock's loadings.

    One row per ``factor`` and ``stock``, with the factor's ``eigenvalue``, its explained variance
    ratio (``explained``) and the ``loading``.
    """
    return factors.principal_factors(
        load_supplier_panel(spark, data_dir), config.train, count
    )


def highly_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    threshold: float = 0.95,
) -> DataFrame:
    """Find stock pairs correlated enough to make a covariance matrix nearly singular.

    One row per ``stock_a`` and ``stock_b``, with their ``similarity``.
    """
    panel = load_supplier_panel(spark, data_dir)
    return similarity.similar_pairs(panel, config.train, threshold, config.seed)
