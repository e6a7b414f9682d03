"""Validate universe-wide risk models against the full matrices they avoid materializing."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_panel, create_input_df
from tests.compare import assert_matches_tuples, run_reference_query, load_wide_returns
from yearahead.config import DEFAULTS
from yearahead.plans import portfolios
from yearahead.portfolio.factors import SingleIndexModel, principal_factors
from yearahead.session import small_table

TRAIN_START = date(2015, 1, 1)


def load_train_returns(data_dir: str) -> pd.DataFrame:
    return load_wide_returns(data_dir).loc[DEFAULTS.train.first : DEFAULTS.train.last]


def demean_returns(returns: pd.DataFrame) -> pd.DataFrame:
    eligible_returns = returns.loc[:, returns.count() >= 24]
    return (eligible_returns - eligible_returns.mean()).fillna(0)


def assert_leading_factors(factors_df, returns: pd.DataFrame) -> None:
    demeaned = demean_returns(returns)
    factors_pdf = factors_df.toPandas()
    cov = demeaned.cov().to_numpy()
    eigenvalues = np.linalg.eigvalsh(cov)[::-1][:3]
    loadings = factors_pdf.pivot(index="stock", columns="factor", values="loading").loc[
        demeaned.columns
    ]
    loadings = loadings.to_numpy()
    summary = factors_pdf.groupby("factor").first()
    np.testing.assert_allclose(summary.eigenvalue, eigenvalues, atol=1e-12)
    np.testing.assert_allclose(
        summary.explained, eigenvalues / (cov.trace() or np.nan), atol=1e-9
    )
    np.testing.assert_allclose(cov @ loadings, loadings * eigenvalues, atol=1e-10)
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(eigenvalues)), atol=1e-9
    )
    assert (loadings.sum(axis=0) >= -1e-12).all()


def test_principal_factors(spark, data_dir):
    factors_df = portfolios.principal_risk_factors(spark, data_dir)
    assert_leading_factors(factors_df, load_train_returns(data_dir))


@pytest.mark.parametrize("scales", [(1, -2, 1, 0), (0, 0, 0, 0), (1,), (1, 3)])
def test_factors_are_orthonormal_for_rank_deficient_covariance(spark, scales):
    base_returns = np.random.default_rng(0).normal(0, 0.05, 30)
    series = {f"S{n}": scale * base_returns for n, scale in enumerate(scales)}
    factors_df = principal_factors(
        make_panel(spark, series, TRAIN_START), DEFAULTS.train, 3
    )
    assert_leading_factors(factors_df, pd.DataFrame(series))


def assert_similar_pairs(pairs_df, returns: pd.DataFrame) -> dict:
    demeaned = demean_returns(returns)
    corr = (
        demeaned.loc[:, demeaned.any()]
        .corr()
        .rename_axis(index=None, columns=None)
        .stack()
    )
    expected = {(a, b): value for (a, b), value in corr[corr >= 0.95].items() if a < b}
    rows = pairs_df.collect()
    actual = {(a, b): value for a, b, value in rows}
    assert len(actual) == len(rows) >= int(0.95 * len(expected)) and expected
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert {
        pair for pair, value in expected.items() if value > 1 - 1e-12
    } <= actual.keys()
    return expected


def test_highly_correlated_pairs(spark, data_dir):
    pairs_df = portfolios.highly_correlated_pairs(spark, data_dir)
    assert_similar_pairs(pairs_df, load_train_returns(data_dir))


def test_universe_portfolio_matches_full_covariance_solution(spark, data_dir):
    betas = run_reference_query("market_betas", data_dir).query("resid_var > 1e-10")
    stocks = betas.merge(run_reference_query("selected_expected_returns", data_dir))
    market_variance = load_train_returns(data_dir).mean(axis=1).var()
    cov = 12 * (
        market_variance * np.outer(stocks.beta, stocks.beta) + np.diag(stocks.resid_var)
    )
    z = np.linalg.solve(cov, stocks.mu_forecast)
    sharpe = np.sqrt(z @ stocks.mu_forecast)
    expected = [
        (*row, sharpe) for row in zip(stocks.stock, stocks.mu_forecast, z / z.sum())
    ]
    actual = portfolios.universe_tangent_portfolio(spark, data_dir)
    assert_matches_tuples(actual, expected, rtol=1e-7)


def test_no_tangent_portfolio_when_expected_returns_are_negative(spark):
    returns = np.random.default_rng(0).normal(0, 0.05, (3, 30))
    panel = make_panel(spark, dict(zip("ABC", returns)), TRAIN_START)
    negative_forecasts_df = small_table(
        spark, [(s, -0.1) for s in "ABC"], "stock string, mu_forecast double"
    )
    rows = (
        SingleIndexModel(panel, DEFAULTS.train).tangent(negative_forecasts_df).collect()
    )
    assert [(row.weight, row.sharpe) for row in rows] == [(None, None)] * 3
