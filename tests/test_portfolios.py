"""Validate portfolio weights against direct linear algebra and exhaustive search."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_panel, create_input_df, collect_sorted_tuples
from tests.compare import (
    assert_matches_tuples,
    run_reference_query,
    run_sql,
    load_wide_returns,
)
from yearahead.config import DEFAULTS
from yearahead.functions.months import shift_months
from yearahead.plans import portfolios
from yearahead.portfolio import solvers
from yearahead.portfolio.allocation import RESULT_ROWS, Allocation, _solve_batches
from yearahead.portfolio.covariance import PortfolioRisk
from yearahead.sources.tables import read_result


class PortfolioReferenceData:
    """Reference covariance matrices and risk-free rates for all portfolios, computed in SQL."""

    def __init__(self, data_dir: str) -> None:
        self.matrices = {}
        for portfolio_id, group in run_reference_query(
            "portfolio_covariance", data_dir
        ).groupby("portfolio_id"):
            upper = group.pivot(index="stock_a", columns="stock_b", values="covariance")
            self.matrices[portfolio_id] = upper.fillna(upper.T)
        rates = run_sql(
            "FROM portfolios WHERE isfinite(risk_free)", data_dir
        ).to_pandas()
        self.rates = dict(zip(rates.portfolio_id, rates.risk_free))
        expected_returns = run_reference_query("selected_expected_returns", data_dir)
        self.mu = expected_returns.set_index("stock").mu_forecast

    def problems(self, mu: pd.Series | None):
        """Yield each portfolio's ID, assets, ``mu``, covariance (``None`` if singular) and rate."""
        for portfolio_id, cov in self.matrices.items():
            assets = [stock for stock in cov.index if mu is None or stock in mu.index]
            if assets:
                submatrix = cov.loc[assets, assets].to_numpy()
                eigenvalues = np.linalg.eigvalsh(np.nan_to_num(submatrix))
                valid_cov = (
                    submatrix if eigenvalues[0] > 1e-6 * eigenvalues[-1] else None
                )
                expected_returns = None if mu is None else mu[assets].to_numpy()
                yield portfolio_id, assets, expected_returns, valid_cov, self.rates.get(
                    portfolio_id, 0.0
                )


@pytest.fixture(scope="module")
def book(data_dir):
    return PortfolioReferenceData(data_dir)


def solve_min_variance(cov, constraints, targets) -> np.ndarray:
    """Return minimum-variance weights by solving the KKT conditions as one linear system."""
    constraints = np.array(constraints)
    kkt_matrix = np.block(
        [
            [cov, constraints.T],
            [constraints, np.zeros((len(constraints), len(constraints)))],
        ]
    )
    rhs = np.concatenate([np.zeros(len(cov)), targets])
    return np.linalg.lstsq(kkt_matrix, rhs, rcond=None)[0][: len(cov)]


def solve_min_variance_long_only(cov, constraints, targets) -> np.ndarray:
    """Return long-only minimum-variance weights by searching every subset of the assets."""
    constraints, feasible = np.array(constraints), []
    for size in range(1, len(cov) + 1):
        for subset in map(list, combinations(range(len(cov)), size)):
            weights = np.zeros(len(cov))
            weights[subset] = solve_min_variance(
                cov[np.ix_(subset, subset)], constraints[:, subset], targets
            )
            if weights.min() >= -1e-10 and np.allclose(
                constraints @ weights, targets, 0, 1e-10
            ):
                feasible.append(weights)
    return min(feasible, key=lambda weights: weights @ cov @ weights)


def solve_tangency_weights(mu, cov, risk_free):
    if cov is None:
        return "singular", None
    direction = np.linalg.inv(cov) @ (mu - risk_free)
    return (
        ("ok", direction / direction.sum())
        if direction.sum() > 0
        else ("no_tangent", None)
    )


def test_tangent_portfolios(spark, data_dir, book):
    expected = []
    for portfolio_id, assets, mu, cov, risk_free in book.problems(book.mu):
        status, w = solve_tangency_weights(mu, cov, risk_free)
        for i, stock in enumerate(assets):
            metrics = [None] * 4
            if w is not None:
                volatility = np.sqrt(w @ cov @ w)
                metrics = [w[i], w @ mu, volatility, (w @ mu - risk_free) / volatility]
            expected.append((portfolio_id, stock, status, *metrics))
    assert {row[2] for row in expected} == {"ok", "singular", "no_tangent"}
    assert_matches_tuples(
        portfolios.tangent_portfolio(spark, data_dir), expected, rtol=1e-7
    )


def test_minimum_variance_portfolios(spark, data_dir, book):
    expected = []
    for portfolio_id, assets, _, cov, _ in book.problems(None):
        if cov is None:
            expected += [
                (portfolio_id, stock, "singular", None, None, None) for stock in assets
            ]
            continue
        w = solve_min_variance(cov, [np.ones(len(assets))], [1])
        volatilities = np.sqrt([w @ cov @ w, cov.mean()])
        expected += [
            (portfolio_id, stock, "ok", weight, *volatilities)
            for stock, weight in zip(assets, w)
        ]
    actual = portfolios.minimum_variance_portfolio(spark, data_dir)
    assert_matches_tuples(actual, expected, rtol=1e-7)


def test_efficient_frontiers(spark, data_dir, book):
    expected = []
    for portfolio_id, assets, mu, cov, _ in book.problems(book.mu):
        if cov is not None and np.ptp(mu) > 1e-6:
            ones = np.ones(len(mu))
            for point in range(11):
                target = (
                    solve_min_variance(cov, [ones], [1]) @ mu + np.ptp(mu) * point / 10
                )
                w = solve_min_variance(cov, [ones, mu], [1, target])
                volatility = np.sqrt(w @ cov @ w)
                expected += [
                    (portfolio_id, point, stock, target, volatility, x)
                    for stock, x in zip(assets, w)
                ]
    actual = portfolios.efficient_frontier(spark, data_dir)
    assert_matches_tuples(actual, expected, rtol=1e-6, atol=1e-8)


def assert_optimal_long_only(weights, cov, constraints) -> None:
    """Assert the KKT conditions: dual slack is non-negative, and zero for held assets."""
    constraints = np.array(constraints)
    marginal_risk = cov @ weights
    is_held = weights > 1e-9
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    if np.linalg.matrix_rank(constraints[:, is_held]) == len(constraints):
        slack = (
            marginal_risk
            - np.linalg.lstsq(
                constraints[:, is_held].T, marginal_risk[is_held], rcond=None
            )[0]
            @ constraints
        )
        assert slack.min() > -1e-8 and np.abs(slack[is_held]).max() < 1e-8


def test_long_only_tangent_portfolios_are_optimal(spark, data_dir, book):
    actual = portfolios.long_only_tangent_portfolio(spark, data_dir).toPandas()
    solutions = dict(list(actual.sort_values("stock").groupby("portfolio_id")))
    for portfolio_id, assets, mu, cov, risk_free in book.problems(book.mu):
        if cov is not None and mu.max() - risk_free > 1e-6:
            solution = solutions.pop(portfolio_id)
            w = solution.weight.to_numpy()
            assert list(solution.stock) == assets
            assert_optimal_long_only(w, cov, [mu - risk_free])
            np.testing.assert_allclose(
                solution.sharpe, (w @ mu - risk_free) / np.sqrt(w @ cov @ w)
            )
    assert not solutions


def test_long_only_frontiers_are_optimal(spark, data_dir, book):
    actual = portfolios.long_only_frontier(spark, data_dir).toPandas()
    solutions = dict(list(actual.groupby("portfolio_id")))
    for portfolio_id, assets, mu, cov, _ in book.problems(book.mu):
        if cov is not None and np.ptp(mu) > 1e-6:
            solution = solutions.pop(portfolio_id)
            ones = np.ones(len(mu))
            points = solution.pivot(index="point", columns="stock", values="weight")[
                assets
            ].to_numpy()
            assert_optimal_long_only(points[0], cov, [ones])
            for w in points:
                assert_optimal_long_only(w, cov, [ones, mu])
            targets = np.linspace(points[0] @ mu, mu.max(), 11)
            np.testing.assert_allclose(points @ mu, targets, atol=1e-8)
            assert solution.groupby("point").volatility.first().is_monotonic_increasing
    assert not solutions


@pytest.mark.parametrize("seed", range(25))
def test_long_only_solvers_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    n_assets = 2 + seed % 5
    returns = rng.normal(size=(n_assets + 2, n_assets)) * rng.uniform(
        0.02, 0.5, n_assets
    )
    cov, ones = np.cov(returns.T), np.ones(n_assets)
    # Coarse expected returns produce ties, including for the highest return.
    mu = np.concatenate([[0.2, -0.1], rng.integers(-1, 3, n_assets - 2) / 10])
    market = solvers.Market(mu, cov, 0.01)

    (tangent,) = solvers.long_only_tangent(market)
    expected = solve_min_variance_long_only(cov, [mu - 0.01], [1])
    np.testing.assert_allclose(tangent["weight"], expected / expected.sum(), atol=1e-7)
    min_variance_return = solve_min_variance_long_only(cov, [ones], [1]) @ mu
    points = solvers.long_only_frontier(market)
    for point, target in zip(
        points, np.linspace(min_variance_return, 0.2, 11), strict=True
    ):
        expected = solve_min_variance_long_only(cov, [ones, mu], [1, target])
        np.testing.assert_allclose(point["weight"], expected, atol=1e-6)


def test_rebalanced_backtest(spark, data_dir, book):
    averages = run_reference_query("historical_average_forecast", data_dir).dropna(
        subset="avg_60"
    )
    returns = load_wide_returns(data_dir).fillna(0)
    expected = []
    weights = {}
    for month in DEFAULTS.test:
        forecasts = averages[averages.date == month].set_index("stock").avg_60
        prev_weights, weights = weights, {}
        for portfolio_id, assets, mu, cov, risk_free in book.problems(forecasts):
            _, w = solve_tangency_weights(mu, cov, risk_free)
            if w is not None:
                weights[portfolio_id] = pd.Series(w, assets)
                realized = returns.loc[shift_months(month, 1), assets]
                trades = (
                    weights[portfolio_id].sub(prev_weights[portfolio_id], fill_value=0)
                    if portfolio_id in prev_weights
                    else None
                )
                turnover = None if trades is None else trades.abs().sum()
                expected.append(
                    (
                        portfolio_id,
                        month,
                        len(assets),
                        w @ realized,
                        realized.mean(),
                        turnover,
                    )
                )
    actual = portfolios.rebalanced_portfolio_backtest(spark, data_dir)
    assert_matches_tuples(actual, expected, rtol=1e-6, atol=1e-9)


def test_end_to_end_allocation_uses_best_model_forecasts(spark, messy_dir, tmp_path):
    actual = portfolios.forecast_to_allocation(
        spark, messy_dir, output_dir=str(tmp_path)
    ).toArrow()
    ((best_model,),) = collect_sorted_tuples(
        read_result(spark, str(tmp_path), "backtest").where("chosen"), "model"
    )
    mu = actual.to_pandas().groupby("stock").mu_forecast.first().dropna()
    reference = PortfolioReferenceData(messy_dir)
    allocations = {}
    for portfolio_id, assets, *problem in reference.problems(mu):
        status, w = solve_tangency_weights(*problem)
        for i, stock in enumerate(assets):
            allocations[portfolio_id, stock] = (status, None if w is None else w[i])
    expected = [
        (
            portfolio_id,
            stock,
            best_model,
            mu.get(stock),
            None if np.isnan(variance) else variance,
        )
        + allocations.get((portfolio_id, stock), ("no_forecast", None))
        for portfolio_id, cov in reference.matrices.items()
        for stock, variance in zip(cov.index, np.diag(cov))
    ]
    assert_matches_tuples(actual, expected, rtol=1e-7)
    assert (tmp_path / "hyperparams.json").exists()


def test_covariance_is_singular_with_at_least_as_many_assets_as_months(spark):
    returns = np.random.default_rng(0).normal(0, 0.05, (60, 24))
    stocks = [f"S{n}" for n in range(60)]
    panel = make_panel(spark, dict(zip(stocks, returns)), date(2015, 1, 1))
    members = [(size, 0, stock) for size in (23, 24, 60) for stock in stocks[:size]]
    risk = PortfolioRisk(
        create_input_df(spark, "portfolio_members", members), panel, DEFAULTS.train
    )
    counts_df = (
        Allocation(risk).minimum_variance().groupBy("portfolio_id", "status").count()
    )
    assert collect_sorted_tuples(counts_df, "count", "status") == [
        (23, "ok"),
        (24, "singular"),
        (60, "singular"),
    ]


def test_solve_batches_limits_output_batch_size():
    series = np.random.default_rng(0).normal(size=5 * 30)
    problem = {
        "stock": list("ABCDE"),
        "mu": np.zeros(5),
        "series": series,
        "blocked": [],
    }
    batch = pd.DataFrame(
        [problem | {"portfolio_id": n, "risk_free": 0} for n in range(500)]
    )

    def stub_solver(market):
        return ({"point": point, "weight": market.mu} for point in range(11))

    sizes = [
        len(pdf) for pdf in _solve_batches(stub_solver, ["portfolio_id"], iter([batch]))
    ]
    assert sum(sizes) == 500 * 11 * 5 and max(sizes) < RESULT_ROWS + 11 * 5 < sum(sizes)
