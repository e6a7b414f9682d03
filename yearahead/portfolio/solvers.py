"""Mean-variance solvers for a single portfolio with a positive definite covariance matrix.

Each solver yields result rows as dicts mapping column names to scalars or per-asset arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from yearahead.session import register_pickle_by_value

register_pickle_by_value(__name__)

FRONTIER_STEPS = 10

# Absolute tolerance within which expected returns are treated as equal.
_RETURN_TOLERANCE = 1e-6

# Relative tolerance for violations of the expected volatility ordering.
_NUMERICAL_TOLERANCE = 1e-7


class Market(NamedTuple):
    """Annualised expected returns, covariance matrix and risk-free rate for one portfolio."""

    mu: np.ndarray
    covariance: np.ndarray
    risk_free: float

    def volatility(self, weights: np.ndarray) -> float:
        return float(np.sqrt(weights @ self.covariance @ weights))

    def sharpe(self, weights: np.ndarray) -> float:
        return (weights @ self.mu - self.risk_free) / self.volatility(weights)


def _enforce_volatility_order(lower: float, upper: float) -> tuple[float, float]:
    """Sort two volatilities, raising if ``lower`` exceeds ``upper`` by more than the tolerance."""
    if lower > upper * (1 + _NUMERICAL_TOLERANCE):
        raise ArithmeticError(
            f"a volatility of {lower} is not optimal, as {upper} can be had"
        )
    return min(lower, upper), max(lower, upper)


def _solve_min_variance(
    covariance: np.ndarray, constraints: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Minimise variance subject to ``constraints @ weights == targets``, allowing shorts."""
    directions = np.linalg.solve(covariance, constraints.T)
    return directions @ np.linalg.solve(constraints @ directions, targets)


def _solve_min_variance_long_only(
    covariance: np.ndarray, constraints: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return long-only minimum-variance weights with the same constraint values as ``initial``.

    Uses a primal active-set method (Nocedal and Wright, 2006, section 16.5), which terminates at
    the exact optimum. The constraints must be linearly independent on the support of ``initial``.
    """
    weights = initial.copy()
    targets = constraints @ initial
    is_free = initial > 0
    for _ in range(100 * len(initial)):
        directions = np.linalg.solve(
            covariance[np.ix_(is_free, is_free)], constraints[:, is_free].T
        )
        multipliers = np.linalg.lstsq(
            constraints[:, is_free] @ directions, targets, rcond=None
        )[0]
        candidate = np.zeros_like(weights)
        candidate[is_free] = directions @ multipliers
        short_idx = np.flatnonzero(candidate < -1e-12 * candidate.max())
        if short_idx.size:
            step_sizes = weights[short_idx] / (
                weights[short_idx] - candidate[short_idx]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            is_free[short_idx[step_sizes.argmin()]] = False
            continue
        weights = np.maximum(candidate, 0)
        marginal_risk = covariance @ weights
        dual_violation = np.where(is_free, 0, multipliers @ constraints - marginal_risk)
        if dual_violation.max() <= 1e-9 * np.abs(marginal_risk).max():
            return weights
        is_free[dual_violation.argmax()] = True
    raise ArithmeticError("the long-only optimisation did not converge")


def _solve_fully_invested_long_only(covariance: np.ndarray) -> np.ndarray:
    ones = np.ones(len(covariance))
    return _solve_min_variance_long_only(covariance, ones[None], ones / len(ones))


def tangent(market: Market) -> Iterator[dict]:
    """Yield the maximum-Sharpe portfolio, or a ``no_tangent`` row if none is fully invested."""
    direction = np.linalg.solve(market.covariance, market.mu - market.risk_free)
    has_tangent = direction.sum() > 0
    weights = direction / (direction.sum() if has_tangent else np.nan)
    yield {
        "status": "ok" if has_tangent else "no_tangent",
        "weight": weights,
        "expected_return": weights @ market.mu,
        "volatility": market.volatility(weights),
        "sharpe": market.sharpe(weights),
    }


def minimum_variance(market: Market) -> Iterator[dict]:
    """Yield the fully invested minimum-variance portfolio."""
    ones = np.ones(len(market.mu))
    direction = np.linalg.solve(market.covariance, ones)
    weights = direction / direction.sum()
    equal_weight_volatility = market.volatility(ones / len(ones))
    yield {
        "status": "ok",
        "weight": weights,
        "volatility": _enforce_volatility_order(
            market.volatility(weights), equal_weight_volatility
        )[0],
        "equal_weight_volatility": equal_weight_volatility,
    }


def frontier(market: Market) -> Iterator[dict]:
    """Yield efficient frontier points, from the minimum-variance return to ``ptp(mu)`` above it."""
    span = np.ptp(market.mu)
    ones = np.ones(len(market.mu))
    if span <= _RETURN_TOLERANCE:
        return
    min_var_return = (
        _solve_min_variance(market.covariance, ones[None], np.ones(1)) @ market.mu
    )
    grid = np.linspace(0, 1, FRONTIER_STEPS + 1)
    constraints = np.stack([ones, (market.mu - min_var_return) / span])
    points = _solve_min_variance(
        market.covariance, constraints, np.stack([np.ones_like(grid), grid])
    )
    for point, weights in enumerate(points.T):
        yield {
            "point": point,
            "target_return": min_var_return + span * grid[point],
            "volatility": market.volatility(weights),
            "weight": weights,
        }


def long_only_tangent(market: Market) -> Iterator[dict]:
    """Yield the long-only maximum-Sharpe portfolio, if any asset beats the risk-free rate.

    The ratio is scale-invariant, so this minimises variance at a fixed excess return and rescales.
    """
    excess = market.mu - market.risk_free
    if excess.max() <= _RETURN_TOLERANCE:
        return
    constraints = excess[None] / excess.max()
    weights = _solve_min_variance_long_only(
        market.covariance, constraints, (excess > 0).astype(float)
    )
    weights /= weights.sum()
    yield {"weight": weights, "sharpe": market.sharpe(weights)}


def long_only_frontier(market: Market) -> Iterator[dict]:
    """Yield long-only efficient frontier points, from minimum variance to maximum return."""
    mu, covariance, _ = market
    if np.ptp(mu) <= _RETURN_TOLERANCE:
        return
    shortfall = (mu.max() - mu) / np.ptp(mu)
    is_max_mu = shortfall == 0
    max_mu_weights = np.zeros(len(mu))
    max_mu_weights[is_max_mu] = _solve_fully_invested_long_only(
        covariance[np.ix_(is_max_mu, is_max_mu)]
    )
    weights = _solve_fully_invested_long_only(covariance)
    volatility = 0.0
    for point in range(FRONTIER_STEPS + 1):
        if point == FRONTIER_STEPS:
            weights = max_mu_weights
        elif point and weights[~is_max_mu].sum() > 1e-9:
            # Interpolate towards the maximum-return weights for a feasible start at the next target.
            initial = weights + (max_mu_weights - weights) / (
                FRONTIER_STEPS - point + 1
            )
            constraints = np.stack(
                [np.ones(len(mu)), shortfall / (initial @ shortfall)]
            )
            weights = _solve_min_variance_long_only(covariance, constraints, initial)
        weights = weights / weights.sum()
        _, volatility = _enforce_volatility_order(
            volatility, market.volatility(weights)
        )
        yield {
            "point": point,
            "weight": weights,
            "expected_return": weights @ mu,
            "volatility": volatility,
        }
