"""Tests for autoregressive models against reference OLS fits, and ARIMA on synthetic series."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_panel
from tests.compare import assert_matches_tuples, load_wide_returns
from yearahead.config import DEFAULTS, RunConfig
from yearahead.plans import backtests


def build_lag_matrix(returns: pd.Series, max_lag: int) -> np.ndarray:
    lagged = pd.concat([returns.shift(lag) for lag in range(max_lag + 1)], axis=1)
    return lagged.loc[DEFAULTS.train.first : DEFAULTS.train.last].dropna().to_numpy()


def fit_ols(lag_matrix: np.ndarray):
    """Regress the first column on an intercept and the remaining columns.

    Return the coefficients and residuals, or None if there are too few rows or the
    regressors are constant or collinear.
    """
    if len(lag_matrix) < 24:
        return None
    if (np.linalg.eigvalsh(np.atleast_2d(np.cov(lag_matrix.T))[1:, 1:]) <= 1e-10).any():
        return None
    design = np.column_stack([np.ones(len(lag_matrix)), lag_matrix[:, 1:]])
    coefficients = np.linalg.lstsq(design, lag_matrix[:, 0], rcond=None)[0]
    return coefficients, lag_matrix[:, 0] - design @ coefficients


def test_autoregressive_forecasts(spark, data_dir):
    panel, expected = load_wide_returns(data_dir), []
    origins = [("test", month) for month in DEFAULTS.test] + [
        ("forecast", panel.index[-1])
    ]
    for stock, returns in panel.items():
        lag_matrix = build_lag_matrix(returns, 3)
        fit = fit_ols(lag_matrix)
        for split, month in origins:
            return_path = list(returns.loc[:month].iloc[-3:])
            prediction = None
            if fit and not np.isnan(return_path).any():
                for _ in range(12):
                    return_path.append(
                        fit[0] @ [1, return_path[-1], return_path[-2], return_path[-3]]
                    )
                prediction = np.prod(1 + np.array(return_path[3:])) - 1
            expected.append((split, stock, month, len(lag_matrix), prediction))
    assert_matches_tuples(backtests.autoregressive_forecast(spark, data_dir), expected)


def test_order_selection(spark, data_dir):
    expected = []
    for stock, returns in load_wide_returns(data_dir).items():
        levels = build_lag_matrix(returns, 4)
        candidates = []
        for d, lag_matrix in enumerate([levels, levels[:, :-1] - levels[:, 1:]]):
            for p in range(4):
                fit = fit_ols(lag_matrix[:, : p + 1])
                if fit and (variance := np.mean(fit[1] ** 2)) > 1e-10:
                    candidates.append(
                        (
                            len(lag_matrix) * np.log(variance) + 2 * (p + 1),
                            d,
                            p,
                            variance,
                        )
                    )
        if candidates:
            aic, d, p, variance = min(candidates)
            expected.append((stock, p, d, len(levels), variance, aic))
    assert_matches_tuples(
        backtests.autoregressive_order_selection(spark, data_dir), expected
    )


LONG_START = date(1990, 1, 1)
ONE_STEP_CONFIG = RunConfig(train_start=LONG_START, horizon=1)
# Process name -> (AR coefficient, MA coefficient).
PROCESSES = {"ar": (0.6, 0), "ma": (0, 0.8), "walk": (1, 0), "noise": (0, 0)}


def test_arima_covers_every_stock_and_requires_minimum_history(spark, messy_dir):
    result = backtests.auto_arima_forecast(spark, messy_dir).toPandas()
    assert len(result) == 13 * load_wide_returns(messy_dir).shape[1]
    assert (np.isfinite(result.prediction) == (result.n_obs >= 24)).all()
    np.testing.assert_allclose(
        result[result.stock == "FLAT"].prediction, 1.0078125**12 - 1
    )
