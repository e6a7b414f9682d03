"""Per-stock autoregressive models fitted by least squares.

Spark aggregates the means and covariances of each stock's lagged returns. This leaves one small
linear system per stock, and these systems are solved in batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    pandas_udf,
    struct,
    when,
)

from yearahead.config import MIN_HISTORY_MONTHS, RunConfig
from yearahead.functions.months import MonthRange
from yearahead.functions.rolling import lagged_return
from yearahead.operators.panel import Panel
from yearahead.operators.splits import with_split
from yearahead.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A variance or eigenvalue this small means collinear lags or a perfect fit: no usable model.
_SINGULARITY_TOLERANCE = 1e-10


def _compute_lag_moments(
    df: DataFrame, train_months: MonthRange, max_lag: int, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_obs``, ``means`` and flattened ``covariances`` of lagged returns per stock.

    The moments cover r[s] to r[s - max_lag] over the training months s where all are non-null.
    ``extra_aggs`` may reference the array column ``recent``, which holds these returns for every row.
    """
    lags = range(max_lag + 1)
    is_complete = train_months.covers() & expr(
        " AND ".join(f"recent[{i}] IS NOT NULL" for i in lags)
    )
    means_sql = ", ".join(f"avg(observed[{i}])" for i in lags)
    covariances_sql = ", ".join(
        f"covar_samp(observed[{min(i, j)}], observed[{max(i, j)}])"
        for i in lags
        for j in lags
    )
    return (
        df.withColumn("recent", array("ret", *map(lagged_return, lags[1:])))
        .withColumn("observed", when(is_complete, col("recent")))
        .groupBy("stock")
        .agg(
            count("observed").cast("int").alias("n_obs"),
            expr(f"array({means_sql}) AS means"),
            expr(f"array({covariances_sql}) AS covariances"),
            *extra_aggs,
        )
    )


def _to_covariance_matrices(covariances: pd.Series, size: int) -> np.ndarray:
    matrices = np.stack(covariances.to_list()).astype(float).reshape(-1, size, size)
    return np.nan_to_num(matrices, posinf=0, neginf=0)


def _regress(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regress the first variable on the others and return the slopes and residual variance.

    Both are NaN if the regressors are collinear.
    """
    cov_xx = covariance[:, 1:, 1:]
    cov_xy = covariance[:, 1:, 0]
    is_full_rank = (np.linalg.eigvalsh(cov_xx) > _SINGULARITY_TOLERANCE).all(axis=1)
    slopes = np.full(cov_xy.shape, np.nan)
    slopes[is_full_rank] = np.linalg.solve(
        cov_xx[is_full_rank], cov_xy[is_full_rank, :, None]
    )[..., 0]
    return slopes, covariance[:, 0, 0] - (slopes * cov_xy).sum(axis=1)


def forecast(panel: Panel, config: RunConfig, order: int = 3) -> DataFrame:
    """Fit AR(``order``) on the training months; return ``(split, stock, date, n_obs, prediction)``.

    Returns are forecast recursively for ``config.horizon`` steps and compounded. The prediction is
    null if there is no usable model or an initial lagged return is missing.
    """

    @pandas_udf("array<double>")
    def fit_slopes(covariances: pd.Series) -> pd.Series:
        slopes, _ = _regress(_to_covariance_matrices(covariances, order + 1))
        return pd.Series([None if np.isnan(row).any() else row for row in slopes])

    is_origin = config.test.covers() | panel.last_month.covers()
    origins = collect_list(when(is_origin, struct("date", "recent"))).alias("origins")
    returns_df = panel.rows(
        (config.train | config.test | panel.last_month).padded(order)
    )
    lag_terms_sql = " + ".join(
        f"slopes[{k}] * (path[{k}] - means[{k + 1}])" for k in range(order)
    )
    compounded_sql = f"""
        aggregate(
            sequence(1, {config.horizon}), recent,
            (path, month) -> concat(array(means[0] + {lag_terms_sql}), path),
            path -> aggregate(slice(path, 1, {config.horizon}), 1D, (g, r) -> g * (1 + r)) - 1)"""
    predictions_df = (
        _compute_lag_moments(returns_df, config.train, order, origins)
        .withColumn("slopes", fit_slopes("covariances"))
        .select("*", inline("origins"))
        .withColumn(
            "prediction", when(col("n_obs") >= MIN_HISTORY_MONTHS, expr(compounded_sql))
        )
        .select("stock", "date", "n_obs", "prediction")
    )
    return with_split(predictions_df, test=config.test, forecast=panel.last_month)


def select_orders(panel: Panel, config: RunConfig, max_order: int = 3) -> DataFrame:
    """Select the ARIMA(p, d, 0) with the lowest AIC per stock, for d <= 1 and p <= ``max_order``.

    All candidates are fitted on the same months so that their AICs are comparable.
    """
    size = max_order + 2
    candidates = np.array(
        [(d, p) for d in (0, 1) for p in range(max_order + 1)], dtype=np.int32
    )

    @pandas_udf("p int, d int, resid_var double, aic double")
    def select_best_order(n_obs: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        level_cov = _to_covariance_matrices(covariances, size)
        n = n_obs.to_numpy()[:, None]
        cov_by_d = level_cov, np.diff(np.diff(level_cov, axis=1), axis=2)
        sample_resid_vars = [
            _regress(cov_by_d[d][:, : p + 1, : p + 1])[1] for d, p in candidates
        ]
        resid_var = np.stack(sample_resid_vars, axis=1) * (n - 1) / n
        resid_var = np.where(resid_var > _SINGULARITY_TOLERANCE, resid_var, np.inf)
        aic = n * np.log(resid_var) + 2 * (candidates[:, 1] + 1)
        best_idx = np.arange(len(aic)), aic.argmin(axis=1)
        d, p = candidates[best_idx[1]].T
        return pd.DataFrame(
            {"p": p, "d": d, "resid_var": resid_var[best_idx], "aic": aic[best_idx]}
        )

    return (
        _compute_lag_moments(
            panel.rows(config.train.padded(size - 1)), config.train, size - 1
        )
        .where(col("n_obs") >= MIN_HISTORY_MONTHS)
        .select(
            "stock", "n_obs", inline(array(select_best_order("n_obs", "covariances")))
        )
        .where(col("aic") < np.inf)
        .select("stock", "p", "d", "n_obs", "resid_var", "aic")
    )
