"""Factor risk models for universes too large for a full stock-by-stock covariance matrix."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    regr_slope,
    regr_sxy,
    regr_syy,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from yearahead.config import MIN_HISTORY_MONTHS
from yearahead.functions.months import MonthRange
from yearahead.functions.numeric import differs_beyond_tolerance, dot, is_non_constant
from yearahead.operators.panel import Panel, collect_series, market_returns
from yearahead.portfolio.covariance import MONTHS_PER_YEAR
from yearahead.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Stocks with residual variance at or below this threshold would get unbounded weights.
_RESIDUAL_VARIANCE_TOLERANCE = 1e-10

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-9

_FACTORS_TYPE = (
    "array<struct<factor: int, eigenvalue: double, explained: double, weights: array<double>,"
    " fixed: map<string, double>>>"
)


class SingleIndexModel:
    """Single-index model (Sharpe, 1963) with the equal-weighted market return as its factor."""

    def __init__(self, panel: Panel, months: MonthRange) -> None:
        self._returns = panel.known(months)
        self._market = market_returns(self._returns)

    def betas(self) -> DataFrame:
        """Regress each stock's monthly returns on the market return."""
        market_varies = differs_beyond_tolerance(F.min("market"), F.max("market"))
        slope = when(is_non_constant("ret"), regr_slope("ret", "market")).otherwise(0.0)
        beta = when(market_varies, slope)
        raw_rss = regr_syy("ret", "market") - beta * regr_sxy("ret", "market")
        rss = when(is_non_constant("ret") & (raw_rss > 0), raw_rss).otherwise(0.0)
        resid_var = when(market_varies, try_divide(rss, count("*") - 2))
        # Safe to broadcast: the market table has only one row per month.
        return (
            self._returns.join(broadcast(self._market), "date")
            .groupBy("stock")
            .agg(
                count("*").cast("int").alias("n_months"),
                (avg("ret") - beta * avg("market")).alias("alpha"),
                beta.alias("beta"),
                resid_var.alias("resid_var"),
            )
            .filter(col("n_months") >= MIN_HISTORY_MONTHS)
        )

    def tangent(self, forecasts: DataFrame) -> DataFrame:
        """Compute the maximum-Sharpe portfolio of all stocks with a ``mu_forecast``.

        Assumes a risk-free rate of 0. The covariance matrix is diagonal plus rank one, so the
        Sherman-Morrison formula needs only five sums over the stocks. Weights are null if no fully
        invested maximum exists.
        """
        eligible_betas = self.betas().filter(
            col("resid_var") > _RESIDUAL_VARIANCE_TOLERANCE
        )
        stocks = materialize(
            eligible_betas.join(forecasts, "stock").select(
                "stock",
                "beta",
                col("mu_forecast").alias("mu"),
                (col("resid_var") * MONTHS_PER_YEAR).alias("own"),
                (self._market.agg(var_samp("market")).scalar() * MONTHS_PER_YEAR).alias(
                    "common"
                ),
            )
        )
        terms = ("mu", "beta", "mu * mu", "beta * mu", "beta * beta")
        sums = stocks.agg(
            F.max("common"), *[expr(f"sum({term} / own)") for term in terms]
        )
        market_var, mu, beta, mu_mu, beta_mu, beta_beta = (
            value or 0.0 for value in sums.first()
        )
        cutoff = market_var * beta_mu / (1 + market_var * beta_beta)
        total = mu - cutoff * beta
        weight = (col("mu") - col("beta") * cutoff) / (col("own") * total)
        sharpe = math.sqrt(max(mu_mu - cutoff * beta_mu, 0))
        return stocks.select(
            "stock",
            col("mu").alias("mu_forecast"),
            when(lit(total > 0), weight).alias("weight"),
            when(lit(total > 0), sharpe).alias("sharpe"),
        )


def centred_series(panel: Panel, months: MonthRange) -> DataFrame:
    """Return demeaned ``(stock, series)`` for stocks with enough history, filling nulls with 0."""
    window = Window.partitionBy("stock")
    has_variance = F.min("ret").over(window) < F.max("ret").over(window)
    centred = zeroifnull(when(has_variance, col("ret") - avg("ret").over(window)))
    rows = panel.rows(months).withColumns(
        {"move": centred, "n": count("ret").over(window)}
    )
    return collect_series(rows.filter(col("n") >= MIN_HISTORY_MONTHS), "move")


def _month_sums(series: DataFrame, n_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the month-by-month Gram matrix and the monthly totals across all stocks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_months + 1, n_months))
        for batch in batches:
            block = batch["series"].flatten().to_numpy().reshape(-1, n_months)
            sums += np.vstack([block.T @ block, block.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = series.select("series").mapInArrow(
        sum_partition, "cell bigint, part double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    sums = np.zeros((n_months + 1, n_months))
    sums.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return sums[:-1], sums[-1]


def principal_factors(panel: Panel, months: MonthRange, n_factors: int) -> DataFrame:
    """Return the top ``n_factors`` principal components of stock returns, one loading per row.

    The stock-by-stock matrix has the same non-zero eigenvalues as the month-by-month Gram matrix,
    whose size depends only on the month count. A stock's loading is then a weighted sum of its own
    returns. Signs are chosen so that each factor's loadings have a non-negative sum.
    """
    n_months = len(panel.months & months)
    series = materialize(centred_series(panel, months))
    gram, totals = _month_sums(series, n_months)
    sample = series.orderBy("stock").take(n_factors)
    eigvals, eigvecs = (array[..., ::-1] for array in np.linalg.eigh(gram))
    rank = int(
        (eigvals[: len(sample)] > _VARIANCE_TOLERANCE * eigvals.max(initial=0)).sum()
    )

    scatter = np.zeros(len(sample))
    weights = np.zeros((len(sample), n_months))
    scatter[:rank], weights[:rank] = (
        eigvals[:rank],
        (eigvecs[:, :rank] / np.sqrt(eigvals[:rank])).T,
    )
    # Factors beyond the rank have zero variance. Any unit vectors orthogonal to the other factors
    # are valid, and they can always be constructed from just the first few stocks.
    null_loadings = np.zeros((len(sample), len(sample)))
    if rank < len(sample):
        sample_loadings = np.array([row.series for row in sample]) @ weights.T
        null_loadings[rank:] = np.linalg.svd(sample_loadings)[0].T[rank:]
    signs = np.where(weights @ totals + null_loadings.sum(axis=1) < 0, -1, 1)

    factors = [
        {
            "factor": k + 1,
            "eigenvalue": scatter[k] / (n_months - 1),
            "explained": scatter[k] / gram.trace() if rank else None,
            "weights": list(sign * weights[k]),
            "fixed": {
                row.stock: sign * value for row, value in zip(sample, null_loadings[k])
            },
        }
        for k, sign in enumerate(signs)
    ]
    loading = dot("series", "weights") + expr(
        "zeroifnull(try_element_at(fixed, stock))"
    )
    return series.select(
        "*", inline(from_json(lit(json.dumps(factors)), _FACTORS_TYPE))
    ).select("factor", "stock", "eigenvalue", "explained", loading.alias("loading"))
