"""Mean-variance optimisation of many portfolios in parallel.

Spark builds one problem of bounded size per portfolio and distributes them across the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    posexplode_outer,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from yearahead.config import RunConfig
from yearahead.functions.months import MonthRange, shift_months
from yearahead.functions.numeric import finite_or_null, is_non_constant
from yearahead.functions.rolling import monthly_window
from yearahead.models.benchmarks import trailing_average
from yearahead.operators.panel import STOCK_MONTH, Panel
from yearahead.portfolio import solvers
from yearahead.portfolio.covariance import MONTHS_PER_YEAR, PortfolioRisk
from yearahead.portfolio.members import HOLDING, materialize_series
from yearahead.portfolio.solvers import Market
from yearahead.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Treat a matrix as singular if its smallest eigenvalue is at most this fraction of its largest.
_SINGULARITY_TOLERANCE = 1e-6

# Flush buffered results once they reach this many rows, regardless of the input batch size.
RESULT_ROWS = 10_000


def _market(problem: tuple) -> Market | None:
    """Build a ``Market`` from a ``PortfolioRisk.problems`` row.

    Returns ``None`` if the covariance matrix is singular or non-finite.
    """
    returns = np.delete(
        problem.series.reshape(len(problem.stock), -1), problem.blocked, axis=1
    )
    # Subtract the first month's return so that a constant series has exactly zero variance.
    covariance = MONTHS_PER_YEAR * np.atleast_2d(np.cov(returns - returns[:, :1]))
    if not np.isfinite(covariance).all():
        return None
    eigenvalues = np.linalg.eigvalsh(covariance)
    if eigenvalues[0] <= _SINGULARITY_TOLERANCE * eigenvalues[-1]:
        return None
    return Market(problem.mu, covariance, problem.risk_free)


def _solve_batches(
    solver: Callable[[Market], Iterator[dict]],
    keys: Sequence[str],
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Solve non-singular problems, yielding bounded batches with one row per result and asset."""

    def to_dataframe(columns: dict) -> pd.DataFrame:
        return pd.DataFrame(
            {name: np.concatenate(chunks) for name, chunks in columns.items()}
        )

    buffer, n_rows = defaultdict(list), 0
    for batch in batches:
        for problem in batch.itertuples():
            market = _market(problem)
            key_values = {name: getattr(problem, name) for name in (*keys, "stock")}
            for result in solver(market) if market else ():
                n_rows += len(problem.stock)
                for name, value in (key_values | result).items():
                    buffer[name].append(np.full(len(problem.stock), value))
            if n_rows >= RESULT_ROWS:
                yield to_dataframe(buffer)
                buffer, n_rows = defaultdict(list), 0
    if buffer:
        yield to_dataframe(buffer)


class Allocation:
    """Mean-variance optimiser for a set of portfolios, given a risk model and expected returns.

    Args:
        forecasts: ``(stock, mu_forecast)`` plus the ``by`` columns. Assets without a forecast are
            excluded, and the covariance matrix is subset to the rest rather than re-estimated.
        portfolios: ``(portfolio_id, risk_free)``. A missing or non-finite rate is treated as 0.
        by: Grouping columns of ``forecasts``, such as a date. Each group is optimised separately.
    """

    def __init__(
        self,
        risk: PortfolioRisk,
        forecasts: DataFrame | None = None,
        portfolios: DataFrame | None = None,
        by: Sequence[str] = (),
    ) -> None:
        self._keys = ["portfolio_id", *by]
        if forecasts is None:
            self._assets = risk.assets.withColumn("mu", lit(0.0))
        else:
            mu = forecasts.selectExpr("stock", *by, "mu_forecast AS mu").where(
                "mu IS NOT NULL"
            )
            self._assets = risk.holdings.attach(risk.assets, materialize(mu))
        problems = risk.problems(self._assets, self._keys)
        if portfolios is None:
            self._problems = problems.withColumn("risk_free", lit(0.0))
        else:
            rates = portfolios.select(
                "portfolio_id", finite_or_null("risk_free").alias("risk_free")
            )
            self._problems = problems.join(rates, "portfolio_id", "left").fillna(
                {"risk_free": 0}
            )

    def _solve(
        self, solver: Callable[[Market], Iterator[dict]], result_ddl: str
    ) -> DataFrame:
        """Run ``solver`` on each non-singular portfolio, returning one row per result and asset."""
        keys = self._keys
        dtypes = dict(self._problems.dtypes)
        schema = ", ".join(
            [*[f"{key} {dtypes[key]}" for key in keys], "stock string", result_ddl]
        )
        return self._problems.mapInPandas(partial(_solve_batches, solver, keys), schema)

    def _with_status(
        self, solver: Callable[[Market], Iterator[dict]], *metrics: str
    ) -> DataFrame:
        result_ddl = ", ".join(
            ["status string", *[f"{name} double" for name in metrics]]
        )
        all_assets = self._assets.select(*self._keys, "stock")
        results = all_assets.join(
            self._solve(solver, result_ddl), all_assets.columns, "left"
        )
        return results.fillna({"status": "singular"})

    def _points(
        self, solver: Callable[[Market], Iterator[dict]], *metrics: str
    ) -> DataFrame:
        result_ddl = ", ".join(["point int", *[f"{name} double" for name in metrics]])
        return self._solve(solver, result_ddl).select(
            *self._keys, "point", "stock", *metrics
        )

    def tangent(self) -> DataFrame:
        """Compute maximum-Sharpe weights with short sales; ``status`` explains missing weights."""
        metrics = ("weight", "expected_return", "volatility", "sharpe")
        return self._with_status(solvers.tangent, *metrics)

    def minimum_variance(self) -> DataFrame:
        """Compute fully invested minimum-variance weights and the equal-weight volatility."""
        metrics = ("weight", "volatility", "equal_weight_volatility")
        return self._with_status(solvers.minimum_variance, *metrics)

    def frontier(self) -> DataFrame:
        """Compute points on the efficient frontier, allowing short sales."""
        return self._points(solvers.frontier, "target_return", "volatility", "weight")

    def long_only_tangent(self) -> DataFrame:
        """Compute long-only maximum-Sharpe weights."""
        return self._solve(solvers.long_only_tangent, "weight double, sharpe double")

    def long_only_frontier(self) -> DataFrame:
        """Compute points on the long-only efficient frontier."""
        return self._points(
            solvers.long_only_frontier, "weight", "expected_return", "volatility"
        )


def allocate(
    risk: PortfolioRisk,
    forecasts: DataFrame,
    portfolios: DataFrame,
    model_name: str | None,
) -> DataFrame:
    """Compute tangent weights from one model's forecasts, keeping rows for assets without one.

    Returns an empty DataFrame if ``model_name`` is ``None``.
    """
    forecasts = forecasts.select("stock", "mu_forecast")
    weights = Allocation(risk, forecasts, portfolios).tangent()
    return (
        risk.holdings.attach(risk.variances(), forecasts, how="left")
        .join(weights, HOLDING, "left")
        .fillna({"status": "no_forecast"})
        .withColumn("model", lit(model_name).cast("string"))
        .where("model IS NOT NULL")
        .select(*HOLDING, "model", "mu_forecast", "variance", "status", "weight")
    )


def realised_risk(risk: PortfolioRisk, panel: Panel, train_end: date) -> DataFrame:
    """Compare predicted and realised volatility for minimum-variance and equal weights.

    Weights are held constant in all months after ``train_end``. Missing returns are treated as 0.
    """
    holdout = MonthRange(shift_months(train_end, 1), panel.months.last)
    weights = materialize(Allocation(risk).minimum_variance().where("status = 'ok'"))
    monthly_returns = (
        risk.holdings.attach(
            weights, materialize_series(panel.rows(holdout), "ret"), how="left"
        )
        .select("*", posexplode_outer("series").alias("place", "ret"))
        .groupBy("portfolio_id", "volatility", "equal_weight_volatility", "place")
        .agg(
            expr("count(place) - count(ret) AS n_missing"),
            expr("sum(weight * zeroifnull(ret)) AS minimum_variance"),
            expr("avg(zeroifnull(ret)) AS equal"),
        )
    )

    def summarise_risk(strategy: str, predicted_col: str) -> Column:
        stddev = when(is_non_constant(strategy), stddev_samp(strategy)).otherwise(0.0)
        realised_volatility = when(count("place") > 1, MONTHS_PER_YEAR**0.5 * stddev)
        return struct(
            lit(strategy).alias("strategy"),
            count("place").cast("int").alias("n_months"),
            F.sum("n_missing").alias("n_missing"),
            col(predicted_col).alias("promised_volatility"),
            realised_volatility.alias("realised_volatility"),
            try_divide(realised_volatility, predicted_col).alias("risk_ratio"),
        )

    risk_summaries = array(
        summarise_risk("minimum_variance", "volatility"),
        summarise_risk("equal", "equal_weight_volatility"),
    )
    by_portfolio = monthly_returns.groupBy(
        "portfolio_id", "volatility", "equal_weight_volatility"
    )
    return by_portfolio.agg(risk_summaries.alias("both")).select(
        "portfolio_id", inline("both")
    )


def _previous_month_value(column: str, keys: Sequence[str]) -> Column:
    is_consecutive = lag("date").over(monthly_window(keys)) == add_months("date", -1)
    return when(is_consecutive, lag(column).over(monthly_window(keys)))


def rebalanced_backtest(
    risk: PortfolioRisk,
    panel: Panel,
    portfolios: DataFrame,
    config: RunConfig,
    window: int,
) -> DataFrame:
    """Backtest tangent weights against equal weights, rebalancing every test month.

    Expected returns are trailing averages. Each month's weights are applied to the next month's
    returns, with missing returns treated as 0. ``turnover`` is the sum of absolute weight changes
    since the previous month, or null if that month had no weights.
    """
    forecasts = materialize(
        panel.rows(config.test.padded(window - 1, 1))
        .select(
            *STOCK_MONTH,
            trailing_average(window, MONTHS_PER_YEAR).alias("mu_forecast"),
            zeroifnull(lead("ret").over(monthly_window())).alias("next_ret"),
        )
        .where(config.test.covers())
    )
    weights = (
        Allocation(risk, forecasts, portfolios, by=["date"])
        .tangent()
        .where("status = 'ok'")
    )
    # Closed positions have no row in the current month, so turnover starts from the previous
    # month's gross exposure, as if everything was sold, and is then corrected for current holdings.
    return (
        risk.holdings.attach(weights, forecasts.drop("mu_forecast"), STOCK_MONTH)
        .withColumn("earlier", zeroifnull(_previous_month_value("weight", HOLDING)))
        .groupBy("portfolio_id", "date")
        .agg(
            count("*").cast("int").alias("n_assets"),
            expr("sum(weight * next_ret) AS tangent_ret"),
            avg("next_ret").alias("equal_ret"),
            expr("sum(abs(weight)) AS gross"),
            expr("sum(abs(weight - earlier) - abs(earlier)) AS kept"),
        )
        .withColumn(
            "turnover",
            F.abs(_previous_month_value("gross", ["portfolio_id"]) + col("kept")),
        )
        .drop("gross", "kept")
    )
