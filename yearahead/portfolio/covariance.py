"""Historical covariance estimates for portfolio holdings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    covar_samp,
    expr,
    inline,
    inline_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from yearahead.config import MIN_HISTORY_MONTHS
from yearahead.functions.months import MonthRange
from yearahead.functions.numeric import correlation, dot, is_non_constant
from yearahead.operators.joins import HotKeys
from yearahead.operators.pairs import blocked_self_join, with_group_size
from yearahead.operators.panel import Panel
from yearahead.portfolio.members import (
    HOLDING,
    Holdings,
    indices_except,
    collect_portfolio_gaps,
    materialize_series,
)
from yearahead.session import repartition_by_keys, materialize

MONTHS_PER_YEAR = 12


def pairwise_covariances(
    members: DataFrame, panel: Panel, months: MonthRange
) -> DataFrame:
    """Compute monthly covariance and correlation for stock pairs that share a portfolio.

    Each pair is estimated once over its overlapping months, even if several portfolios hold it.
    """
    series = materialize_series(panel.rows(months), "ret").drop("gaps")
    holdings_df = Holdings(members).known_to(materialize(panel.stocks)).select(*HOLDING)
    pairs = materialize(
        blocked_self_join(
            with_group_size(holdings_df, "portfolio_id", at_least=2), "portfolio_id"
        )
        .groupBy(col("a.stock").alias("stock_a"), col("b.stock").alias("stock_b"))
        .agg(count("*").alias("n_portfolios"))
    )
    hot_keys = HotKeys(
        pairs.selectExpr("explode(array(stock_a, stock_b)) AS stock"), "stock"
    )
    joined = repartition_by_keys(pairs, "stock_a", "stock_b")
    for side, other in ("ab", "ba"):
        side_series = series.toDF(f"stock_{side}", side)
        joined = hot_keys.join(
            joined, side_series, [f"stock_{side}"], f"stock_{other}", "left"
        )
    covariance = when(
        is_non_constant("x") & is_non_constant("y"), covar_samp("x", "y")
    ).otherwise(0.0)
    return (
        joined.select(*pairs.columns, inline_outer(arrays_zip("a", "b")))
        .selectExpr(
            *pairs.columns, "IF(b IS NULL, NULL, a) AS x", "IF(a IS NULL, NULL, b) AS y"
        )
        .groupBy(*pairs.columns)
        .agg(
            count("x").cast("int").alias("n_months"),
            when(count("x") > 1, covariance).alias("covariance"),
            correlation("x", "y").alias("correlation"),
        )
    )


def _yearly_covariance(left: str, right: str) -> Column:
    return when(size(left) > 1, MONTHS_PER_YEAR * dot(left, right) / (size(left) - 1))


class PortfolioRisk:
    """Per-portfolio covariance estimates and optimiser inputs.

    Assets are the members with enough returns in ``months``. Each covariance matrix uses only the
    months in which every asset has a return, which makes it positive semidefinite.
    """

    def __init__(self, members: DataFrame, panel: Panel, months: MonthRange) -> None:
        self._n_months = len(panel.months & months)
        series = materialize_series(panel.rows(months), "ret")
        eligible_series = series.filter(
            size("series") - size("gaps") >= MIN_HISTORY_MONTHS
        )
        self.holdings = Holdings(members)
        self.assets = self.holdings.known_to(eligible_series)
        self._series = eligible_series.drop("gaps")

    def _moves(self) -> DataFrame:
        """Demean each asset's returns over the common months; a constant series becomes zeros."""
        common_returns = transform(
            indices_except("blocked"), lambda idx: col("series")[idx]
        )
        mean = (
            "try_divide(aggregate(shifted, 0D, (total, r) -> total + r), size(shifted))"
        )
        demeaned = f"zip_with(shifted, array_repeat({mean}, size(shifted)), (r, mean) -> r - mean)"
        return (
            self.assets.join(
                materialize(collect_portfolio_gaps(self.assets)), "portfolio_id"
            )
            .withColumn("common", common_returns)
            .withColumn("shifted", expr("transform(common, r -> r - common[0])"))
            .selectExpr(*HOLDING, "n_members", f"{demeaned} AS moves")
        )

    def covariances(self) -> DataFrame:
        """Return each portfolio's annualised covariances, one row per upper-triangle entry."""
        return blocked_self_join(self._moves(), "portfolio_id", diagonal=True).select(
            "portfolio_id",
            col("a.stock").alias("stock_a"),
            col("b.stock").alias("stock_b"),
            size("a.moves").alias("n_months"),
            _yearly_covariance("a.moves", "b.moves").alias("covariance"),
        )

    def variances(self) -> DataFrame:
        """Return the covariance matrix diagonal as ``(portfolio_id, stock, variance)``."""
        variance = _yearly_covariance("moves", "moves")
        return self._moves().select(*HOLDING, variance.alias("variance"))

    def problems(self, assets: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build one row of optimiser inputs per ``keys``, skipping groups with too few months.

        ``assets`` are rows of ``self.assets`` with an expected return ``mu``. A covariance matrix's
        rank is less than its month count, so it is always singular with at least as many assets as
        months. Groups can therefore be capped at the month count, which bounds their size; a
        returned problem is never truncated.

        Each asset's returns are shuffled once, regardless of how many problems its portfolio has.
        The output is distributed across all partitions.
        """
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("stock"))
        sorted_assets = sort_array(collect_list(struct("stock", "mu", "series")))
        case = struct(*[key for key in keys if key not in HOLDING], "mu")
        cases_by_holding = (
            assets.withColumn("counted", row_number)
            .filter(col("counted") <= self._n_months)
            .groupBy(*HOLDING)
            .agg(collect_list(case).alias("cases"))
        )
        return (
            repartition_by_keys(
                self.holdings.attach(cases_by_holding, self._series), "portfolio_id"
            )
            .select(*HOLDING, "series", inline("cases"))
            .groupBy(*keys)
            .agg(sorted_assets.alias("assets"))
            .join(collect_portfolio_gaps(self.assets), "portfolio_id")
            .filter(size("assets") < self._n_months - size("blocked"))
            .selectExpr(
                *keys,
                "assets.stock",
                "assets.mu",
                "flatten(assets.series) AS series",
                "blocked",
            )
        )
