"""Return panels and labels for the members of each portfolio.

Members are joined to one row per stock containing its full series, rather than one row per month.
Widely held stocks are distributed across all tasks to avoid skew, regardless of session settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from yearahead.functions.months import MonthRange
from yearahead.operators.joins import HotKeys
from yearahead.operators.labels import with_target
from yearahead.operators.panel import Panel, collect_series
from yearahead.session import repartition_by_keys, materialize

HOLDING = ["portfolio_id", "stock"]


class Holdings:
    """Deduplicated portfolio holdings, with joins that handle skew from widely held stocks."""

    def __init__(self, members: DataFrame) -> None:
        self._rows = members.groupBy(*HOLDING).agg(F.min("slot").alias("slot"))
        self._widely_held = HotKeys(members, "stock")

    def known_to(self, stock_df: DataFrame) -> DataFrame:
        """Inner join the distinct holdings, each with its lowest ``slot``, to ``stock_df``."""
        return self.attach(self._rows, stock_df)

    def attach(
        self,
        rows: DataFrame,
        stock_df: DataFrame,
        on: Sequence[str] = ("stock",),
        how: str = "inner",
    ) -> DataFrame:
        """Join holding-level rows to a stock-level table; the first join key must be the stock."""
        return self._widely_held.join(rows, stock_df, on, "portfolio_id", how)


def materialize_series(rows: DataFrame, value_col: str) -> DataFrame:
    """Materialize ``(stock, series, gaps)``, where ``gaps`` lists the indices of null values."""
    gaps = expr("filter(sequence(0, size(series) - 1), place -> series[place] IS NULL)")
    return materialize(collect_series(rows, value_col).withColumn("gaps", gaps))


def indices_except(excluded_col: str) -> Column:
    """Return the indices of ``series``, in order, that are not in the array ``excluded_col``."""
    return expr(f"array_except(sequence(0, size(series) - 1), {excluded_col})")


def collect_portfolio_gaps(holdings_df: DataFrame) -> DataFrame:
    """Return each portfolio's ``n_members`` and ``blocked``, the union of its gap indices."""
    gaps = holdings_df.select(
        "portfolio_id", posexplode_outer("gaps").alias("number", "place")
    )
    return gaps.groupBy("portfolio_id").agg(
        expr("count_if(coalesce(number, 0) = 0) AS n_members"),
        collect_set("place").alias("blocked"),
    )


def _month_at_index(months: MonthRange) -> Column:
    return add_months(lit(months.first), "place").alias("date")


def return_matrices(members: DataFrame, panel: Panel) -> DataFrame:
    """Build parallel arrays of stocks and returns per portfolio and month, ordered by ``slot``.

    A portfolio's months run from the first to the last in which any member has a return. Each
    month is aggregated separately, so a group only holds the data for a single output row.
    """
    valid_indices = indices_except("gaps")
    series = materialize_series(panel.rows(), "ret").select(
        "stock",
        "series",
        array_min(valid_indices).alias("first"),
        array_max(valid_indices).alias("last"),
    )
    return (
        repartition_by_keys(Holdings(members).known_to(series), *HOLDING)
        .select("*", posexplode("series").alias("place", "ret"))
        .groupBy("portfolio_id", "place")
        .agg(
            sort_array(collect_list(struct("slot", "stock", "ret"))).alias("cells"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter("place BETWEEN first AND last")
        .select(
            "portfolio_id",
            _month_at_index(panel.months),
            col("cells.stock").alias("stocks"),
            col("cells.ret").alias("rets"),
        )
    )


class PortfolioLabels:
    """Per-portfolio labels, using the same labelling rule as the full panel.

    ``labelled`` must contain ``(stock, date, target)`` for every stock and month in ``months``.
    """

    def __init__(
        self, members: DataFrame, labelled: DataFrame, months: MonthRange
    ) -> None:
        self._months = months
        self.holdings = Holdings(members)
        self._held = self.holdings.known_to(materialize_series(labelled, "target"))

    @classmethod
    def of(cls, members: DataFrame, panel: Panel, horizon: int) -> PortfolioLabels:
        """Build portfolio labels for all months in the panel."""
        return cls(members, with_target(panel.rows(), horizon), panel.months)

    @cached_property
    def _shared_gaps(self) -> DataFrame:
        return materialize(collect_portfolio_gaps(self._held))

    def most_members(self) -> int:
        """Return the member count of the largest portfolio."""
        return self._shared_gaps.agg(F.max("n_members")).first()[0] or 0

    def by_member(self, stock_df: DataFrame) -> DataFrame:
        """Return one row per member with its ``stock_df`` columns and its labels in ``series``.

        ``complete`` lists the indices at which all of the portfolio's ``n_members`` have a label.
        """
        holdings_df = self.holdings.attach(self._held, stock_df)
        gaps = self._shared_gaps.withColumnRenamed("portfolio_id", "_id")
        complete_indices = when(isnotnull("portfolio_id"), indices_except("blocked"))
        return (
            holdings_df.join(gaps, expr("portfolio_id <=> _id"))
            .withColumn("complete", complete_indices)
            .drop("_id", "slot", "gaps", "blocked")
        )

    def complete(self) -> DataFrame:
        """Return ``(portfolio_id, stock, date, target)`` for months with every member labelled."""
        return (
            repartition_by_keys(
                self._held.join(self._shared_gaps, "portfolio_id"), *HOLDING
            )
            .withColumn("place", explode(indices_except("blocked")))
            .select(
                *HOLDING, _month_at_index(self._months), expr("series[place] AS target")
            )
        )

    def blockers(self, horizon: int) -> DataFrame:
        """Count each member's unlabelled months, and those where it is the only unlabelled member.

        The last ``horizon`` months are excluded because no stock can have a label for them.
        """
        n_months = len(self._months.padded(after=-horizon))
        holdings_df = self._held.withColumn(
            "gaps", F.filter("gaps", lambda idx: idx < n_months)
        )
        # Months with multiple unlabelled members are counted under a null stock.
        gap_counts = materialize(
            holdings_df.select(*HOLDING, explode("gaps").alias("place"))
            .groupBy("portfolio_id", "place")
            .agg(expr("IF(count(*) = 1, min(stock), NULL) AS stock"))
            .groupBy(*HOLDING)
            .agg(count("*").alias("n_sole"))
        )
        gap_totals = materialize(
            gap_counts.groupBy("portfolio_id").agg(F.sum("n_sole").alias("n_lost"))
        )
        return (
            holdings_df.join(gap_totals, "portfolio_id", "left")
            .join(gap_counts, HOLDING, "left")
            .selectExpr(
                *HOLDING,
                f"{n_months} - coalesce(n_lost, 0) AS n_complete",
                "bigint(size(gaps)) AS n_unlabelled",
                "coalesce(n_sole, 0) AS n_sole",
            )
        )
