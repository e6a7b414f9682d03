"""Monthly total returns computed from downloaded adjusted price bars.

Returns are computed between consecutive bars before being aligned to months. As a result, a bar
with a null close has a zero return, a missing month has none, and the next return spans the gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    min_by,
    to_date,
    try_divide,
    when,
)

from yearahead.config import RunConfig
from yearahead.functions.clock import to_local_time, to_utc_date
from yearahead.functions.months import MonthRange, to_month_index, truncate_to_month
from yearahead.functions.numeric import finite_or_null
from yearahead.operators.joins import skew_aware_semi_join, split_hot_keys
from yearahead.operators.panel import Panel, densify_panel
from yearahead.operators.time_slices import latest_before, with_previous, with_slices
from yearahead.operators.versions import VERSION, get_latest_versions, version_of
from yearahead.session import repartition_by_keys, materialize, single_row

# The stocks to process: a DataFrame with a ``stock`` column, or a list of tickers.
Universe = DataFrame | Sequence[str]

BAR_KEY = ["stock", "ts"]


def universe_stocks(spark: SparkSession, universe: Universe) -> DataFrame:
    """Return the universe's distinct tickers. Matching is case- and whitespace-sensitive."""
    if not isinstance(universe, DataFrame):
        tickers = lit(list(universe)).cast("array<string>")
        universe = single_row(spark).select(explode(tickers).alias("stock"))
    return universe.select("stock").dropna().distinct()


def select_downloads(
    downloads_df: DataFrame, universe: Universe, start: date
) -> DataFrame:
    """Select the universe's downloads that could fall on or after ``start`` in some time zone."""
    min_ts = datetime.combine(start, time(), UTC) - timedelta(days=1)
    recent_df = downloads_df.filter(col("ts") >= min_ts)
    if isinstance(universe, DataFrame):
        stocks_df = universe_stocks(downloads_df.sparkSession, universe)
        return skew_aware_semi_join(recent_df, stocks_df, "stock", spread="bar_id")
    return recent_df.filter(col("stock").isin(list(universe)))


def _close_versions(downloads_df: DataFrame) -> DataFrame:
    return downloads_df.select(
        *BAR_KEY,
        to_local_time("ts", "tz").alias("local_ts"),
        finite_or_null("adj_close").alias("adj_close"),
        version_of("fetched_at", "bar_id"),
    )


def get_latest_closes(downloads_df: DataFrame) -> DataFrame:
    """Return ``(stock, ts, local_ts, adj_close, version)`` from each bar's latest download."""
    return get_latest_versions(_close_versions(downloads_df), BAR_KEY)


def filter_from_local_date(bars_df: DataFrame, start: date) -> DataFrame:
    """Keep the bars whose exchange-local date is on or after ``start``."""
    return bars_df.filter(to_date("local_ts") >= start).drop(VERSION)


def scan_bars(downloads_df: DataFrame, universe: Universe, start: date) -> DataFrame:
    """Return the universe's deduplicated bars since ``start``, with exchange-local timestamps."""
    return filter_from_local_date(
        get_latest_closes(select_downloads(downloads_df, universe, start)), start
    )


def with_bar_returns(bars_df: DataFrame, n_slices: int | None = None) -> DataFrame:
    """Add ``filled_close``, ``was_filled`` and the simple return ``ret`` since the previous bar.

    Missing closes are forward-filled. The return is null if the previous close is zero. Slices
    already assigned by :func:`with_slices` are reused.
    """
    sliced_df = (
        bars_df if "slice" in bars_df.columns else with_slices(bars_df, n_slices)
    )
    return _with_return_columns(
        with_previous(sliced_df, "previous_close", col("adj_close"))
    )


def _compute_unskewed_bar_returns(downloads_df: DataFrame, start: date) -> DataFrame:
    """Deduplicate bars and compute their returns since ``start``, for stocks with few downloads.

    These stocks need no time slicing, so one shuffle and one sort cover deduplication, the
    previous-close lookup and the downstream aggregation by stock.
    """
    version_cols = ["fetched_at", "bar_id"]
    next_ts = lead("ts").over(Window.partitionBy("stock").orderBy("ts", *version_cols))
    windowed_df = repartition_by_keys(
        downloads_df.dropna(subset=version_cols), "stock"
    ).withColumn("_next", next_ts)
    bars_df = _close_versions(windowed_df.filter("_next IS DISTINCT FROM ts")).drop(
        VERSION
    )
    # Time zone conversion is expensive and only matters for bars within a day of the start.
    is_past_boundary = col("ts") >= datetime.combine(start, time(), UTC) + timedelta(
        days=1
    )
    bars_df = bars_df.filter(is_past_boundary | (to_date("local_ts") >= start))
    previous_close = latest_before(col("adj_close"), ["stock"], "ts")
    return _with_return_columns(bars_df.withColumn("previous_close", previous_close))


def _with_return_columns(df: DataFrame) -> DataFrame:
    filled_close = coalesce("adj_close", "previous_close")
    return df.withColumns(
        {
            "filled_close": filled_close,
            "was_filled": expr("adj_close IS NULL AND previous_close IS NOT NULL"),
            "ret": finite_or_null(try_divide(filled_close, "previous_close") - 1),
        }
    ).drop("previous_close")


def _at_first_return(value_col: str | Column) -> Column:
    return min_by(value_col, expr("IF(ret IS NULL, NULL, ts)"))


def first_return_per_month(returns_df: DataFrame) -> DataFrame:
    """Select the first non-null return per stock and local month with bars, without compounding."""
    return returns_df.groupBy("stock", truncate_to_month("local_ts").alias("date")).agg(
        _at_first_return("ret").alias("ret"), count("*").alias("n_bars")
    )


class PriceHistory:
    """Price bars and derived returns for a stock universe since ``start``."""

    def __init__(
        self,
        downloads_df: DataFrame,
        universe: Universe,
        start: date,
        n_slices: int | None = None,
    ) -> None:
        self.stocks = universe_stocks(downloads_df.sparkSession, universe)
        self._downloads = select_downloads(downloads_df, universe, start)
        self._start, self._n_slices = start, n_slices

    def _sliced_returns(self, downloads_df: DataFrame) -> DataFrame:
        bars_df = filter_from_local_date(get_latest_closes(downloads_df), self._start)
        return with_bar_returns(bars_df, self._n_slices)

    @cached_property
    def bar_returns(self) -> DataFrame:
        """Each bar's latest version, with its slice and the :func:`with_bar_returns` columns."""
        return self._sliced_returns(self._downloads)

    def monthly_panel(self) -> Panel:
        """Build the monthly total return panel, assigning each bar to its exchange-local month."""
        unskewed_df, skewed_df = split_hot_keys(self._downloads, "stock")
        monthly_df = first_return_per_month(
            _compute_unskewed_bar_returns(unskewed_df, self._start)
        )
        if skewed_df is not None:
            monthly_df = monthly_df.unionByName(
                first_return_per_month(self._sliced_returns(skewed_df))
            )
        monthly_df = materialize(monthly_df.drop("n_bars"))
        return Panel(monthly_df, MonthRange.of(monthly_df), self.stocks)

    def utc_months(self) -> DataFrame:
        """Build dense returns by UTC month; ``shifted`` flags those whose local month differs."""
        utc_month = truncate_to_month(to_utc_date("ts"))
        monthly_df = materialize(
            self.bar_returns.groupBy("stock", utc_month.alias("date")).agg(
                _at_first_return("ret").alias("ret"),
                _at_first_return(truncate_to_month("local_ts") != utc_month).alias(
                    "shifted"
                ),
            )
        )
        return densify_panel(monthly_df, self.stocks, MonthRange.of(monthly_df))

    def stale_runs(self, min_bars: int) -> DataFrame:
        """Find each maximal run of at least ``min_bars`` bars with a return of exactly zero."""
        moved_at = expr("IF(ret <=> 0, NULL, ts)")
        return (
            with_previous(self.bar_returns, "last_move", moved_at)
            .filter("ret = 0")
            .groupBy("stock", "last_move")
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n_bars"),
                count_if("was_filled").alias("n_filled"),
                F.max("filled_close").alias("stale_close"),
            )
            .filter(col("n_bars") >= min_bars)
            .drop("last_move")
        )


def compute_ticker_coverage(
    downloads_df: DataFrame, universe: DataFrame, config: RunConfig
) -> DataFrame:
    """Report each requested ticker's coverage and whether every training month has a label."""
    required_months = config.train.padded(before=-1, after=config.horizon)
    return_date = expr("IF(ret IS NULL, NULL, date)")
    returns_df = PriceHistory(downloads_df, universe, config.data_start).bar_returns
    coverage_df = (
        first_return_per_month(returns_df)
        .groupBy("stock")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            count("ret").alias("n_returns"),
            F.min(return_date).alias("first_date"),
            F.max(return_date).alias("last_date"),
            count(when(required_months.covers(), return_date)).alias("n_needed"),
        )
    )
    universe_by_stock = universe.filter("stock IS NOT NULL").groupBy("stock")
    n_months_spanned = to_month_index("last_date") - to_month_index("first_date") + 1
    return (
        universe_by_stock.agg(count("*").alias("n_entries"))
        .join(coverage_df, "stock", "left")
        .withColumn("n_holes", n_months_spanned - col("n_returns"))
        .fillna(0)
        .withColumn("trainable", col("n_needed") == len(required_months))
        .drop("n_needed")
    )
