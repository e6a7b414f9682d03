"""Jobs that derive monthly returns from price bars and daily quotes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.operators import adjustments, prices
from yearahead.plans.inputs import load_price_history
from yearahead.session import resolve_output_dir
from yearahead.sources import csv_files
from yearahead.sources.tables import read_table

# Default tickers for the wide CSV export.
WATCHLIST = ("QVORAX", "ZELUNT", "KYMBRO", "OSTVEL", "DRAVUN.XA")


def price_scan(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the universe's current adjusted closes from ``config.data_start`` onwards.

    One row per ``stock`` and ``ts``, with the exchange-local ``local_ts`` and ``adj_close``.
    Non-finite closes are set to null.
    """
    raw_bars, universe = (
        read_table(spark, data_dir, name) for name in ("price_bars", "universe")
    )
    return prices.scan_bars(raw_bars, universe, config.data_start)


def bar_returns(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute bar-to-bar returns, forward-filling missing closes.

    One row per ``stock`` and ``ts``, with ``filled_close``, ``was_filled`` and ``ret``.
    """
    returns = load_price_history(spark, data_dir, config).bar_returns
    return returns.select("stock", "ts", "filled_close", "was_filled", "ret")


def monthly_returns(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    universe: prices.Universe | None = None,
    output_dir: str | None = None,
    save: bool = True,
) -> DataFrame:
    """Build the universe's dense monthly total return panel and write it to CSV if ``save`` is set.

    One row per ``stock`` and month (``date``), including stocks without bars. ``ret`` is the
    month's first non-null bar return. Rerunning with the same ``output_dir`` overwrites the panel.
    """
    returns = (
        load_price_history(spark, data_dir, config, universe).monthly_panel().rows()
    )
    if save:
        csv_files.write_long_returns(
            returns, resolve_output_dir(spark, output_dir, "monthly_returns")
        )
    return returns


def monthly_returns_wide_csv(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    universe: Sequence[str] = WATCHLIST,
    output_dir: str | None = None,
) -> DataFrame:
    """Export returns for a short ticker list to one CSV with a column per ticker, sorted by date.

    One row per month (``date``), read back from the file, with the tickers normalised into
    column names: by default ``qvorax``, ``zelunt``, ``kymbro``, ``ostvel`` and ``dravun_xa``.

    Rerunning with the same ``output_dir`` overwrites the file.
    """
    tickers = list(dict.fromkeys(universe))
    returns = (
        load_price_history(spark, data_dir, config, tickers).monthly_panel().rows()
    )
    path = csv_files.write_wide_returns(
        returns, tickers, resolve_output_dir(spark, output_dir, "export")
    )
    column_names = [re.sub(r"\W", "_", ticker.lower()) for ticker in tickers]
    return csv_files.read_wide_returns(spark, path, tickers).toDF("date", *column_names)


def monthly_returns_utc(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Align returns to UTC months, flagging those whose exchange-local month differs.

    One row per ``stock`` and month (``date``), with ``ret`` and ``shifted``.
    """
    return load_price_history(spark, data_dir, config).utc_months()


def universe_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Check the universe for unknown tickers, late listings, delistings and gaps before a run.

    One row per ``stock``: its ``n_entries`` in the universe, its ``n_bars`` and ``n_returns``, the
    ``first_date`` and ``last_date`` with a return, the ``n_holes`` between them, and ``trainable``,
    which is true if every training month has a label.
    """
    raw_bars, universe = (
        read_table(spark, data_dir, name) for name in ("price_bars", "universe")
    )
    return prices.compute_ticker_coverage(raw_bars, universe, config)


def stale_price_runs(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find stale price runs long enough to cause spurious zero volatility in a feature window.

    One row per ``stock`` and run from ``first_ts`` to ``last_ts``, with ``n_bars``, the number of
    forward-filled bars (``n_filled``) and the ``stale_close``.
    """
    return load_price_history(spark, data_dir, config).stale_runs(
        min(config.features.windows)
    )


def _adjusted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjustments.adjust_quotes(
        read_table(spark, data_dir, "daily_quotes"),
        read_table(spark, data_dir, "corporate_actions"),
    )


def adjusted_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust daily closes for dividends and splits.

    One row per ``stock`` and ``trade_date`` with a valid ``raw_close``. ``adj_close`` is
    ``raw_close * factor``.
    """
    adjusted = _adjusted_quotes(spark, data_dir)
    return adjusted.select("stock", "trade_date", "raw_close", "factor", "adj_close")


def monthly_bars_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily quotes into adjusted monthly OHLC bars.

    One row per ``stock`` and quoted month (``date``), with ``adj_open``, ``adj_high``, ``adj_low``,
    ``adj_close``, the unadjusted ``volume`` and ``n_days``.
    """
    return adjustments.monthly_bars(_adjusted_quotes(spark, data_dir))


def total_returns_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly return panel from daily quotes, with and without dividends.

    One row per ``stock`` and month (``date``), with ``total_ret`` and ``price_ret``.
    """
    return adjustments.month_end_returns(_adjusted_quotes(spark, data_dir))
