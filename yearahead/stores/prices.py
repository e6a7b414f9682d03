"""Stores for price bars and the monthly returns derived from them."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from functools import cached_property
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    explode,
    expr,
    lit,
    nvl2,
    struct,
    when,
)

from yearahead.functions.clock import to_utc_date
from yearahead.functions.months import MonthRange, truncate_to_month, shift_months
from yearahead.functions.numeric import finite_or_null
from yearahead.operators import prices
from yearahead.operators.joins import join_evenly
from yearahead.operators.panel import STOCK_MONTH
from yearahead.operators.prices import BAR_KEY, Universe
from yearahead.operators.time_slices import deduplicate_within_slices, with_slices
from yearahead.operators.versions import VERSION_TYPE
from yearahead.session import broadcast_if_small, repartition_by_keys, materialize
from yearahead.sources.keyed_table import Extent, KeyedTable, stock_hash_slot
from yearahead.stores.base import Store

_BAR_SCHEMA = (
    "stock string, ts timestamp, bar_id bigint, tz string, adj_close double, volume bigint,"
    " fetched_at timestamp, first_fetched_at timestamp"
)
_CLOSE_SCHEMA = f"stock string, ts timestamp, local_ts timestamp_ntz, adj_close double, version {VERSION_TYPE}"
_RETURN_SCHEMA = "stock string, date date, ret double"

_AFFECTED_MONTHS_FILTER = "date >= since"

# How far before the affected months to search for a previous close.
_LOOKBACK_MONTHS = 3


class BarStore(Store):
    """Stores the latest version of each bar and its earliest fetch time across all versions."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = KeyedTable(spark, f"{base_dir}/bars", _BAR_SCHEMA, BAR_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, downloads: DataFrame) -> None:
        """Upsert the downloaded bars. An older version never overwrites a newer one."""
        stored = self._table.read_keys(downloads)
        incoming = downloads.withColumns(
            {
                "adj_close": finite_or_null("adj_close"),
                "first_fetched_at": col("fetched_at"),
            }
        )
        bar = struct("fetched_at", "bar_id", "tz", "adj_close", "volume")
        candidates = stored.withColumn(
            "before", struct(bar, "first_fetched_at")
        ).unionByName(incoming, allowMissingColumns=True)
        changes = (
            candidates.groupBy(*BAR_KEY)
            .agg(
                F.max(bar).alias("bar"),
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.max("before").alias("before"),
            )
            .filter("NOT before <=> struct(bar, first_fetched_at)")
        )
        self._table.upsert(changes.select(*BAR_KEY, "bar.*", "first_fetched_at"))


class _ClosePriceStore(Store):
    """Stores a universe's close prices and computes the monthly returns affected by a batch."""

    def __init__(
        self, spark: SparkSession, base_dir: str, universe: Universe, start: date
    ) -> None:
        self._listed, self._start = universe, start
        self._table = KeyedTable(spark, f"{base_dir}/closes", _CLOSE_SCHEMA, BAR_KEY)

    @cached_property
    def universe(self) -> Universe:
        """The ticker universe. A DataFrame is materialized once and reused across batches."""
        is_df = isinstance(self._listed, DataFrame)
        return materialize(self._listed.select("stock")) if is_df else self._listed

    def merge(self, downloads: DataFrame) -> tuple[DataFrame, DataFrame, Extent]:
        """Upsert a batch's closes and return ``(closes, affected_stocks, extent)``.

        ``closes`` holds the incoming closes and the surrounding stored ones. ``affected_stocks``
        holds each stock's earliest possibly affected month, ``since``, and ``extent`` covers these.
        """
        selected = prices.select_downloads(downloads, self.universe, self._start)
        closes = incoming = materialize(prices.get_latest_closes(selected))
        # A bar's local time is within a day of UTC, even if its time zone has changed.
        since = truncate_to_month(date_sub(to_utc_date("ts"), 1))
        affected_stocks = materialize(
            incoming.groupBy("stock").agg(F.min(since).alias("since"))
        )
        extent = Extent.of(affected_stocks, "since")
        # Read stored closes before the upsert so that they exclude the incoming batch.
        if not self._table.is_blank:
            stored = materialize(self._from_anchors(affected_stocks, extent))
            closes = incoming.unionByName(stored, allowMissingColumns=True)
        self._table.upsert(incoming)
        return closes, broadcast_if_small(affected_stocks), extent

    def _bars(self, stocks: DataFrame, extent: Extent, predicate: Column) -> DataFrame:
        def filter_bars(df: DataFrame) -> DataFrame:
            # A partition holds a full year of many cells, so filter to the extent before shuffling.
            in_extent = df.withColumn("date", to_utc_date("ts")).filter(
                extent.covers(stock_hash_slot())
            )
            return join_evenly(
                in_extent.drop("date"), stocks, "stock", spread="ts"
            ).filter(predicate)

        return self._table.read_part(extent, filter_bars)

    def _from_anchors(self, affected_stocks: DataFrame, extent: Extent) -> DataFrame:
        """Read each affected stock's closes, starting at the last one before ``since`` (the anchor).

        Earlier closes do not affect the result. A stock's full history is read only if it has no
        anchor in the lookback window.
        """
        lookback_bounds = (add_months("since", -_LOOKBACK_MONTHS), date_sub("since", 2))
        in_lookback = to_utc_date("ts").between(*lookback_bounds)
        closes = self._bars(
            affected_stocks, extent.padded(_LOOKBACK_MONTHS, -1), in_lookback
        )
        closes = prices.filter_from_local_date(closes, self._start).filter(
            "adj_close IS NOT NULL"
        )
        anchors = closes.groupBy("stock").agg(F.max("ts").alias("anchor"))
        scan_starts = materialize(affected_stocks.join(anchors, "stock", "left"))
        scan_extent = Extent.of(scan_starts, to_utc_date("anchor")).padded(
            after=math.inf
        )
        from_anchor = expr("anchor IS NULL OR ts >= anchor")
        return self._bars(scan_starts, scan_extent, from_anchor).drop("anchor")

    def returns_since(self, closes: DataFrame) -> DataFrame:
        """Compute ``(stock, date, ret)`` for affected stock-months with a bar, from ``since`` on.

        ``closes`` comes from :meth:`merge`, with at most one stored and one incoming version per bar.
        """
        latest_closes = deduplicate_within_slices(with_slices(closes, only_busy=True))
        returns = prices.with_bar_returns(
            prices.filter_from_local_date(latest_closes, self._start)
        )
        if "since" in closes.columns:
            # Only stored closes have ``since`` set, as incoming closes never precede it.
            returns = returns.filter("since IS NULL OR to_date(local_ts) >= since")
        return prices.first_return_per_month(returns).drop("n_bars")


def _read_affected_months(
    table: KeyedTable, affected_stocks: DataFrame, extent: Extent
) -> DataFrame:
    """Read each affected stock's stored months from ``since`` onward."""
    scan_extent = extent.padded(after=math.inf)
    return table.read_part(
        scan_extent,
        lambda df: df.join(affected_stocks, "stock").filter(_AFFECTED_MONTHS_FILTER),
    )


class ReturnStore(Store):
    """Stores monthly returns for a fixed universe. Months without a return have no row."""

    def __init__(
        self, spark: SparkSession, base_dir: str, universe: Universe, start: date
    ) -> None:
        self._closes = _ClosePriceStore(spark, base_dir, universe, start)
        self._table = KeyedTable(
            spark, f"{base_dir}/returns", _RETURN_SCHEMA, STOCK_MONTH
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, downloads: DataFrame) -> None:
        """Recompute returns for each incoming bar's month and the later months that depend on it."""
        closes, affected_stocks, extent = self._closes.merge(downloads)
        returns = self._closes.returns_since(closes).filter("ret IS NOT NULL")
        self._table.replace(
            _read_affected_months(self._table, affected_stocks, extent), returns
        )


def _count_stocks_per_month(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy(col("date").cast("string")).count().collect()))


def _calendar(stocks_per_month: Counter) -> MonthRange:
    months = [date.fromisoformat(month) for month in stocks_per_month]
    return MonthRange.around(min(months, default=None), max(months, default=None))


class PanelStore(Store):
    """Stores the dense monthly panel for a fixed universe."""

    def __init__(
        self, spark: SparkSession, base_dir: str, universe: Universe, start: date
    ) -> None:
        self._spark = spark
        self._closes = _ClosePriceStore(spark, base_dir, universe, start)
        schema = f"{_RETURN_SCHEMA}, has_bar boolean"
        self._table = KeyedTable(spark, f"{base_dir}/panel", schema, STOCK_MONTH)

    def read(self) -> DataFrame:
        return self._table.read().drop("has_bar")

    def apply(self, downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Recompute the affected returns, and add or remove months if the calendar range changes.

        Returns the ``(stock, date)`` keys of the recomputed rows, and the affected rows before the
        update. The calendar is derived from the table's ``note`` metadata, which counts the stocks
        with a bar in each month.
        """
        closes, affected_stocks, extent = self._closes.merge(downloads)
        recomputed = self._closes.returns_since(closes).withColumn("has_bar", lit(True))
        recomputed = materialize(recomputed)
        stale = materialize(
            _read_affected_months(self._table, affected_stocks, extent).drop("since")
        )
        old_counts = Counter(self._table.note)
        new_counts = (
            old_counts
            + _count_stocks_per_month(recomputed)
            - _count_stocks_per_month(stale.filter("has_bar"))
        )
        old_range = _calendar(old_counts)
        new_range = _calendar(new_counts)

        stored = stale.filter(new_range.covers())
        leading = (
            MonthRange(old_range.first, shift_months(new_range.first, -1)) & old_range
        )
        trailing = (
            MonthRange(shift_months(new_range.last, 1), old_range.last) & old_range
        )
        for removed_range in filter(None, (leading, trailing)):
            filter_to_range = methodcaller("where", removed_range.covers())
            stored = stored.unionByName(
                self._table.read_part(Extent.everywhere(removed_range), filter_to_range)
            )

        affected_months = affected_stocks.withColumn(
            "date", explode((old_range & new_range).as_array())
        ).filter(_AFFECTED_MONTHS_FILTER)
        target_keys = affected_months.drop("since")
        if added_months := [month for month in new_range if month not in old_range]:
            stocks = prices.universe_stocks(self._spark, self._closes.universe)
            added_keys = repartition_by_keys(stocks, "stock").withColumn(
                "date", explode(lit(added_months))
            )
            target_keys = target_keys.unionByName(added_keys)
        self._table.replace(
            stored, target_keys.join(recomputed, STOCK_MONTH, "left"), note=new_counts
        )
        return target_keys, stale.drop("has_bar")


def compare_panels(
    before: DataFrame,
    after: DataFrame,
    tolerance: float = 1e-12,
    within: DataFrame | None = None,
) -> DataFrame:
    """Return ``after`` with ``old_ret`` and ``change`` (inserted, updated or unchanged) columns.

    If ``within`` lists the only ``(stock, date)`` keys that can differ, ``before`` only needs to
    contain the rows for those keys.
    """
    old = before.selectExpr(*STOCK_MONTH, "ret AS old_ret", "true AS existed")
    if within is None:
        joined = after.join(old, STOCK_MONTH, "left").fillna({"existed": False})
    else:
        old = within.join(old, STOCK_MONTH, "left").fillna({"existed": False})
        old_ret = nvl2("existed", "old_ret", "ret")
        joined = after.join(old, STOCK_MONTH, "left").withColumn("old_ret", old_ret)
    is_equal = expr(f"ret <=> old_ret OR abs(ret - old_ret) <= {tolerance}")
    change = (
        when(~col("existed"), "inserted")
        .when(is_equal, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("change", change).drop("existed")
