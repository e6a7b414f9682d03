"""The monthly return panel: one row per stock and month, with null for a missing return.

Feeds are deduplicated to one row per stock and month before any grouping by stock. This bounds
each stock's row count by the number of months, regardless of skew in the feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    when,
)

from yearahead.functions.months import (
    MonthRange,
    to_month_index,
    truncate_to_month,
    shift_months,
)
from yearahead.functions.numeric import finite_or_null
from yearahead.functions.rolling import BY_STOCK, monthly_window
from yearahead.operators.joins import split_hot_keys
from yearahead.operators.versions import VERSION, get_latest_versions, version_of
from yearahead.session import repartition_by_keys, materialize, single_row

STOCK_MONTH = ["stock", "date"]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def report_versions(reports_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize supplier reports to ``(stock, date, ret, version)`` plus ``extra_cols``."""
    return reports_df.select(
        "stock",
        truncate_to_month("ret_date").alias("date"),
        finite_or_null("ret").alias("ret"),
        version_of("reported_at", "report_id"),
        *extra_cols,
    )


def get_latest_reports(reports_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest report per stock and month, even if it retracts the return."""
    return get_latest_versions(report_versions(reports_df, *extra_cols), STOCK_MONTH)


def _get_unskewed_returns(reports_df: DataFrame) -> DataFrame:
    """Compute the same returns as :func:`get_latest_reports`, for stocks with few reports.

    Map-side aggregation saves little here, so reports are deduplicated by sorting after the
    shuffle. This also leaves the data partitioned by stock and sorted by month for later steps.
    """
    has_version = isnotnull("reported_at") & isnotnull("report_id")
    versions_df = reports_df.select(
        "stock",
        truncate_to_month("ret_date").alias("date"),
        when(has_version, finite_or_null("ret")).alias("ret"),
        when(has_version, col("reported_at")).alias("reported_at"),
        "report_id",
    )
    window = Window.partitionBy("stock").orderBy("date", "reported_at", "report_id")
    next_row = lead(struct("date")).over(window)
    windowed_df = repartition_by_keys(versions_df, "stock").withColumn(
        "_next", next_row
    )
    latest_df = windowed_df.filter("_next IS NULL OR _next.date IS DISTINCT FROM date")
    return latest_df.select(*STOCK_MONTH, "ret")


def fill_months(
    df: DataFrame,
    first: date | Column,
    last: date | Column,
    keys: Sequence[str] = BY_STOCK,
) -> DataFrame:
    """Densify each series in ``df`` to one row per month from ``first`` to ``last``.

    ``df`` must have at most one row per series and month. Each row is exploded into the months up
    to the next row, which avoids a calendar join and keeps the result partitioned by stock for
    downstream windows. Out-of-range rows only ensure that their series appears in the output.
    Bounds given as columns must be constant within a series.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date)"
    value_cols = [name for name in df.columns if name not in (*keys, "date")]
    month_offset_sql = (
        "(year({0}) - year(_first)) * 12 + month({0}) - month(_first)".format
    )
    return (
        repartition_by_keys(df, "stock")
        .withColumns({"_first": lit(first), "_last": lit(last)})
        .selectExpr(
            "*",
            f"{month_offset_sql('date')} AS _place",
            f"{month_offset_sql('_last')} AS _end",
        )
        .selectExpr(
            "*",
            f"IF(lag(_place) {over_clause} IS NULL, 0, greatest(_place, 0)) AS _from",
            f"least(lead(_place) {over_clause} - 1, _end) AS _to",
        )
        .filter("_from <= _to")
        .selectExpr("*", "explode(sequence(_from, _to)) AS _filled")
        .selectExpr(
            *keys,
            "add_months(_first, _filled) AS date",
            *[f"IF(_filled = _place, {name}, NULL) AS {name}" for name in value_cols],
        )
    )


def densify_panel(df: DataFrame, stocks_df: DataFrame, months: MonthRange) -> DataFrame:
    """Return one row per stock and month, including stocks in ``stocks_df`` with no records."""
    placeholders_df = stocks_df.select(
        "stock", lit(shift_months(months.first, -1)).alias("date")
    )
    combined_df = df.unionByName(placeholders_df, allowMissingColumns=True)
    return fill_months(combined_df, months.first, months.last)


@dataclass(frozen=True)
class Panel:
    """Monthly stock returns over ``months``, which jobs can query by month range.

    Attributes:
        records: ``(stock, date, ret)`` rows. A ``version`` column indicates a raw feed, where
            ``date`` can be any day of the month and the highest version takes precedence.
        universe: Distinct tickers in a ``stock`` column, needed if some may have no records.
    """

    records: DataFrame
    months: MonthRange
    universe: DataFrame | None = None

    @classmethod
    def from_reports(cls, reports_df: DataFrame) -> Panel:
        """Build a panel from a supplier feed that may contain duplicates and restatements."""
        return cls._spanning(
            reports_df.select(
                "stock",
                col("ret_date").alias("date"),
                finite_or_null("ret").alias("ret"),
                version_of("reported_at", "report_id"),
            )
        )

    @classmethod
    def resolved(cls, reports_df: DataFrame) -> Panel:
        """Like :meth:`from_reports`, but deduplicate and materialize the feed once for reuse."""
        unskewed_df, skewed_df = split_hot_keys(reports_df, "stock")
        records_df = _get_unskewed_returns(unskewed_df)
        if skewed_df is not None:
            records_df = records_df.unionByName(
                get_latest_reports(skewed_df).drop(VERSION)
            )
        records_df = materialize(records_df)
        date_bounds = F.min("date").alias("first"), F.max("date").alias("last")
        stocks_df = materialize(records_df.groupBy("stock").agg(*date_bounds))
        months = MonthRange.around(
            *stocks_df.agg(F.min("first"), F.max("last")).first()
        )
        return cls(records_df, months, stocks_df.select("stock"))

    @classmethod
    def from_returns(cls, returns_df: DataFrame) -> Panel:
        """Build a panel from ``(stock, date, ret)`` rows that are unique per stock and month."""
        return cls._spanning(
            returns_df.select(
                "stock",
                truncate_to_month("date").alias("date"),
                finite_or_null("ret").alias("ret"),
            )
        )

    @classmethod
    def from_wide(cls, wide_df: DataFrame) -> Panel:
        """Build a panel from a table with a ``date`` column and one column per ticker."""
        return cls.from_returns(unpivot_stocks(wide_df))

    @classmethod
    def _spanning(cls, records_df: DataFrame) -> Panel:
        return cls(records_df, MonthRange.of(records_df))

    def _recorded(self, months: MonthRange) -> DataFrame:
        records_df = self.records.filter(months.covers())
        if VERSION in records_df.columns:
            records_df = get_latest_versions(
                records_df.withColumn("date", truncate_to_month("date")), STOCK_MONTH
            )
        return records_df.select("stock", "date", "ret")

    def _clip(self, months: MonthRange | None) -> MonthRange:
        return self.months if months is None else self.months & months

    @property
    def stocks(self) -> DataFrame:
        """The distinct tickers, in a ``stock`` column."""
        return (
            self.records.select("stock").distinct()
            if self.universe is None
            else self.universe
        )

    @property
    def last_month(self) -> MonthRange:
        """The panel's final month, used as the forecast origin."""
        return MonthRange(self.months.last, self.months.last)

    def known(self, months: MonthRange | None = None) -> DataFrame:
        """Return ``(stock, date, ret)`` for non-null returns, optionally within ``months``."""
        return self._recorded(self._clip(months)).filter("ret IS NOT NULL")

    def rows(self, months: MonthRange | None = None) -> DataFrame:
        """Return ``(stock, date, ret)`` for every stock and month, optionally within ``months``."""
        months = self._clip(months)
        if self.universe is None and months == self.months:
            return fill_months(self._recorded(months), months.first, months.last)
        return densify_panel(self._recorded(months), self.stocks, months)


def build_panel_from_reports(reports_df: DataFrame) -> DataFrame:
    """Build a dense panel from a feed, with the distinct report count per stock and month."""
    months = MonthRange.of(reports_df, "ret_date")
    versions_df = report_versions(reports_df.distinct())
    latest_df = get_latest_versions(
        versions_df, STOCK_MONTH, count("*").alias("n_reports")
    )
    return fill_months(latest_df.drop(VERSION), months.first, months.last).fillna(
        {"n_reports": 0}
    )


def market_returns(returns_df: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean return for each month as ``(date, market)``."""
    return returns_df.groupBy("date").agg(avg("ret").alias("market"))


def collect_in_month_order(value_col: str) -> Column:
    """Aggregate a stock's values into an array ordered by month, preserving nulls."""
    return sort_array(collect_list(struct("date", value_col)))[value_col]


def collect_series(df: DataFrame, value_col: str) -> DataFrame:
    """Aggregate a dense panel into ``(stock, series)``, with one array per stock."""
    return df.groupBy("stock").agg(collect_in_month_order(value_col).alias("series"))


def pivot_stocks(df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot returns to one row per month and one column per ticker, in the given order."""
    return df.groupBy("date").pivot("stock", list(tickers)).agg(F.first("ret"))


def unpivot_stocks(wide_df: DataFrame) -> DataFrame:
    """Unpivot ticker columns into ``(stock, date, ret)`` rows, preserving null returns."""
    return wide_df.unpivot("date", None, "stock", "ret").select("stock", "date", "ret")


def find_return_gaps(panel: Panel) -> DataFrame:
    """Find each maximal run of missing monthly returns and classify its position in the panel."""
    island_id = to_month_index("date") - row_number().over(monthly_window())
    at_start = col("first_date") == panel.months.first
    at_end = col("last_date") == panel.months.last
    gap_kind = (
        when(at_start & at_end, "all")
        .when(at_start, "leading")
        .when(at_end, "trailing")
    )
    return (
        panel.rows()
        .filter("ret IS NULL")
        .withColumn("island", island_id)
        .groupBy("stock", "island")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("n_months"),
        )
        .drop("island")
        .withColumn("kind", gap_kind.otherwise("inner"))
    )


def monthly_quantiles(panel: Panel, levels: Mapping[str, float]) -> DataFrame:
    """Compute approximate return quantiles per month, using sketches merged across tasks."""
    quantiles = percentile_approx("ret", list(levels.values()), QUANTILE_ACCURACY)
    month_col = explode(panel.months.as_array()).alias("date")
    calendar_df = single_row(panel.records.sparkSession).select(month_col)
    return (
        panel.known()
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            count("ret").alias("n_returns"),
            *[quantiles[i].alias(name) for i, name in enumerate(levels)],
        )
    )
