"""Feature stores that are updated incrementally from batches of return reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from yearahead.config import FeatureSpec, RunConfig
from yearahead.functions.months import MonthRange, shift_months
from yearahead.models.trees import ReturnModel
from yearahead.operators.features import count_missing, with_features
from yearahead.operators.labels import with_target
from yearahead.operators.panel import STOCK_MONTH, get_latest_reports, fill_months
from yearahead.operators.versions import VERSION, VERSION_TYPE, get_latest_versions
from yearahead.session import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_by_keys,
    materialize,
)
from yearahead.sources.keyed_table import LANE, Extent, KeyedTable
from yearahead.stores.base import Store

_REPORT_FIELDS = f"date date, ret double, version {VERSION_TYPE}"


def _build_feature_schema(spec: FeatureSpec) -> str:
    return ", ".join(
        f"`{name}` {'int' if name.startswith('count_') else 'double'}"
        for name in spec.names
    )


class FeatureStore(Store):
    """Features and label for every stock and month, always matching a full rebuild."""

    def __init__(self, spark: SparkSession, store_dir: str, config: RunConfig) -> None:
        if config.label_scope != "stock":
            raise ValueError(
                "under the panel-wide rule any report can change every stock's label"
            )
        self._config = config
        self._reports = KeyedTable(
            spark,
            f"{store_dir}/reports",
            f"stock string, {_REPORT_FIELDS}",
            STOCK_MONTH,
            aligned=True,
        )
        schema = f"stock string, date date, {_build_feature_schema(config.features)}, target double"
        self._table = KeyedTable(
            spark, f"{store_dir}/features", schema, STOCK_MONTH, aligned=True
        )
        # Tickers seen so far. The table's ``note`` holds the calendar's first and last month.
        self._stocks = KeyedTable(
            spark, f"{store_dir}/stocks", "stock string", ["stock"], aligned=True
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _calendar(self) -> MonthRange:
        if bounds := self._stocks.note:
            return MonthRange(*map(date.fromisoformat, bounds))
        return MonthRange.around(None, None)

    def _work_per_stock(
        self, batch: DataFrame, old_range: MonthRange, new_range: MonthRange
    ) -> DataFrame:
        """Return ``is_new``, the ``changed`` months and the input range per affected stock."""
        lookback = self._config.features.lookback
        affects_stored_rows = old_range.padded(lookback, self._config.horizon).covers()
        stored = self._reports.read_keys(batch)
        changes = (
            batch.join(
                stored.toDF(*STOCK_MONTH, "old_ret", "old_version"), STOCK_MONTH, "left"
            )
            .filter("(version <= old_version) IS NOT TRUE AND NOT ret <=> old_ret")
            .filter(affects_stored_rows)
            .select(*STOCK_MONTH)
        )
        known = (
            self._stocks.read_keys(batch)
            if new_range == old_range
            else self._stocks.read()
        )
        first_affected = least(
            add_months(array_min("changed"), -self._config.horizon),
            when(
                col("is_new") | lit(new_range.first < old_range.first), new_range.first
            ),
            lit(shift_months(old_range.last, 1)),
        )
        last_required = add_months(
            array_max("changed"), lookback + self._config.horizon
        )
        is_revision_only = ~col("is_new") & lit(new_range == old_range)
        input_bounds = {
            "since": greatest(
                add_months(first_affected, -lookback), lit(new_range.first)
            ),
            "until": least(when(is_revision_only, last_required), lit(new_range.last)),
        }
        return materialize(
            changes.unionByName(
                known.withColumn("known", lit(True)), allowMissingColumns=True
            )
            .unionByName(batch.select("stock").distinct(), allowMissingColumns=True)
            .groupBy("stock")
            .agg(
                (count("known") == 0).alias("is_new"),
                collect_list("date").alias("changed"),
            )
            .filter(first_affected <= new_range.last)
            .withColumns(input_bounds)
        )

    def _needed_returns(self, batch: DataFrame, refresh_plan: DataFrame) -> DataFrame:
        """Return ``(stock, date, ret)`` for each stock's months from ``since`` to ``until``."""
        n_stocks = refresh_plan.count()
        ranges = broadcast_if_small(
            refresh_plan.select("stock", "since", "until"), n_stocks
        )
        placeholders = ranges.select("stock", add_months("since", -1).alias("date"))
        versions = batch.drop(LANE).unionByName(placeholders, allowMissingColumns=True)

        def filter_to_ranges(df: DataFrame) -> DataFrame:
            return df.join(ranges, "stock").filter(
                "date BETWEEN add_months(since, -1) AND until"
            )

        if self._reports.is_blank:
            # No stored reports to deduplicate against, so drop the version before the shuffle.
            returns = filter_to_ranges(
                repartition_by_keys(versions.drop(VERSION), "stock")
            )
        else:
            bounds = refresh_plan.selectExpr(
                "stock", "explode(array(since, until)) AS date"
            )
            stored = self._reports.all_versions(
                Extent.of(bounds, cell=self._reports.cell)
            )
            if n_stocks <= MAX_BROADCAST_ROWS:
                # The ranges are broadcast anyway, so filter out other months before the shuffle.
                stored = filter_to_ranges(stored).drop("since", "until")
            versions = filter_to_ranges(
                repartition_by_keys(stored.unionByName(versions), "stock")
            )
            returns = get_latest_versions(
                versions, [*STOCK_MONTH, "since", "until"]
            ).drop(VERSION)
        return fill_months(returns, col("since"), col("until")).drop("since", "until")

    def apply(self, reports: DataFrame) -> DataFrame:
        """Upsert and return the rows that are new or affected by a changed return.

        The ``change`` column is ``inserted`` or ``recomputed``.
        """
        spec = self._config.features
        horizon = self._config.horizon
        batch = self._reports.in_lanes(get_latest_reports(reports))
        # Sorting improves compression in both the output files and the next shuffle.
        batch = materialize(batch.sortWithinPartitions(*STOCK_MONTH))
        old_range = self._calendar()
        new_range = old_range | MonthRange.of(batch)
        refresh_plan = self._work_per_stock(batch, old_range, new_range)

        dense = self._needed_returns(batch, refresh_plan)
        is_affected = expr(
            f"exists(changed, month -> month BETWEEN add_months(date, -{spec.lookback})"
            f" AND add_months(date, {horizon}))"
        )
        if "count" in spec.aggregations and new_range.first < old_range.first:
            # Counts are null at the start of the calendar, so recompute them when the start moves.
            is_affected |= old_range.part(0, spec.lookback).covers()
        # All rows of a new stock are inserts, so join changed months only for existing stocks.
        labelled = with_target(dense, horizon).join(
            refresh_plan.filter("NOT is_new"), "stock", "left"
        )
        change = when(isnull("changed") | ~old_range.covers(), "inserted").when(
            is_affected, "recomputed"
        )
        feature_input = labelled.select(
            *STOCK_MONTH, "ret", "target", change.alias("change")
        )
        upserted = self._table.upsert(
            with_features(self._table.in_lanes(feature_input), spec, (LANE, "stock"))
            .select(*STOCK_MONTH, "change", *spec.names, "target", LANE)
            .filter("change IS NOT NULL")
        )
        # Commit reports after features, so a retry after a failure detects the same changes.
        self._reports.upsert(batch)
        self._stocks.upsert(
            refresh_plan.filter("is_new").select("stock"),
            [str(new_range.first), str(new_range.last)],
        )
        return upserted


class _LatestRowStore(Store):
    """One row per stock, derived from the features of that stock's latest reported month.

    That month never decreases, so each row retains only the reports in its lookback window.
    The cost of a batch does not grow with the length of the history.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: FeatureSpec, fields: str
    ) -> None:
        self._spec = spec
        schema = (
            f"stock string, date date, {fields}, recent array<struct<{_REPORT_FIELDS}>>"
        )
        self._table = KeyedTable(spark, path, schema, ["stock"])

    def _derive(self, features: DataFrame) -> DataFrame:
        return features

    def read(self) -> DataFrame:
        return self._table.read().drop("recent")

    def apply(self, reports: DataFrame) -> None:
        """Recompute and upsert the row for each stock in the batch."""
        batch = materialize(get_latest_reports(reports))
        stored = self._table.read_keys(batch)
        versions = stored.select("stock", inline("recent")).unionByName(batch)
        stock_window = Window.partitionBy("stock")
        lookback_start = add_months("latest", -self._spec.lookback)
        recent_reports = collect_list(struct("date", "ret", VERSION)).over(stock_window)
        lookback_df = (
            repartition_by_keys(get_latest_versions(versions, STOCK_MONTH), "stock")
            .withColumn("latest", F.max("date").over(stock_window))
            .filter(col("date") >= lookback_start)
            .withColumn("recent", when(col("date") == col("latest"), recent_reports))
        )
        dense = fill_months(lookback_df.drop(VERSION), lookback_start, col("latest"))
        latest = with_features(dense, self._spec).filter("date = latest").drop("latest")
        self._table.upsert(self._derive(latest))


class LatestFeatureStore(_LatestRowStore):
    """Each stock's latest features for scoring. Delisted stocks keep their last reported month."""

    def __init__(self, spark: SparkSession, store_dir: str, spec: FeatureSpec) -> None:
        super().__init__(
            spark, f"{store_dir}/latest_features", spec, _build_feature_schema(spec)
        )


class ExpectedReturnStore(_LatestRowStore):
    """Each stock's expected return, predicted from its latest features by a fixed model."""

    def __init__(
        self, spark: SparkSession, store_dir: str, spec: FeatureSpec, model: ReturnModel
    ) -> None:
        fields = "n_missing int, mu_forecast double"
        super().__init__(spark, f"{store_dir}/expected_returns", spec, fields)
        self._model = model

    def _derive(self, features: DataFrame) -> DataFrame:
        n_missing = count_missing(self._spec.names).alias("n_missing")
        scored = self._model.predict(features, "mu_forecast")
        return scored.select(*STOCK_MONTH, n_missing, "mu_forecast", "recent")
