"""Train, test and forecast splits of features and labels, and cross-validation folds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    try_divide,
    when,
    year,
)

from yearahead.config import RunConfig
from yearahead.functions.months import MonthRange
from yearahead.operators.features import count_missing, with_features
from yearahead.operators.labels import with_target
from yearahead.operators.panel import Panel
from yearahead.operators.ranking import with_position
from yearahead.session import materialize_as_parquet


class Fold(NamedTuple):
    """The training and validation months of one cross-validation fold."""

    number: int
    fit: MonthRange
    validate: MonthRange


class DatasetSplits(NamedTuple):
    """A run's three splits. Train and test keep unlabelled rows; forecast has no ``target``."""

    train: DataFrame
    test: DataFrame
    forecast: DataFrame

    @classmethod
    def from_tagged(cls, tagged_df: DataFrame) -> DatasetSplits:
        """Separate the output of :func:`build_tagged_splits` by its ``split`` column."""
        train, test, forecast = (
            tagged_df.filter(col("split") == name).drop("split") for name in cls._fields
        )
        return cls(train, test, forecast.drop("target"))

    def held_out(self) -> DataFrame:
        """Return the union of the test and forecast rows, tagged with a ``split`` column."""
        return self.test.withColumn("split", lit("test")).unionByName(
            self.forecast.withColumn("split", lit("forecast")), allowMissingColumns=True
        )


def build_model_table(panel: Panel, config: RunConfig, months: MonthRange) -> DataFrame:
    """Build ``(stock, date, <features>, target)`` for ``months`` with one shuffle by stock."""
    padding = (
        min(n, len(panel.months)) for n in (config.features.lookback, config.horizon)
    )
    months &= panel.months
    df = panel.rows(months.padded(*padding))
    table = with_features(
        with_target(df, config.horizon, config.label_scope), config.features
    )
    return table.filter(months.covers()).select(
        "stock", "date", *config.features.names, "target"
    )


def with_split(df: DataFrame, **ranges: MonthRange) -> DataFrame:
    """Filter to the named month ranges and prepend the range name as a ``split`` column."""
    tags = [when(months.covers(), name) for name, months in ranges.items()]
    # Spark can push this filter down past computed columns, unlike the filter on split below.
    df = df.filter(reduce(or_, (months.covers() for months in ranges.values())))
    return df.select(explode(array(*tags)).alias("split"), "*").filter(
        "split IS NOT NULL"
    )


def build_tagged_splits(panel: Panel, config: RunConfig) -> DataFrame:
    """Build one table of train, test and forecast rows, excluding the gap between train and test.

    A stock's forecast row is its latest unlabelled one. The panel's last month can never have a
    label, so it is the forecast month for every stock, including delisted ones.
    """
    train = config.train & panel.months
    test = config.test & panel.months
    table = build_model_table(panel, config, train | test | panel.last_month)
    return with_split(table, train=train, test=test, forecast=panel.last_month)


def sort_partitions_by_year(df: DataFrame) -> DataFrame:
    """Sort each partition by year before writing, to enable data skipping on date filters.

    Sorting by year rather than month preserves runs of consecutive rows for the same stock.
    """
    return df.sortWithinPartitions(year("date"))


def build_splits(
    panel: Panel,
    config: RunConfig,
    keep: Callable[[DataFrame], DataFrame] = materialize_as_parquet,
) -> DatasetSplits:
    """Build the three splits, computing features once and materializing them with ``keep``."""
    return DatasetSplits.from_tagged(
        keep(sort_partitions_by_year(build_tagged_splits(panel, config)))
    )


def input_vectors(panel: Panel, config: RunConfig) -> DataFrame:
    """Return the splits as feature arrays, with an alphabetical ticker index shared by all."""
    stock_codes = with_position(panel.stocks, [], ["stock"]).select(
        "stock", col("position").alias("stock_code")
    )
    feature_names = config.features.names
    encoded_df = build_tagged_splits(panel, config).join(stock_codes, "stock")
    return encoded_df.select(
        "split",
        "stock",
        "date",
        "stock_code",
        array(*feature_names).alias("features"),
        count_missing(feature_names).alias("n_missing"),
        "target",
    )


def expanding_folds(months: MonthRange, n_folds: int = 3, gap: int = 0) -> list[Fold]:
    """Build expanding-window folds validated on the last ``n_folds`` equal blocks of ``months``.

    Each fold trains on all earlier months except the last ``gap``. Splitting by month rather than
    by row gives all stocks in a month the same role and avoids look-ahead bias.
    """
    block_size = len(months) // (n_folds + 1)
    starts = [len(months) - (n_folds - i) * block_size for i in range(n_folds)]
    return [
        Fold(
            number, months.part(0, start - gap), months.part(start, start + block_size)
        )
        for number, start in enumerate(starts, 1)
    ]


def describe_folds(panel: Panel, config: RunConfig, gaps: Sequence[int]) -> DataFrame:
    """Summarise the date range, label count and mean label per gap, fold and role."""
    df = panel.rows(config.train.padded(after=config.horizon))
    monthly_stats = (
        with_target(df, config.horizon, config.label_scope)
        .groupBy("date")
        .agg(count("target").alias("n"), F.sum("target").alias("total"))
    )
    roles = [
        when(
            months.covers(),
            expr(f"struct({gap} AS gap, {number} AS fold, '{role}' AS role)"),
        )
        for gap in gaps
        for number, *ranges in expanding_folds(
            panel.months & config.train, config.tuning.folds, gap
        )
        for role, months in zip(("fit", "validate"), ranges)
    ]
    return (
        monthly_stats.select("*", inline(array_compact(array(*roles))))
        .groupBy("gap", "fold", "role")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("n").alias("n_labelled"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_target"),
        )
    )
