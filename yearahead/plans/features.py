"""Feature engineering and feature diagnostics jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.functions.custom import max_drawdown, return_range
from yearahead.functions.rolling import lagged_return
from yearahead.operators import diagnostics, run_configs
from yearahead.operators.features import (
    features,
    compute_point_in_time_features,
    rolling_aggregates,
)
from yearahead.operators.market_features import relative_to_market
from yearahead.operators.splits import expanding_folds, build_model_table, with_split
from yearahead.plans.inputs import load_supplier_panel
from yearahead.session import resolve_output_dir
from yearahead.sources.tables import read_table

# Day of the following month by which a month's returns are expected to be reported.
REPORTING_CUTOFF_DAY = 15


def return_features(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute the features in ``config.features`` for every stock and month.

    One row per ``stock`` and month (``date``), with a column per feature.
    """
    return features(load_supplier_panel(spark, data_dir), config.features)


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    cutoff_day: int = REPORTING_CUTOFF_DAY,
) -> DataFrame:
    """Compute point-in-time features for the test months, excluding later restatements.

    One row per ``stock`` and test month (``date``), with a column per feature.
    """
    reports = read_table(spark, data_dir, "stock_returns")
    return compute_point_in_time_features(
        reports, config.features, config.test, cutoff_day
    )


def rolling_named_aggregates(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("sum", "var", "median", "sem", "count"),
    windows: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Compute the named rolling aggregates over the months preceding each row.

    One row per ``stock`` and month (``date``), with columns ``<name>_<window>``.
    """
    return rolling_aggregates(
        load_supplier_panel(spark, data_dir).rows(), windows, names
    )


def rolling_shape_aggregates(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (6, 12)
) -> DataFrame:
    """Compute the previous month's return, its rolling rank, and rolling skewness and kurtosis.

    One row per ``stock`` and month (``date``), with ``lag_1`` and columns like ``skew_6``.
    """
    df = (
        load_supplier_panel(spark, data_dir)
        .rows()
        .withColumn("lag_1", lagged_return(1))
    )
    return rolling_aggregates(df, windows, ("skew", "kurt", "rank"))


def rolling_custom_aggregate(
    spark: SparkSession,
    data_dir: str,
    functions: Sequence[Callable] = (return_range, max_drawdown),
    windows: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Apply user-defined functions to every complete window of past returns.

    One row per ``stock`` and month (``date``), with columns ``<function>_<window>``.
    """
    return rolling_aggregates(
        load_supplier_panel(spark, data_dir).rows(), windows, functions
    )


def market_relative_features(
    spark: SparkSession, data_dir: str, momentum_window: int = 12, beta_window: int = 36
) -> DataFrame:
    """Compute each stock's excess return, rolling beta and momentum relative to all other stocks.

    One row per ``stock`` and month (``date``), with ``excess_ret``, ``beta`` and ``momentum_z``.
    """
    return relative_to_market(
        load_supplier_panel(spark, data_dir), momentum_window, beta_window
    )


def configured_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature table for every valid row of ``run_configs`` and profile its columns.

    One row per ``config_id`` and ``feature``, with ``n_values``, ``min_value``, ``max_value`` and
    ``mean_value``.
    """
    return run_configs.write_feature_tables(
        read_table(spark, data_dir, "run_configs"),
        load_supplier_panel(spark, data_dir),
        resolve_output_dir(spark, output_dir, "configured_features"),
    )


def feature_drift(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Measure each feature's distribution drift between the train and test months.

    One row per ``feature``, with ``n_train``, ``n_test``, ``train_mean``, ``test_mean``, the
    ``mean_shift`` in train standard deviations and the Kolmogorov-Smirnov distance ``ks``.
    """
    df = features(
        load_supplier_panel(spark, data_dir),
        config.features,
        config.train | config.test,
    )
    tagged_df = with_split(df, train=config.train, test=config.test)
    return diagnostics.compute_drift(tagged_df, config.features.names)


def feature_stability(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Check whether each feature's correlation with the label has a consistent sign over time.

    One row per ``feature``, with ``corr_all`` over its ``n_rows``, a ``corr_<fold>`` per validation
    period, and ``stable``.
    """
    panel = load_supplier_panel(spark, data_dir)
    folds = expanding_folds(panel.months & config.train, config.tuning.folds)
    train_df = build_model_table(panel, config, config.train)
    return diagnostics.compute_stability(train_df, config.features.names, folds)


def feature_correlations(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute pairwise feature correlations over the train months to find redundant features.

    One row per ``feature_a`` and ``feature_b``, with their ``correlation`` over the ``n_rows``
    where both are non-null.
    """
    df = features(load_supplier_panel(spark, data_dir), config.features, config.train)
    return diagnostics.pairwise_correlations(df, config.features.names)


def feature_bin_edges(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, n_bins: int = 20
) -> DataFrame:
    """Compute equal-frequency bin edges per feature over the train months, as a drift baseline.

    One row per ``feature`` and ``edge_no``, with the feature's ``n_values`` and the approximate
    ``edge``.
    """
    df = features(load_supplier_panel(spark, data_dir), config.features, config.train)
    return diagnostics.compute_bin_edges(df, config.features.names, n_bins)
