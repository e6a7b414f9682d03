"""Jobs that split the panel by a run's date ranges and prepare model datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.functions.months import shift_months
from yearahead.operators import labels, run_configs, splits
from yearahead.plans.features import REPORTING_CUTOFF_DAY
from yearahead.plans.inputs import load_supplier_panel
from yearahead.sources.tables import read_table


def train_test_forecast_sets(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Build features and labels for the train, test and forecast rows, tagged by ``split``.

    One row per ``split``, ``stock`` and month (``date``), with a column per feature and ``target``.

    :func:`yearahead.operators.splits.build_splits` returns the same rows as three DataFrames.
    """
    return splits.build_tagged_splits(load_supplier_panel(spark, data_dir), config)


def model_inputs(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return the splits as feature arrays with a ticker index, for export to any ML library.

    One row per ``split``, ``stock`` and month (``date``), with ``stock_code``, ``features``,
    ``n_missing`` and ``target``.
    """
    return splits.input_vectors(load_supplier_panel(spark, data_dir), config)


def cv_folds(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Summarise the train months' expanding folds, with and without a gap to prevent leakage.

    One row per ``gap``, ``fold`` and ``role`` (fit or validate), with ``first_date``,
    ``last_date``, ``n_labelled`` and ``mean_target``.
    """
    gaps = sorted({0, config.horizon - 1})
    return splits.describe_folds(load_supplier_panel(spark, data_dir), config, gaps)


def config_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the run configurations and derive each run's date bounds and feature count.

    One row per ``config_id``, with its ``verdict`` and, if that is ok, ``data_start``,
    ``train_end``, ``test_end`` and ``n_features``.
    """
    validated_df = run_configs.with_bounds(read_table(spark, data_dir, "run_configs"))
    return validated_df.select(
        "config_id", "verdict", "data_start", "train_end", "test_end", "n_features"
    )


def split_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month to a zone per valid configuration, and count its returns and labels.

    One row per ``config_id`` and month (``date``), with ``zone``, ``n_returns`` and ``n_labelled``.
    """
    configs = read_table(spark, data_dir, "run_configs")
    return run_configs.summarise_zones(configs, load_supplier_panel(spark, data_dir))


def split_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    horizons: Sequence[int] = (6, 12, 24),
) -> DataFrame:
    """Find train labels that overlap the test labels or use reports from after testing began.

    One row per ``horizon`` and train month (``date``), with ``overlaps_test``, ``n_labelled`` and
    ``n_hindsight``.
    """
    cutoff = shift_months(config.test.first, 1).replace(day=REPORTING_CUTOFF_DAY)
    reports = read_table(spark, data_dir, "stock_returns")
    return labels.audit_leakage(
        reports, config, horizons, datetime.combine(cutoff, time(), UTC)
    )
