"""Forecasts that require no training: trailing averages and submissions from other teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from yearahead.config import RunConfig
from yearahead.functions.months import MonthRange, truncate_to_month
from yearahead.functions.numeric import finite_or_null
from yearahead.functions.rolling import aggregate_complete_window
from yearahead.operators.labels import with_target
from yearahead.operators.panel import STOCK_MONTH, Panel
from yearahead.operators.splits import with_split
from yearahead.operators.versions import VERSION, get_latest_versions, version_of

# Lookback windows in months for the trailing-average benchmarks, and the one used in ensembles.
AVERAGE_WINDOWS = (12, 24, 36, 60)
ENSEMBLE_WINDOW = 12

FORECAST_KEY = ["model_name", "stock", "date"]


def trailing_average(window: int, horizon: int) -> Column:
    """Compound the trailing ``window``-month mean return, including this month, over ``horizon``."""
    return F.pow(aggregate_complete_window(avg("ret"), 1 - window, 0) + 1, horizon) - 1


def average_forecasts(
    panel: Panel, config: RunConfig, windows: Sequence[int] = AVERAGE_WINDOWS
) -> DataFrame:
    """Return ``(split, stock, date, target, avg_<window>...)`` for the test and forecast rows."""
    months = (config.test | panel.last_month).padded(max(windows) - 1)
    averages = {
        f"avg_{window}": trailing_average(window, config.horizon) for window in windows
    }
    labelled_df = with_target(panel.rows(months), config.horizon, config.label_scope)
    forecasts_df = labelled_df.withColumns(averages).drop("ret")
    return with_split(forecasts_df, test=config.test, forecast=panel.last_month)


def forecast_versions(submissions_df: DataFrame) -> DataFrame:
    """Normalize submitted forecasts to ``(model_name, stock, date, predicted, version)``."""
    return submissions_df.select(
        "model_name",
        "stock",
        truncate_to_month("as_of").alias("date"),
        finite_or_null("predicted").alias("predicted"),
        version_of("submitted_at", "forecast_id"),
    )


def get_latest_forecasts(submissions_df: DataFrame) -> DataFrame:
    """Keep the latest submission per model, stock and month, then drop null or non-finite values."""
    latest_df = get_latest_versions(forecast_versions(submissions_df), FORECAST_KEY)
    return latest_df.filter("predicted IS NOT NULL").drop(VERSION)


def ensemble(first_col: str, second_col: str) -> Column:
    """Average two forecasts. If either is null, return null instead of falling back to the other."""
    return (col(first_col) + col(second_col)) / 2


def with_benchmark_ensemble(
    submissions_df: DataFrame, panel: Panel, horizon: int
) -> DataFrame:
    """Return the latest forecasts with the trailing-average benchmark and the ensemble of both."""
    months = MonthRange.of(submissions_df, "as_of").padded(ENSEMBLE_WINDOW - 1)
    benchmark = trailing_average(ENSEMBLE_WINDOW, horizon).alias("benchmark")
    joined_df = get_latest_forecasts(submissions_df).join(
        panel.rows(months).select(*STOCK_MONTH, benchmark), STOCK_MONTH, "left"
    )
    ensemble_mean = ensemble("predicted", "benchmark").alias("ensemble")
    return joined_df.select(*FORECAST_KEY, "predicted", "benchmark", ensemble_mean)
