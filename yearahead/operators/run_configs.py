"""Validation and execution of user-submitted configurations, stored as one row per run."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from yearahead.config import FeatureSpec, RunConfig
from yearahead.functions.past_window import AGGREGATION_NAMES
from yearahead.operators.diagnostics import profile_features
from yearahead.operators.features import with_features
from yearahead.operators.labels import longest_horizon
from yearahead.operators.panel import Panel
from yearahead.session import (
    MAX_CONCURRENT_JOBS,
    repartition_by_keys,
    materialize,
    resolve_output_dir,
    map_concurrently,
)
from yearahead.sources import filesystem
from yearahead.sources.tables import save_result

_PROFILE_SCHEMA = "feature string, n_values bigint, min_value double, max_value double, mean_value double"


def _months_before(date_sql: str, months_sql: str) -> str:
    """Build SQL that subtracts months from a date, yielding null if the result precedes year 1."""
    in_range_sql = f"{months_sql} < 12 * (year({date_sql}) - 1) + month({date_sql})"
    return f"IF({in_range_sql}, add_months({date_sql}, -{months_sql}), NULL)"


_BAD_HORIZON = "horizon IS NULL OR horizon < 1"
_TRAIN_END = _months_before("test_start", "horizon")
_TEST_END = "add_months(forecast_date, -1)"

_VERDICT_SQL = f"""
    CASE
        WHEN {_BAD_HORIZON} THEN 'bad_horizon'
        WHEN train_start IS NULL OR test_start IS NULL OR forecast_date IS NULL THEN 'missing_date'
        WHEN coalesce(array_size(feature_windows), 0) = 0
            OR exists(feature_windows, w -> w IS NULL OR w < 1) THEN 'bad_windows'
        WHEN exists(lags, k -> k IS NULL OR k < 1) THEN 'bad_lags'
        WHEN exists(aggregations, a -> a IS NULL OR a NOT IN {AGGREGATION_NAMES})
            THEN 'bad_aggregation'
        WHEN ({_TRAIN_END} >= train_start) IS NOT TRUE THEN 'empty_train'
        WHEN {_TEST_END} < test_start THEN 'empty_test'
        ELSE 'ok'
    END"""

_DERIVED_COLUMNS = {
    "data_start": _months_before("train_start", "array_max(feature_windows)"),
    "train_end": _TRAIN_END,
    "test_end": _TEST_END,
    "n_features": """
        aggregate(array_distinct(feature_windows), 1, (n, w) -> n + 1
            + coalesce(array_size(array_distinct(aggregations)), 0)
            + coalesce(array_size(filter(array_distinct(lags), k -> k <= w)), 0))""",
}

_ZONE_SQL = """
    CASE
        WHEN date < data_start THEN 'pre'
        WHEN date < train_start THEN 'warmup'
        WHEN date <= train_end THEN 'train'
        WHEN date < test_start THEN 'gap'
        WHEN date <= test_end THEN 'test'
        ELSE 'post'
    END"""


def with_bounds(configs_df: DataFrame) -> DataFrame:
    """Add the validation status ``verdict`` and, for valid configurations, the derived columns."""
    return configs_df.withColumn("verdict", expr(_VERDICT_SQL)).withColumns(
        {
            name: expr(f"IF(verdict = 'ok', {sql}, NULL)")
            for name, sql in _DERIVED_COLUMNS.items()
        }
    )


def valid_configs(configs_df: DataFrame) -> DataFrame:
    """Return the configurations that pass validation, with their derived bounds."""
    return with_bounds(configs_df).filter("verdict = 'ok'")


def find_invalid_horizons(configs_df: DataFrame) -> DataFrame:
    """Return ``(config_id, horizon)`` where the horizon is null or less than one month."""
    return configs_df.filter(_BAD_HORIZON).select("config_id", "horizon")


def requested_horizons(configs_df: DataFrame, panel: Panel) -> list[int]:
    """Collect the distinct horizons that fit the panel; its month count bounds the result size."""
    horizons_df = configs_df.select("horizon").filter(
        col("horizon").between(1, len(panel.months))
    )
    return sorted(row.horizon for row in horizons_df.distinct().collect())


def for_each_config(
    configs_df: DataFrame,
    job: Callable[[int, RunConfig], DataFrame],
    output_dir: str,
    schema: str,
) -> DataFrame:
    """Run ``job`` for each valid configuration and return all results, tagged with ``config_id``.

    Configurations are fetched in small batches, and each result is written as a partition of one
    new version in ``output_dir``, so driver memory and query plan size stay bounded.
    """
    spark = configs_df.sparkSession
    config_iter = (
        valid_configs(configs_df).select(*configs_df.columns).toLocalIterator()
    )
    with filesystem.new_version(spark, output_dir) as path:

        def run_job(row) -> None:
            spec = FeatureSpec(row.feature_windows, row.aggregations, row.lags)
            dates = (row.train_start, row.test_start, row.forecast_date)
            config = RunConfig(*dates, row.horizon, spec)
            job(row.config_id, config).write.parquet(
                f"{path}/config_id={row.config_id}"
            )

        while batch := list(islice(config_iter, 4 * MAX_CONCURRENT_JOBS)):
            map_concurrently(spark, run_job, batch)
    results_df = spark.read.schema(f"{schema}, config_id bigint").parquet(path)
    return results_df.select("config_id", *results_df.columns[:-1])


def write_feature_tables(
    configs_df: DataFrame, panel: Panel, output_dir: str
) -> DataFrame:
    """Write ``features_<config_id>`` for each valid configuration and return feature profiles."""
    panel_df = repartition_by_keys(materialize(panel.rows()), "stock")

    def write_and_profile(config_id: int, config: RunConfig) -> DataFrame:
        spec = config.features
        features_df = save_result(
            with_features(panel_df, spec), output_dir, f"features_{config_id}"
        )
        return profile_features(features_df, spec.names)

    staging_dir = resolve_output_dir(configs_df.sparkSession, None, "feature_profiles")
    return for_each_config(configs_df, write_and_profile, staging_dir, _PROFILE_SCHEMA)


def summarise_zones(configs_df: DataFrame, panel: Panel) -> DataFrame:
    """Count returns and labels per valid configuration, month and ``zone`` (train, test, etc.).

    The panel is pre-aggregated once by month and longest available label horizon, so the cost of
    processing it does not grow with the number of configurations or horizons.
    """
    availability_df = (
        panel.rows()
        .withColumn("reach", longest_horizon(panel.months))
        .groupBy("date", "reach")
        .agg(count("*").alias("n_stocks"), count("ret").alias("n_returns"))
    )
    return (
        valid_configs(configs_df)
        .withColumn("date", explode(panel.months.as_array()))
        .join(availability_df, "date")
        .groupBy("config_id", "date", expr(_ZONE_SQL).alias("zone"))
        .agg(
            F.sum("n_returns").alias("n_returns"),
            expr("sum(IF(reach >= horizon, n_stocks, 0)) AS n_labelled"),
        )
    )
