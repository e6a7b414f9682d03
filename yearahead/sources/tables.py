"""Schemas and readers for input tables, and versioned storage for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearahead.sources import filesystem

SCHEMAS = {
    "price_bars": (
        "bar_id bigint, stock string, ts timestamp, tz string, adj_close double, volume bigint,"
        " fetched_at timestamp"
    ),
    "universe": "stock string, company string, added_on date, note string",
    "stock_returns": (
        "report_id bigint, stock string, ret_date date, ret double, reported_at timestamp"
    ),
    "outside_forecasts": (
        "forecast_id bigint, model_name string, stock string, as_of date, predicted double,"
        " submitted_at timestamp"
    ),
    "return_sheets": "sheet_id bigint, line_no int, line_text string",
    "daily_quotes": (
        "quote_id bigint, stock string, trade_date date, raw_open double, raw_high double,"
        " raw_low double, raw_close double, volume bigint"
    ),
    "corporate_actions": "action_id bigint, stock string, ex_date date, kind string, amount double",
    "portfolios": "portfolio_id bigint, title string, risk_free double, mandate string",
    "portfolio_members": "portfolio_id bigint, slot int, stock string",
    "run_configs": (
        "config_id bigint, train_start date, test_start date, forecast_date date, horizon int,"
        " feature_windows array<int>, aggregations array<string>, lags array<int>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def save_result(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Save ``df`` as the next version of the result table ``name`` and read it back."""
    with filesystem.new_version(df.sparkSession, f"{output_dir}/{name}") as version_dir:
        df.write.parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def read_result(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest committed version of a result table."""
    return spark.read.parquet(filesystem.latest_version(spark, f"{output_dir}/{name}"))
