"""Loaders for the two sources of a monthly panel: reported returns and price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.operators.panel import Panel
from yearahead.operators.prices import PriceHistory, Universe
from yearahead.operators.splits import sort_partitions_by_year, build_model_table
from yearahead.session import materialize_as_parquet
from yearahead.sources.tables import read_table


def load_supplier_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the panel from the ``stock_returns`` table."""
    return Panel.from_reports(read_table(spark, data_dir, "stock_returns"))


def load_resolved_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the ``stock_returns`` panel for jobs that scan it multiple times."""
    return Panel.resolved(read_table(spark, data_dir, "stock_returns"))


def build_train_set(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    """Build training features and labels from ``stock_returns``, materialized for repeated fits."""
    table = build_model_table(
        load_resolved_panel(spark, data_dir), config, config.train
    )
    return materialize_as_parquet(sort_partitions_by_year(table))


def load_price_history(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    universe: Universe | None = None,
) -> PriceHistory:
    """Load ``price_bars`` for the given stocks, defaulting to those in the ``universe`` table."""
    if universe is None:
        universe = read_table(spark, data_dir, "universe")
    return PriceHistory(
        read_table(spark, data_dir, "price_bars"), universe, config.data_start
    )
