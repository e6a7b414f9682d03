"""Streaming jobs that backfill from the input tables and return the table they maintain.

By default they replay a copy of the tables in arrival order; with ``replay=False``, they read the
source files in place. A job resumes from its checkpoint only when rerun with the same
``output_dir``. To stream from a live directory continuously, combine ``read_file_stream`` and
``start_foreach_batch_query`` from :mod:`yearahead.streaming.feeds`.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.models.forecast import train_model
from yearahead.models.hyperparams import SMALL_MODEL, Hyperparams
from yearahead.models.trees import ReturnModel
from yearahead.plans.inputs import build_train_set
from yearahead.session import resolve_job_dir
from yearahead.sources import filesystem
from yearahead.sources.tables import read_table, table_path
from yearahead.stores.features import ExpectedReturnStore, LatestFeatureStore
from yearahead.stores.outcomes import ForecastErrorStore, LabelStore
from yearahead.stores.prices import ReturnStore
from yearahead.streaming import monitor
from yearahead.streaming.feeds import Backfill

BATCHES = 3


def stream_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    batches: int = BATCHES,
    replay: bool = True,
) -> DataFrame:
    """Maintain monthly returns from price bars, handling duplicates, revisions and late arrivals.

    One row per ``stock`` and month (``date``) that has a return, ``ret``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_monthly_returns")
    universe_metadata = filesystem.get_path_metadata(
        spark, table_path(data_dir, "universe")
    )
    settings = {"start": config.data_start, "universe": universe_metadata}
    backfill = Backfill(
        spark, data_dir, ["price_bars"], job_dir, batches, replay, settings
    )
    universe = read_table(spark, data_dir, "universe")
    store = ReturnStore(spark, backfill.folder, universe, config.data_start)
    backfill.run(store.apply)
    return store.read()


def stream_forecast_features(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    batches: int = BATCHES,
    replay: bool = True,
) -> DataFrame:
    """Maintain each stock's latest feature row for scoring as return reports arrive.

    One row per ``stock``, with its latest reported month (``date``) and a column per feature.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_forecast_features")
    backfill = Backfill(
        spark, data_dir, ["stock_returns"], job_dir, batches, replay, asdict(config)
    )
    store = LatestFeatureStore(spark, backfill.folder, config.features)
    backfill.run(store.apply)
    return store.read()


def stream_matured_labels(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    batches: int = BATCHES,
    replay: bool = True,
) -> DataFrame:
    """Publish each label once all returns in its horizon arrive, and update it on restatement.

    One row per ``stock`` and labelled month (``date``), with ``target`` and ``known_at``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_matured_labels")
    backfill = Backfill(
        spark, data_dir, ["stock_returns"], job_dir, batches, replay, asdict(config)
    )
    store = LabelStore(spark, backfill.folder, config.horizon)
    backfill.run(store.apply)
    return store.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    batches: int = BATCHES,
    replay: bool = True,
) -> DataFrame:
    """Evaluate streaming forecasts against realised returns that arrive up to a year later.

    One row per ``model_name`` and month (``date``), with ``n_forecasts``, the ``n_scored`` so far,
    ``mse`` and ``bias``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_forecast_errors")
    tables = ["stock_returns", "outside_forecasts"]
    backfill = Backfill(
        spark, data_dir, tables, job_dir, batches, replay, asdict(config)
    )
    store = ForecastErrorStore(spark, backfill.folder, config.horizon)
    backfill.run(store.apply)
    return store.read()


def stream_expected_returns(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    batches: int = BATCHES,
    replay: bool = True,
    hyperparams: Hyperparams = SMALL_MODEL,
) -> DataFrame:
    """Fit and save a model once, then update a stock's forecast whenever its returns change.

    One row per ``stock``, with its latest reported month (``date``), ``n_missing`` features and
    ``mu_forecast``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_expected_returns")
    settings = {"config": asdict(config), "hyperparams": asdict(hyperparams)}
    backfill = Backfill(
        spark, data_dir, ["stock_returns"], job_dir, batches, replay, settings
    )

    def fit_and_save(path: str) -> None:
        train_model(build_train_set(spark, data_dir, config), config, hyperparams).save(
            path
        )

    model = ReturnModel.load(spark, backfill.stages.once("model", fit_and_save))
    store = ExpectedReturnStore(spark, backfill.folder, config.features, model)
    backfill.run(store.apply)
    return store.read()


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    replay: bool = True,
) -> DataFrame:
    """Monitor the price feed's daily row count, late and invalid bars, and distinct stock count.

    One row per ``fetch_day``, with ``n_rows``, the distinct ``n_bars``, ``n_late``, ``n_bad_close``
    and ``approx_stocks``.
    """
    job_dir = resolve_job_dir(spark, output_dir, "stream_feed_monitor")
    backfill = Backfill(spark, data_dir, ["price_bars"], job_dir, batches, replay)
    table = monitor.daily_table(spark, backfill.folder)
    backfill.run(table.upsert, monitor.daily_totals)
    return table.read()
