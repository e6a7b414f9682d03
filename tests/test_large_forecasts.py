"""Forecasting jobs run expensive steps once and return the same results on the large-fit path."""

import random
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    utc_datetime,
    make_monthly_bars,
    make_return_reports,
    create_input_df,
    write_input_tables,
)
from tests.compare import assert_same_rows
from tests.test_query_plans import get_query_plan
from yearahead.config import FeatureSpec, RunConfig, TuningSpec
from yearahead.functions.months import MonthRange
from yearahead.models import forecast, trees, tuning
from yearahead.models.hyperparams import Hyperparams
from yearahead.operators import joins
from yearahead.operators.panel import Panel, get_latest_reports
from yearahead.operators.splits import build_splits, with_split
from yearahead.plans import forecasts, inputs

CONFIG = RunConfig(
    horizon=1,
    features=FeatureSpec([2], [], []),
    tuning=TuningSpec(budget_seconds=0, parallel_trials=1, folds=1),
)


@pytest.fixture(scope="module")
def returns_dir(spark, tmp_path_factory):
    """Five years of synthetic returns for 20 stocks."""
    rng = np.random.default_rng(0)
    series = {f"S{n}": rng.normal(0.002 * n, 0.05, 60).tolist() for n in range(20)}
    reports = make_return_reports(series, date(2020, 1, 1))
    return write_input_tables(
        tmp_path_factory.mktemp("returns"), spark, stock_returns=reports
    )


@pytest.fixture(scope="module")
def prices_dir(spark, tmp_path_factory):
    """Five years of synthetic prices for five stocks."""
    closes = np.exp(
        np.random.default_rng(0).normal(0, 0.05, (5, 60)).cumsum(axis=1)
    ).tolist()
    bars = [
        bar
        for n, series in enumerate(closes)
        for bar in make_monthly_bars(f"S{n}", series, 100 * n)
    ]
    universe = [(f"S{n}", None, None, None) for n in range(5)]
    return write_input_tables(
        tmp_path_factory.mktemp("prices"), spark, price_bars=bars, universe=universe
    )


def test_fold_encodes_validation_rows_once_for_all_trials(
    spark, returns_dir, monkeypatch
):
    train_df = inputs.build_train_set(spark, returns_dir, CONFIG)
    assert "ReadSchema: struct<target:double>" in get_query_plan(
        train_df.select("target"), "formatted"
    )
    cv = tuning.CrossValidation(train_df, CONFIG)
    candidates = [Hyperparams(1, 1), Hyperparams(1, 2)]
    encode, calls = trees.InputEncoder.encode, []
    individual_mses = [cv.evaluate([candidate])[0].cv_mse for candidate in candidates]
    monkeypatch.setattr(
        trees.InputEncoder, "encode", lambda *args: calls.append(args) or encode(*args)
    )
    assert [trial.cv_mse for trial in cv.evaluate(candidates)] == pytest.approx(
        individual_mses
    )
    assert len(calls) == 1 and individual_mses[0] != individual_mses[1]


def test_resolved_panel_lists_stocks_without_aggregating_returns(spark, messy_dir):
    panel = inputs.load_resolved_panel(spark, messy_dir)
    supplier_panel = inputs.load_supplier_panel(spark, messy_dir)
    assert (
        "Aggregate" not in get_query_plan(panel.stocks)
        and panel.months == supplier_panel.months
    )
    assert_same_rows(panel.rows(), supplier_panel.rows())


def test_selecting_labels_prunes_feature_columns(spark, prices_dir):
    splits = build_splits(
        inputs.load_price_history(spark, prices_dir).monthly_panel(), CONFIG
    )
    plan = get_query_plan(splits.train.select("target"), "formatted")
    assert "ReadSchema: struct<split:string,target:double>" in plan
    assert [df.count() for df in splits] == [5 * 36, 5 * 12, 5]


def test_split_files_are_sorted_by_year_for_data_skipping(spark, returns_dir):
    splits = build_splits(inputs.load_resolved_panel(spark, returns_dir), CONFIG)
    tables = [
        pq.read_table(path, columns=["date"]) for path in splits.train.inputFiles()
    ]
    years_by_file = [
        [day.year for day in table["date"].to_pylist()] for table in tables
    ]
    assert sum(map(len, years_by_file)) == 20 * 49 and all(
        years == sorted(years) for years in years_by_file
    )


def test_refit_aggregates_labels_once_for_both_models(spark, returns_dir, monkeypatch):
    ticker_totals, calls = trees.ticker_totals, []
    for module in (trees, forecast):
        monkeypatch.setattr(
            module,
            "ticker_totals",
            lambda *args: calls.append(args) or ticker_totals(*args),
            raising=False,
        )
    result_df = forecasts.refit_on_train_and_test(
        spark, returns_dir, CONFIG, Hyperparams(1, 1)
    )
    assert [(row.n_train, row.n_test) for row in result_df.collect()] == [(36, 12)] * 20
    assert len(calls) == 1


def test_features_are_not_computed_for_months_between_splits(spark):
    train_range, test_range = (
        MonthRange(date(2020, n, 1), date(2020, n, 1)) for n in (1, 3)
    )
    df = spark.range(1, 4).selectExpr(
        "make_date(2020, id, 1) AS date",
        "IF(id = 2, raise_error('a gap month'), id) AS feature",
    )
    split_df = with_split(df, train=train_range, test=test_range).select(
        "split", "feature"
    )
    assert sorted(split_df.collect()) == [("test", 3), ("train", 1)]


def test_resolved_panel_keeps_latest_reports_for_hot_and_regular_keys(
    spark, monkeypatch
):
    # Synthetic reports with restatements, duplicates and nulls in every column.
    rng = random.Random(1)
    days = [date(2020, n, day) for n in range(1, 13) for day in (1, 28)]
    rows = [
        (
            n if n % 9 else None,
            rng.choice(["HOT"] * 12 + ["A", "B", "C", None]),
            rng.choice([None, *days]),
            rng.choice([None, np.inf, n / 100, n / 200]),
            rng.choice([None, utc_datetime(2021, 1, 1), utc_datetime(2021, 1, 2)]),
        )
        for n in range(600)
    ]
    reports_df = create_input_df(
        spark, "stock_returns", [*rows, *rows[:99], (-1, "UNDATED", None, 0.1, None)]
    )
    monkeypatch.setattr(joins, "ROWS_PER_KEY", 100)
    assert_same_rows(
        Panel.resolved(reports_df).records,
        get_latest_reports(reports_df).drop("version"),
    )


def force_large_fit_path(monkeypatch) -> None:
    monkeypatch.setattr(trees, "BINNED_FIT_ROWS", 0)
    monkeypatch.setattr(
        trees.GBTRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )


def test_large_fit_resumed_run_matches_uninterrupted_run(
    spark, prices_dir, monkeypatch
):
    uninterrupted_df = forecasts.forecast_from_prices(spark, prices_dir, CONFIG).filter(
        "split = 'forecast'"
    )
    force_large_fit_path(monkeypatch)
    resumed_df = forecasts.resumable_forecast_run(spark, prices_dir, CONFIG).drop(
        "target_today"
    )
    assert_same_rows(
        resumed_df,
        uninterrupted_df.selectExpr("stock", "date", "prediction AS mu_forecast"),
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_from_returns,
        forecasts.tune_hyperparameters,
        forecasts.refit_on_train_and_test,
    ],
)
def test_large_fit_path_preserves_results(spark, returns_dir, monkeypatch, job):
    expected_df = job(spark, returns_dir, CONFIG)
    force_large_fit_path(monkeypatch)
    assert_same_rows(job(spark, returns_dir, CONFIG), expected_df)
