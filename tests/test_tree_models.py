"""Tests for the GBT model: out-of-time accuracy, data leakage, persistence and resumable runs."""

import json
import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.builders import (
    make_panel,
    make_return_reports,
    create_input_df,
    write_input_tables,
)
from tests.compare import assert_matches_tuples, assert_same_rows, run_reference_query
from yearahead.config import DEFAULTS, RunConfig, TuningSpec
from yearahead.models import forecast, trees, tuning
from yearahead.models.hyperparams import SMALL_MODEL, Hyperparams
from yearahead.models.trees import NoLabelsError, ReturnModel
from yearahead.operators.panel import Panel
from yearahead.operators.splits import expanding_folds
from yearahead.plans import backtests, forecasts, portfolios
from yearahead.plans.inputs import load_supplier_panel
from yearahead.session import map_concurrently
from yearahead.sources.tables import read_table

FAST_MODEL = replace(SMALL_MODEL, n_trees=2)
SINGLE_TRIAL_CONFIG = RunConfig(
    tuning=TuningSpec(budget_seconds=0, parallel_trials=1, folds=1)
)


def mse(predicted, actual) -> float:
    return float(np.mean((predicted - actual) ** 2))


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return forecast.forecast_returns(
        load_supplier_panel(spark, small_dir), DEFAULTS, FAST_MODEL
    )


@pytest.fixture(scope="module")
def sets(small_dir):
    return run_reference_query("train_test_forecast_sets", small_dir)


@pytest.fixture(scope="module")
def train(sets):
    return sets[sets.split == "train"].dropna(subset="target")


def test_hyperparams_apply_defaults_and_accept_aliases():
    assert Hyperparams.of({}) == Hyperparams(
        100, 5, 0.1, 20, feature_fraction=1, shrinkage=1
    )
    assert Hyperparams.of({"n_estimators": 9, "num_leaves": 31}) == Hyperparams(
        9, max_depth=5
    )
    assert Hyperparams.from_json(FAST_MODEL.to_json()) == FAST_MODEL
    with pytest.warns(UserWarning, match="reg_alpha"):
        assert Hyperparams.of({"log_max_bin": 6, "reg_alpha": 0.1}).max_bins == 63
    for invalid_params in ({"depth": 3}, {"n_trees": 0}, {"shrinkage": 2}):
        with pytest.raises(ValueError):
            Hyperparams.of(invalid_params)


def test_forecast_from_returns_covers_test_and_forecast_splits(spark, small_dir, sets):
    result = forecasts.forecast_from_returns(
        spark, small_dir, SINGLE_TRIAL_CONFIG
    ).toPandas()
    matched = result.merge(
        sets, on=["split", "stock", "date"], suffixes=("", "_expected")
    )
    assert len(result) == len(matched) == (sets.split != "train").sum()
    np.testing.assert_allclose(matched.target, matched.target_expected, atol=1e-12)
    assert result.prediction.corr(result.target) > 0.3


def test_training_mse_is_below_target_variance(spark, messy_dir):
    result = forecasts.fit_return_model(spark, messy_dir).toPandas()
    labels = run_reference_query("forward_returns", messy_dir)
    assert len(result) == sum(month in DEFAULTS.train for month in labels.date)
    assert mse(result.fitted, result.target) < result.target.var(ddof=0)


def test_model_is_unaffected_by_future_returns_and_input_partitioning(
    spark, small_dir, fitted
):
    is_after_cutoff = col("ret_date") > date(2023, 1, 31)
    reports_df = read_table(spark, small_dir, "stock_returns").repartition(5)
    perturbed_df = reports_df.withColumn(
        "ret", when(is_after_cutoff, 0.5).otherwise(col("ret"))
    )
    model = forecast.forecast_returns(
        Panel.from_reports(perturbed_df), DEFAULTS, FAST_MODEL
    ).model
    assert_same_rows(
        replace(fitted, model=model).test_predictions, fitted.test_predictions
    )


def test_fitting_without_labels_raises_no_labels_error(fitted):
    recent_labels_df = fitted.sets.train.withColumn(
        "target", expr("IF(year(date) > 2017, target, NULL)")
    )
    with pytest.raises(NoLabelsError, match="no labelled row"):
        forecast.train_model(recent_labels_df.where("year(date) < 2017"), DEFAULTS, {})
    with pytest.raises(NoLabelsError, match="fold 1"):
        tuning.CrossValidation(recent_labels_df, DEFAULTS)


def test_tuning_skips_unlabelled_folds_and_falls_back_to_defaults(fitted):
    def mask_labels_before(year: int):
        return fitted.sets.train.withColumn(
            "target", when(F.year("date") >= year, col("target"))
        )

    cv = tuning.CrossValidation(mask_labels_before(2018), DEFAULTS, skip_empty=True)
    assert [fold.number for fold in cv.folds] == [2, 3]
    assert tuning.tune_hyperparams(mask_labels_before(2022), DEFAULTS) == Hyperparams()


def test_load_returns_latest_saved_model_with_identical_predictions(
    spark, fitted, tmp_path
):
    with pytest.raises(FileNotFoundError):
        ReturnModel.load(spark, str(tmp_path))
    replace(fitted.model, hyperparams=Hyperparams(shrinkage=0.1)).save(str(tmp_path))
    fitted.model.save(str(tmp_path))
    loaded = replace(fitted, model=ReturnModel.load(spark, str(tmp_path)))
    assert_same_rows(loaded.expected_returns, fitted.expected_returns, 0, 0)


def test_unseen_tickers_get_finite_forecasts_from_features_only(
    spark, small_dir, train
):
    result = forecasts.score_with_saved_model(
        spark, small_dir, hyperparams=FAST_MODEL
    ).toPandas()
    assert np.isfinite(result.mu_forecast).all() and set(result.source) == {
        "returns",
        "prices",
    }
    assert set(result[result.seen].stock) == set(train.stock)
    assert result[~result.seen & (result.n_missing == 22)].mu_forecast.nunique() == 1


def test_each_fold_trains_only_on_its_training_rows(spark, small_dir, train, fitted):
    result = forecasts.cv_mse(spark, small_dir, hyperparams=FAST_MODEL).toPandas()
    folds = (
        run_reference_query("cv_folds", small_dir)
        .query("gap == 0")
        .set_index(["fold", "role"])
    )
    for row in result.itertuples():
        train_split = folds.loc[row.fold, "fit"]
        val_split = folds.loc[row.fold, "validate"]
        actual = train[
            train.date.between(val_split.first_date, val_split.last_date)
        ].target
        assert (row.n_fit, row.n_validate) == (
            train_split.n_labelled,
            val_split.n_labelled,
        )
        assert row.baseline_mse == pytest.approx(mse(train_split.mean_target, actual))
    np.testing.assert_allclose(result.cv_mse, result.mse.mean())
    assert result.mse.mean() < result.baseline_mse.mean()

    _, train_split, val_split = expanding_folds(DEFAULTS.train)[0]
    fold_model = forecast.train_model(
        fitted.sets.train.where(train_split.covers()), DEFAULTS, FAST_MODEL
    )
    scored = fold_model.predict(fitted.sets.train.where(val_split.covers())).toPandas()
    assert result.mse[0] == pytest.approx(mse(scored.prediction, scored.target))


def test_zero_budget_runs_two_trials_and_saves_best(spark, tiny_dir, tmp_path):
    config = RunConfig(tuning=TuningSpec(budget_seconds=0))
    result = forecasts.tune_hyperparameters(
        spark, tiny_dir, config, str(tmp_path)
    ).toPandas()
    assert list(result.trial) == [1, 2] and result.hyperparams.is_unique
    np.testing.assert_allclose(
        result.cv_mse, result[["mse_1", "mse_2", "mse_3"]].mean(axis=1)
    )
    assert list(result.index[result.chosen]) == [result.cv_mse.idxmin()]
    assert (
        Hyperparams.load(spark, str(tmp_path)).to_json()
        == result[result.chosen].hyperparams.item()
    )


class FakeObjective:
    """Fake cross-validation objective with its minimum at 32 trees and a shrinkage of 0.4.

    Errors differ only marginally, and each batch of trials advances ``clock`` by one second.
    """

    folds = [1]

    def __init__(self, *_, **__):
        self.clock = 0

    def evaluate(self, candidates):
        self.clock += 1
        errors = [
            1 + 1e-6 * abs(np.log2(candidate.n_trees) - 5) for candidate in candidates
        ]
        scores = [(tuning.FoldScore(1, 1, 1, error, 0.4, 1.0),) for error in errors]
        return list(map(tuning.Trial, candidates, scores))


def test_search_converges_to_minimum_and_is_reproducible():
    config = RunConfig(tuning=TuningSpec(budget_seconds=None, max_trials=61))
    trials = tuning.search(FakeObjective(), config)
    best_params = tuning.best_trial(trials).hyperparams
    assert (best_params.n_trees, best_params.shrinkage) == (32, 0.4)
    assert len({trial.hyperparams for trial in trials}) == len(trials) == 61
    assert (
        tuning.search(FakeObjective(), config)
        == trials
        != tuning.search(FakeObjective(), replace(config, seed=1))
    )


@pytest.mark.parametrize("budget", [1, 10, 300])
def test_search_uses_full_time_budget(monkeypatch, budget):
    objective = FakeObjective()
    monkeypatch.setattr(
        tuning, "time", SimpleNamespace(monotonic=lambda: objective.clock)
    )
    assert (
        len(tuning.search(objective, RunConfig(tuning=TuningSpec(budget))))
        == 2 * budget
    )


def test_tuning_spec_requires_time_budget_or_max_trials():
    with pytest.raises(ValueError, match="max_trials"):
        TuningSpec(budget_seconds=None)


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_from_prices,
        forecasts.forecast_from_returns,
        forecasts.resumable_forecast_run,
        portfolios.forecast_to_allocation,
    ],
)
def test_saves_best_trial_when_scores_are_nearly_tied(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    trials = [
        tuning.Trial(Hyperparams(1, depth), (tuning.FoldScore(1, 1, 1, error, 0, 0),))
        for depth, error in ((1, 0.9), (2, 0.8999), (3, 0.8999), (4, 0.95))
    ]
    monkeypatch.setattr(tuning, "CrossValidation", FakeObjective)
    monkeypatch.setattr(tuning, "search", lambda *_: trials)
    job(spark, tiny_dir, output_dir=str(tmp_path))
    saved_params = {path.read_text() for path in tmp_path.rglob("hyperparams.*")}
    assert saved_params == {Hyperparams(1, 2).to_json()}


def test_gapped_tuning_selects_best_trial_on_gapped_folds(spark, tiny_dir):
    candidates = [Hyperparams(n_trees=1, max_depth=depth) for depth in (1, 2)]
    result = forecasts.gapped_tuning(spark, tiny_dir, candidates=candidates).toPandas()
    train_folds_by_gap = (
        run_reference_query("cv_folds", tiny_dir).query("role == 'fit'").groupby("gap")
    )
    assert list(result.n_fit) == list(train_folds_by_gap.n_labelled.sum()[result.gap])
    assert list(result.index[result.chosen]) == [
        result[result.gap == 11].cv_mse.idxmin()
    ]
    assert [json.loads(text)["max_depth"] for text in result.hyperparams] == list(
        result.trial
    )


def test_refit_includes_test_rows(spark, small_dir, sets, train):
    result = forecasts.refit_on_train_and_test(
        spark, small_dir, hyperparams=FAST_MODEL
    ).toPandas()
    result = result.set_index("stock").sort_index()
    counts = sets.groupby(["split", "stock"]).target.count()
    assert result.n_train.equals(counts["train"]) and result.n_test.equals(
        counts["test"]
    )
    assert not result.mu_forecast.equals(result.mu_train_only)
    assert result.mu_forecast.corr(train.groupby("stock").target.mean()) > 0.5


def test_walk_forward_uses_only_labels_available_at_training_time(
    spark, small_dir, train
):
    result = forecasts.walk_forward_forecast(
        spark, small_dir, hyperparams=FAST_MODEL
    ).toPandas()
    for (year, n_train), test_rows in result.groupby(["test_year", "n_train"]):
        assert n_train == (train.date <= date(year - 1, 1, 1)).sum()
        assert set(test_rows.date) == {date(year, month, 1) for month in range(1, 13)}
    assert (
        result.test_year.nunique() == 3 and result.prediction.corr(result.target) > 0.3
    )


def test_unused_features_have_zero_importance(spark, small_dir, fitted):
    result = forecasts.feature_importance(
        spark, small_dir, hyperparams=FAST_MODEL
    ).toPandas()
    feature_cols = np.array([*DEFAULTS.features.names, "stock"])
    unused_cols = feature_cols[fitted.model.trees.featureImportances.toArray() == 0]
    assert (
        list(result.place) == list(range(1, 24))
        and result.importance.is_monotonic_decreasing
    )
    assert result.feature[0] == "stock" and result.importance[0] > 0
    assert (
        len(unused_cols)
        and (result.set_index("feature").importance[unused_cols] == 0).all()
    )


def test_stable_feature_forecast_uses_only_stable_features(spark, small_dir):
    result = forecasts.stable_feature_forecast(
        spark, small_dir, hyperparams=FAST_MODEL
    ).toPandas()
    stable_features = (
        run_reference_query("feature_stability", small_dir).query("stable").feature
    )
    assert set(result.features_used) == {",".join(sorted(stable_features))}
    assert result.prediction.corr(result.target) > 0.3


def test_all_five_models_are_scored_on_the_same_rows(spark, small_dir):
    scores = backtests.backtest_trees_against_benchmarks(
        spark, small_dir, hyperparams=FAST_MODEL
    )
    scores = scores.toPandas().set_index("model")
    common_rows = (
        backtests.autoregressive_forecast(spark, small_dir)
        .toPandas()
        .merge(run_reference_query("historical_average_forecast", small_dir))
        .merge(run_reference_query("forward_returns", small_dir))
        .dropna()
    )
    benchmark_cols = {
        "autoregressive": "prediction",
        "12m_avg": "avg_12",
        "60m_avg": "avg_60",
    }
    expected = {
        model: mse(common_rows[column], common_rows.target)
        for model, column in benchmark_cols.items()
    }
    assert list(scores.n_rows) == [len(common_rows)] * 5
    assert scores.benchmark_mse.dropna().to_dict() == pytest.approx(expected)
    assert scores.mse["ensemble"] <= scores.mse[["trees", "12m_avg"]].mean()
    assert list(scores.index[scores.chosen]) == [scores.mse.idxmin()]


def test_per_portfolio_forecasts_correlate_with_mean_stock_returns(
    spark, small_dir, train
):
    result = (
        forecasts.per_portfolio_forecasts(spark, small_dir)
        .toPandas()
        .query("n_train >= 100")
    )
    assert (result.train_mse < result.target_var).all()
    assert (
        result.mu_forecast.corr(result.stock.map(train.groupby("stock").target.mean()))
        > 0.5
    )


def test_forecast_from_exported_csv_matches_forecast_from_prices(
    spark, small_dir, tmp_path
):
    tickers = ["QVORAX", "ZELUNT", "DRAVUN.XA", "zelunt"]
    from_prices_df = forecasts.forecast_from_prices(
        spark, small_dir, DEFAULTS, tickers, str(tmp_path), FAST_MODEL
    )
    export_path = f"{tmp_path}/monthly_returns_div.csv"
    from_csv_df = forecasts.forecast_from_wide_csv(
        spark, "", hyperparams=FAST_MODEL, csv_path=export_path
    )
    assert_same_rows(from_csv_df.select(*from_prices_df.columns), from_prices_df)


def test_forecast_from_sheets_uses_latest_values_and_skips_blank_tickers(
    spark, small_dir
):
    result = forecasts.forecast_from_wide_csv(
        spark, small_dir, SINGLE_TRIAL_CONFIG
    ).toPandas()
    cells = run_reference_query("stack_return_sheets", small_dir).query("stock != ''")
    sorted_cells = cells.sort_values(["sheet_id", "line_no", "slot"])
    latest_returns = sorted_cells.groupby(["stock", "date"]).ret.last()
    assert len(result) == 13 * cells.stock.nunique()
    np.testing.assert_allclose(
        result.target_today, latest_returns.reindex(zip(result.stock, result.date))
    )
    assert result.prediction.corr(result.target) > 0.1


def test_one_ticker_without_bars_nulls_all_labels_and_predictions(spark, tiny_dir):
    result = forecasts.ticker_list_forecast(
        spark, tiny_dir, universe=["ZELUNT", "NONE"]
    ).toPandas()
    assert len(result) == 2 * 98 and result.target_today.notna().any()
    assert result[["target", "prediction", "file_prediction"]].isna().all(axis=None)


def test_each_valid_config_produces_separate_forecast(spark, tmp_path):
    returns = {"UP": [0.1] * 12, "DOWN": [-0.1] * 12}
    dates = (date(2020, 1, 1), date(2020, 10, 1), date(2020, 11, 1))
    configs = [
        (1, *dates, 1, [2], ["mean"], None),
        (-2, *dates, 2, [11], None, None),
        (3, date(1990, 1, 1), date(2000, 1, 1), date(2020, 2, 15), 1, [1], None, None),
        (4, *dates, 0, [2], None, None),
    ]
    data_dir = write_input_tables(
        tmp_path, spark, stock_returns=make_return_reports(returns), run_configs=configs
    )
    result_df = forecasts.configured_forecasts(
        spark, data_dir, Hyperparams(1, 1, min_leaf_rows=1)
    )
    expected = [
        (1, "test", "UP", date(2020, 10, 1), 18, 0, 0.1, 0.1),
        (1, "forecast", "UP", date(2020, 12, 1), 18, 0, None, 0.1),
        (-2, "test", "UP", date(2020, 10, 1), 16, 1, 0.21, 0.21),
        (-2, "forecast", "UP", date(2020, 12, 1), 16, 1, None, 0.21),
        (3, "test", "UP", date(2020, 1, 1), 0, 1, 0.1, None),
        (3, "forecast", "UP", date(2020, 12, 1), 0, 0, None, None),
    ]
    assert_matches_tuples(result_df.where("stock = 'UP'"), expected)


def test_final_learning_curve_errors_match_fitted_model(
    spark, small_dir, fitted, train
):
    curve = forecasts.default_model_learning_curve(
        spark, small_dir, hyperparams=FAST_MODEL
    ).toPandas()
    scored_test = fitted.predictions.toPandas().dropna()
    scored_train = fitted.model.predict(fitted.sets.train).toPandas()
    assert list(curve.n_trees) == [1, 2] and curve.n_leaves.between(2, 8).all()
    assert (curve.n_train[0], curve.n_test[0]) == (len(train), len(scored_test))
    assert curve.target_var[0] == pytest.approx(train.target.var(ddof=0))
    assert curve.baseline_mse[0] == pytest.approx(
        mse(train.target.mean(), scored_test.target)
    )
    assert curve.train_mse[1] == pytest.approx(
        mse(scored_train.prediction, scored_train.target)
    )
    assert curve.test_mse[1] == pytest.approx(
        mse(scored_test.prediction, scored_test.target)
    )
    assert curve.train_mse[1] < curve.train_mse[0] < curve.target_var[0]
    assert list(curve.index[curve.best]) == [curve.test_mse.idxmin()]


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_large_fits_run_serially_and_small_fits_run_concurrently(spark, monkeypatch):
    df = spark.range(9).selectExpr(
        "string(id) stock", "current_date() date", "1D x", "1D target"
    )
    data = trees.TrainingData(df, ["x"])
    active_fits = []

    def count_active_fits(estimator, dataset):
        active_fits.append(estimator)
        time.sleep(0.5)
        n_active = len(active_fits)
        active_fits.remove(estimator)
        return n_active

    def measure_max_concurrency() -> int:
        return max(
            map_concurrently(
                spark, lambda seed: data.fit(FAST_MODEL, seed).trees, range(3)
            )
        )

    monkeypatch.setattr(trees.GBTRegressor, "fit", count_active_fits)
    assert measure_max_concurrency() > 1
    monkeypatch.setattr(trees, "LARGE_FIT_ROWS", 8)
    assert measure_max_concurrency() == 1
