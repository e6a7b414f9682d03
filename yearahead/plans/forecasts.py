"""Jobs that tune, fit and apply the boosted-tree model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yearahead.config import DEFAULTS, RunConfig
from yearahead.models import per_portfolio, selection, tuning
from yearahead.models.forecast import (
    Forecast,
    compare_with_refit,
    forecast_returns,
    train_if_labelled,
    train_model,
    walk_forward,
    with_prediction,
)
from yearahead.models.hyperparams import SMALL_MODEL, Hyperparams
from yearahead.models.resumable import ResumableRun
from yearahead.models.trees import ReturnModel, TrainingData
from yearahead.operators.features import count_missing, features
from yearahead.operators.panel import Panel
from yearahead.operators.prices import Universe
from yearahead.operators.run_configs import for_each_config
from yearahead.operators.splits import DatasetSplits, build_splits, build_tagged_splits
from yearahead.plans.inputs import (
    load_price_history,
    load_resolved_panel,
    build_train_set,
)
from yearahead.plans.prices import WATCHLIST
from yearahead.session import (
    materialize,
    resolve_output_dir,
    map_concurrently,
    call_concurrently,
    small_table,
)
from yearahead.sources import csv_files, sheets
from yearahead.sources.tables import read_table

# Default hyperparameter candidates for cross-validation on gapped folds.
GAPPED_CANDIDATES = (
    Hyperparams(n_trees=4, max_depth=2, shrinkage=0.4),
    Hyperparams(n_trees=4, max_depth=3, shrinkage=0.55),
    Hyperparams(n_trees=3, max_depth=4, shrinkage=0.7, min_leaf_rows=80),
)


def forecast_from_prices(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    universe: Universe | None = None,
    output_dir: str | None = None,
    hyperparams: Hyperparams | Mapping | None = None,
    save_returns: bool = True,
) -> DataFrame:
    """Run the main pipeline, from price bars to test predictions and an expected return per stock.

    One row per ``split`` (test or forecast), ``stock`` and month (``date``), with the
    ``prediction`` and the realised ``target`` where it is known.

    Saves the hyperparameters (tuned unless provided) and writes the monthly returns as long-format
    CSV, plus wide-format for a list of tickers. Rerunning with the same ``output_dir`` overwrites
    them.
    """
    run_dir = resolve_output_dir(spark, output_dir, "forecast_from_prices")
    panel = load_price_history(spark, data_dir, config, universe).monthly_panel()
    if save_returns:
        csv_files.write_long_returns(panel.rows(), run_dir)
    if save_returns and isinstance(universe, Sequence):
        csv_files.write_wide_returns(
            panel.rows(), list(dict.fromkeys(universe)), run_dir
        )
    forecast = forecast_returns(panel, config, hyperparams)
    forecast.model.hyperparams.save(spark, run_dir)
    return forecast.predictions


def forecast_from_returns(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Split, tune, fit and score on reported returns, and save the selected hyperparameters.

    The output has the same grain and schema as :func:`forecast_from_prices`.
    """
    forecast = forecast_returns(load_resolved_panel(spark, data_dir), config)
    run_dir = resolve_output_dir(spark, output_dir, "forecast_from_returns")
    forecast.model.hyperparams.save(spark, run_dir)
    return forecast.predictions


def forecast_from_wide_csv(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping | None = None,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast from wide-format returns in ``csv_path``, or in all return sheets by default.

    The output follows :func:`forecast_from_prices`, plus the month's return ``target_today`` and
    the missing feature count ``n_missing``. Saves the hyperparameters (tuned unless provided).
    """
    if csv_path is None:
        lines = sheets.classify_lines(read_table(spark, data_dir, "return_sheets"))
        panel = Panel.from_returns(
            materialize(sheets.sheet_returns(sheets.unpivot_cells(lines)))
        )
    else:
        panel = csv_files.read_wide_panel(spark, csv_path)
    forecast = forecast_returns(panel, config, hyperparams)
    run_dir = resolve_output_dir(spark, output_dir, "forecast_from_wide_csv")
    forecast.model.hyperparams.save(spark, run_dir)
    n_missing = count_missing(config.features.names).alias("n_missing")
    scored_df = forecast.model.predict(forecast.sets.held_out())
    return scored_df.select(
        "split", "stock", "date", "target_today", n_missing, "target", "prediction"
    )


def ticker_list_forecast(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    universe: Sequence[str] = WATCHLIST,
    output_dir: str | None = None,
) -> DataFrame:
    """Export and forecast a short list of tickers, then reproduce the forecast from the export.

    One row per ``split`` (train, test or forecast), ``stock`` and month (``date``), with
    ``target_today``, the ``target`` under the panel label scope, the tuned model's ``prediction``,
    and the ``file_prediction`` of a second model fitted only from the saved files. Both are null
    without labelled train rows. Rerunning with the same ``output_dir`` overwrites the files.
    """
    tickers, config = list(dict.fromkeys(universe)), replace(
        config, label_scope="panel"
    )
    run_dir = resolve_output_dir(spark, output_dir, "ticker_list_forecast")
    panel = load_price_history(spark, data_dir, config, tickers).monthly_panel()
    path = csv_files.write_wide_returns(panel.rows(), tickers, run_dir)

    def fit_predict(
        returns: Panel, hyperparams: Hyperparams | None
    ) -> tuple[DataFrame, Hyperparams]:
        tagged_df = materialize(build_tagged_splits(returns, config))
        model = train_if_labelled(
            DatasetSplits.from_tagged(tagged_df).train, config, hyperparams
        )
        return with_prediction(tagged_df, model), (
            model.hyperparams if model else Hyperparams()
        )

    original_df, best_hyperparams = fit_predict(panel, None)
    best_hyperparams.save(spark, run_dir)
    refit_df, _ = fit_predict(
        csv_files.read_wide_panel(spark, path), Hyperparams.load(spark, run_dir)
    )
    join_keys = ["split", "stock", "date"]
    joined_df = refit_df.selectExpr(
        *join_keys, "target_today", "prediction AS file_prediction"
    ).join(original_df.select(*join_keys, "target", "prediction"), join_keys)
    return joined_df.select(
        *join_keys, "target_today", "target", "prediction", "file_prediction"
    )


def configured_forecasts(
    spark: SparkSession,
    data_dir: str,
    hyperparams: Hyperparams = SMALL_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Run and save a forecast for every valid row of ``run_configs``, each with its own model.

    One row per ``config_id``, ``split`` (test or forecast), ``stock`` and month (``date``), with
    the model's ``n_train``, the row's ``n_missing`` features, ``target`` and ``prediction``, which
    is null for a configuration without labelled train rows.
    """
    run_dir = resolve_output_dir(spark, output_dir, "configured_forecasts")
    panel = load_resolved_panel(spark, data_dir)

    def run_forecast(config_id: int, config: RunConfig) -> DataFrame:
        # Checkpoints can be cleaned up as runs finish, so many configurations do not fill the disk.
        splits = build_splits(panel, config, keep=materialize)
        model = train_if_labelled(splits.train, config, hyperparams)
        hyperparams.save(spark, f"{run_dir}/hyperparams_{config_id}")
        n_train = (
            lit(model.encoder.n_rows if model else 0).cast("bigint").alias("n_train")
        )
        n_missing = count_missing(config.features.names).alias("n_missing")
        scored_df = with_prediction(splits.held_out(), model)
        return scored_df.select(
            "split", "stock", "date", n_train, n_missing, "target", "prediction"
        )

    schema = (
        "split string, stock string, date date, n_train bigint, n_missing int, target double,"
        " prediction double"
    )
    configs = read_table(spark, data_dir, "run_configs")
    return for_each_config(configs, run_forecast, f"{run_dir}/forecasts", schema)


def resumable_forecast_run(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the main pipeline in checkpointed stages, stopping after tuning and then resuming.

    One row per ``stock``, with the last month (``date``), its return ``target_today`` and
    ``mu_forecast``.

    The resumed run inherits only saved state, like any restart with the same ``output_dir``.
    """
    run_dir = resolve_output_dir(spark, output_dir, "resumable_forecast_run")
    ResumableRun(spark, data_dir, run_dir, config).run(until="hyperparams")
    return ResumableRun(spark, data_dir, run_dir, config).expected_returns


def fit_return_model(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping | None = SMALL_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save one model for all stocks, and return its fitted value for every training row.

    One row per labelled ``stock`` and train month (``date``), with ``target`` and ``fitted``.

    ``hyperparams=None`` runs tuning first, and an empty mapping uses the full-size defaults.
    """
    train_df = build_train_set(spark, data_dir, config)
    model = train_model(train_df, config, hyperparams)
    model.save(f"{resolve_output_dir(spark, output_dir, 'fit_return_model')}/model")
    fitted_df = model.predict(train_df.filter("target IS NOT NULL"), "fitted")
    return fitted_df.select("stock", "date", "target", "fitted")


def default_model_learning_curve(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams | Mapping = Hyperparams(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the full-size model, and return its learning curve by number of trees.

    One row per ``n_trees``, with the last tree's ``n_leaves``, the label counts ``n_train`` and
    ``n_test``, the mean-label baseline errors ``target_var`` and ``baseline_mse``, ``train_mse``,
    ``test_mse``, and ``best``, which flags the lowest test error.
    """
    forecast = forecast_returns(
        load_resolved_panel(spark, data_dir), config, hyperparams
    )
    forecast.model.save(
        f"{resolve_output_dir(spark, output_dir, 'learning_curve')}/model"
    )
    return forecast.learning_curve


def cv_mse(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = SMALL_MODEL,
) -> DataFrame:
    """Cross-validate one set of hyperparameters on time-ordered folds against a constant baseline.

    One row per ``fold``, with ``n_fit``, ``n_validate``, ``baseline_mse``, ``mse`` and its mean
    over the folds, ``cv_mse``.
    """
    cv = tuning.CrossValidation(build_train_set(spark, data_dir, config), config)
    (trial,) = cv.evaluate([hyperparams])
    schema = "fold int, n_fit bigint, n_validate bigint, baseline_mse double, mse double, cv_mse double"
    rows = [
        (fold.fold, fold.n_fit, fold.n_validate, fold.baseline_mse, mse, trial.cv_mse)
        for fold, mse in zip(trial.folds, trial.errors)
    ]
    return small_table(spark, rows, schema)


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune using ``config.tuning`` and ``config.seed``, and save the best hyperparameters.

    One row per ``trial``, with its ``hyperparams`` as JSON, ``mse_<fold>``, their mean ``cv_mse``
    and ``chosen``.
    """
    cv = tuning.CrossValidation(build_train_set(spark, data_dir, config), config)
    trials = tuning.search(cv, config)
    best = tuning.best_trial(trials)
    best.hyperparams.save(spark, resolve_output_dir(spark, output_dir, "tuning"))
    rows = [
        (n, t.hyperparams.to_json(), *t.errors, t.cv_mse, t is best)
        for n, t in enumerate(trials, 1)
    ]
    mse_fields = ", ".join(f"mse_{fold.fold} double" for fold in best.folds)
    schema = (
        f"trial int, hyperparams string, {mse_fields}, cv_mse double, chosen boolean"
    )
    return small_table(spark, rows, schema)


def gapped_tuning(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    candidates: Sequence[Hyperparams] = GAPPED_CANDIDATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Select the best of ``candidates`` on folds gapped to prevent leakage, with no time limit.

    One row per ``trial`` and ``gap``, with ``hyperparams`` as JSON, ``n_fit``, ``baseline_mse``,
    ``cv_mse`` and ``chosen``.

    Errors without a gap are included to show the optimistic bias caused by overlapping labels.
    """
    train_df = build_train_set(spark, data_dir, config)
    gaps = sorted({0, config.horizon - 1})

    def evaluate(gap: int) -> list[tuning.Trial]:
        gapped_config = replace(config, tuning=replace(config.tuning, gap=gap))
        return tuning.CrossValidation(train_df, gapped_config).evaluate(candidates)

    results = map_concurrently(spark, evaluate, gaps)
    best = tuning.best_trial(results[-1])
    best.hyperparams.save(spark, resolve_output_dir(spark, output_dir, "gapped_tuning"))
    rows = [
        (n, gap, t.hyperparams.to_json(), t.n_fit, t.baseline_mse, t.cv_mse, t is best)
        for gap, trials in zip(gaps, results)
        for n, t in enumerate(trials, 1)
    ]
    schema = (
        "trial int, gap int, hyperparams string, n_fit bigint, baseline_mse double, cv_mse double,"
        " chosen boolean"
    )
    return small_table(spark, rows, schema)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = SMALL_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit on reported returns, save and reload the model, and score the return and price panels.

    One row per ``source`` and ``stock``, with the last month (``date``), ``n_missing`` features,
    whether the ticker was ``seen`` in training, and ``mu_forecast``.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'score_with_saved_model')}/model"

    def fit_and_save() -> DataFrame:
        splits = build_splits(load_resolved_panel(spark, data_dir), config)
        train_model(splits.train, config, hyperparams).save(path)
        return splits.forecast.withColumn("source", lit("returns"))

    def build_price_features() -> DataFrame:
        panel = load_price_history(spark, data_dir, config).monthly_panel()
        df = features(panel, config.features, panel.last_month)
        return df.withColumn("source", lit("prices"))

    return_features, price_features = call_concurrently(
        spark, fit_and_save, build_price_features
    )
    model = ReturnModel.load(spark, path)
    encoded_df = model.encoder.encode(return_features.unionByName(price_features))
    n_missing = count_missing(model.encoder.features).alias("n_missing")
    scored_df = model.predict_encoded(encoded_df, "mu_forecast")
    return scored_df.select("source", "stock", "date", n_missing, "seen", "mu_forecast")


def refit_on_train_and_test(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = SMALL_MODEL,
) -> DataFrame:
    """Refit on the train and test rows, and compare the forecast with the train-only forecast.

    One row per ``stock``, with the last month (``date``), its label counts ``n_train`` and
    ``n_test``, ``mu_train_only`` and ``mu_forecast``.
    """
    splits = build_splits(load_resolved_panel(spark, data_dir), config)
    return compare_with_refit(splits, config, hyperparams)


def walk_forward_forecast(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = SMALL_MODEL,
    years: Sequence[int] = (2021, 2022, 2023),
) -> DataFrame:
    """Backtest the model over several years, refitting it each January.

    One row per ``stock`` and month (``date``) of each ``test_year``, with the model's ``n_train``,
    ``target`` and ``prediction``.
    """
    return walk_forward(
        load_resolved_panel(spark, data_dir), config, hyperparams, years
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = SMALL_MODEL,
) -> DataFrame:
    """Compute each feature's permutation importance on the test months.

    One row per ``feature``, including the ticker, with ``n_rows``, ``base_mse``, ``shuffled_mse``,
    their difference ``importance`` and its rank (``place``).
    """
    forecast = forecast_returns(
        load_resolved_panel(spark, data_dir), config, hyperparams
    )
    return selection.permutation_importance(
        forecast.model, forecast.sets.test, config.seed
    )


def stable_feature_forecast(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = SMALL_MODEL,
) -> DataFrame:
    """Forecast using only the ticker and the features whose correlation with the label is stable.

    The output follows :func:`forecast_from_prices`, plus the comma-separated ``features_used``.
    """
    splits = build_splits(load_resolved_panel(spark, data_dir), config)
    feature_names = selection.stable_features(splits.train, config)
    model = TrainingData(splits.train, feature_names).fit(hyperparams, config.seed)
    features_used = lit(",".join(feature_names)).alias("features_used")
    predictions = Forecast(splits, model).predictions
    return predictions.select(
        "split", "stock", "date", features_used, "target", "prediction"
    )


def per_portfolio_forecasts(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    hyperparams: Hyperparams = replace(
        SMALL_MODEL, n_trees=4, max_depth=2, min_leaf_rows=5
    ),
) -> DataFrame:
    """Forecast with a separate model per portfolio, trained with the panel label scope.

    One row per ``portfolio_id`` and ``stock``, with ``mu_forecast`` and the model's ``n_train``,
    ``target_var`` and ``train_mse``.
    """
    members = read_table(spark, data_dir, "portfolio_members")
    panel = load_resolved_panel(spark, data_dir)
    return per_portfolio.forecast_portfolios(members, panel, config, hyperparams)
