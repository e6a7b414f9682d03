"""End-to-end job tests on small inputs, checked against hand-computed results."""

from datetime import date
from math import inf, nan, sqrt

import numpy as np
import pytest

from tests.builders import (
    make_price_bar,
    collect_column,
    utc_datetime,
    utc_midnight,
    month,
    make_return_reports,
    write_input_tables,
)
from tests.compare import assert_matches_tuples
from yearahead.plans import (
    backtests,
    datasets,
    features,
    portfolios,
    prices,
    refreshes,
    returns,
)
from yearahead.portfolio import solvers

JAN, FEB, MAR, APR, MAY, JUN = (date(2020, month_num, 1) for month_num in range(1, 7))
JAN_23, FEB_23, MAR_23 = (date(2023, month_num, 1) for month_num in range(1, 4))
JAN_2024 = date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that writes the given input tables and runs a job on them."""
    return lambda job, **tables: job(
        spark, write_input_tables(tmp_path_factory.mktemp("in"), spark, **tables)
    )


def make_external_forecasts(*entries: tuple) -> list[tuple]:
    """Build forecast rows from ``(model, month, {stock: value})``; later entries take precedence."""
    records = [
        (model, s, day, value)
        for model, day, values in entries
        for s, value in values.items()
    ]
    return [
        (row_id, *record, utc_datetime(2030, 1, 1))
        for row_id, record in enumerate(records)
    ]


def make_january_label_reports(
    labels: dict, history: dict | None = None
) -> list[tuple]:
    """Build return reports that give each stock its label in January 2023, its only test row.

    ``history`` optionally maps a stock to its constant monthly return over the 12 months up to then.
    """
    series = {
        stock: [(history or {}).get(stock)] * 12 + [label] + [0.0] * 11
        for stock, label in labels.items()
    }
    return make_return_reports(series, date(2022, 2, 1))


MODEL_COMPARISON_TABLES = {
    "stock_returns": make_january_label_reports(
        {"A": 0.5, "B": 0.25, "C": 0.0, "D": -0.5}, {"A": 0.0}
    ),
    "outside_forecasts": make_external_forecasts(
        ("narrow", JAN_23, {"B": 0.25}),
        ("b", JAN_23, {"B": 0.5, "C": 0.25}),
        ("Z", JAN_23, {"C": -0.25, "D": -0.25, "B": nan}),
        ("wide", JAN_23, {"A": 1.0, "B": 0.75, "C": 0.5, "D": 0.0}),
        ("Z", date(2023, 12, 1), {"C": 0.9}),
        ("Z", date(2024, 1, 20), {"A": 0.1, "B": None, "UNKNOWN": 0.3}),
        ("b", JAN_2024, {"D": 0.2}),
    ),
}


def test_model_selection_requires_half_coverage_and_breaks_ties_by_code_point(run):
    expected = [
        ("12m_avg", 1, 0.25, 0.25, 0.5, -0.5, False),
        ("ensemble:wide", 1, 0.25, 0.0, 0.0, 0.0, False),
        ("outside:narrow", 1, 0.25, 0.0, 0.0, 0.0, False),
        ("outside:Z", 2, 0.5, 0.0625, 0.25, 0.0, True),
        ("outside:b", 2, 0.5, 0.0625, 0.25, 0.25, False),
        ("outside:wide", 4, 1.0, 0.25, 0.5, 0.5, False),
    ]
    assert_matches_tuples(
        run(backtests.backtest_models, **MODEL_COMPARISON_TABLES), expected
    )


def test_expected_returns_use_only_latest_forecasts_of_selected_model(run):
    result_df = run(backtests.selected_expected_returns, **MODEL_COMPARISON_TABLES)
    assert_matches_tuples(result_df, [("A", JAN_2024, "outside:Z", 0.1)])


def test_no_model_is_selected_with_insufficient_coverage(run):
    sparse_tables = MODEL_COMPARISON_TABLES | {
        "outside_forecasts": MODEL_COMPARISON_TABLES["outside_forecasts"][:1]
    }
    assert_matches_tuples(run(backtests.selected_expected_returns, **sparse_tables), [])


def test_best_model_per_stock_considers_only_models_covering_the_stock(run):
    expected = [
        ("A", "ensemble:wide", 1, 3, 0.0),
        ("B", "outside:narrow", 1, 3, 0.0),
        ("C", "outside:Z", 1, 3, 0.0625),
        ("D", "outside:Z", 1, 2, 0.0625),
    ]
    assert_matches_tuples(
        run(backtests.best_model_per_stock, **MODEL_COMPARISON_TABLES), expected
    )


def test_ensemble_requires_both_external_and_baseline_forecasts(run):
    december = date(2020, 12, 1)
    result_df = run(
        backtests.ensemble_forecast,
        stock_returns=make_return_reports({"A": [0.5, 1.5] * 6, "B": [0.0] * 12}),
        outside_forecasts=make_external_forecasts(
            ("m", december, {"A": 7.0, "B": 0.1, "UNKNOWN": 0.2}),
            ("m", date(2020, 12, 31), {"A": 5.0, "B": inf}),
            ("m", date(2020, 11, 1), {"A": 1.0}),
        ),
    )
    expected = [
        ("m", "A", december, 5.0, 4095.0, 2050.0),
        ("m", "A", date(2020, 11, 1), 1.0, None, None),
        ("m", "UNKNOWN", december, 0.2, None, None),
    ]
    assert_matches_tuples(result_df, expected)


def test_tied_forecasts_get_the_same_rank(run):
    result_df = run(
        backtests.monthly_rank_correlation,
        stock_returns=make_january_label_reports({"A": -0.5, "B": 0.0, "C": 0.5}),
        outside_forecasts=make_external_forecasts(
            ("tied", JAN_23, {"A": 0.0, "B": 0.2, "C": 0.2, "UNKNOWN": 9.0}),
            ("flat", JAN_23, {"A": 0.1, "C": 0.1}),
        ),
    )
    expected = [("tied", JAN_23, 3, sqrt(3) / 2, 2 / 3), ("flat", JAN_23, 2, None, 0.5)]
    assert_matches_tuples(result_df, expected)


def test_deciles_count_unlabelled_forecasts_and_break_ties_by_ticker(run):
    result_df = run(
        backtests.forecast_decile_returns,
        stock_returns=make_january_label_reports({"B": 0.5, "a": 0.25}),
        outside_forecasts=make_external_forecasts(
            ("m", JAN_23, {"a": 0.1, "B": 0.1, "X": 0.0, "Y": nan})
        ),
    )
    expected = [(1, 1, 0.0, 0, None), (4, 1, 0.1, 1, 0.5), (7, 1, 0.1, 1, 0.25)]
    assert_matches_tuples(result_df, [("m", JAN_23, *decile) for decile in expected])


def test_stock_is_flagged_new_if_absent_from_previous_month_top_list(run):
    tied_forecasts = {f"S{n:02d}": 0.1 for n in range(21)}
    forecasts = make_external_forecasts(
        ("m", JAN, tied_forecasts),
        ("m", FEB, {"S19": 1, "S20": 2}),
        ("m", APR, {"S19": 1}),
    )
    result_df = run(backtests.top_expected_returns, outside_forecasts=forecasts)
    expected = [
        ("m", JAN, 20, "S19", 0.1, True),
        ("m", FEB, 1, "S20", 2.0, True),
        ("m", FEB, 2, "S19", 1.0, False),
        ("m", APR, 1, "S19", 1.0, True),
    ]
    assert_matches_tuples(result_df.filter("stock >= 'S19'"), expected)


def test_point_in_time_features_use_only_reports_before_the_15th(run):
    reports = make_return_reports({"A": [0.0, 0.0, 0.0]}, date(2022, 10, 1)) + [
        (10, "A", JAN_23, 0.3, utc_datetime(2023, 2, 14, 23, 59, 59)),
        (11, "A", date(2023, 1, 31), 0.6, utc_datetime(2023, 2, 15)),
        (12, "A", FEB_23, 0.9, utc_datetime(2023, 3, 15)),
    ]
    result_df = run(features.point_in_time_features, stock_returns=reports).filter(
        "month(date) <= 3"
    )
    expected = [(JAN_23, 0.3, 0.0), (FEB_23, None, 0.2), (MAR_23, None, 0.5)]
    assert_matches_tuples(result_df.select("date", "target_today", "mean_3"), expected)


def test_leakage_audit_flags_test_period_overlap_and_late_reports(run):
    reports = make_return_reports(
        {"A": [0.0] * 13, "B": [0.0] * 13}, date(2022, 1, 1)
    ) + [
        (50, "A", date(2022, 8, 1), 0.1, utc_datetime(2023, 2, 15)),
        (51, "B", date(2022, 2, 1), 0.1, utc_datetime(2023, 2, 14, 23)),
    ]
    expected = [(6, False, 2, 0), (12, False, 2, 1), (24, True, 0, 0)]
    result_df = run(datasets.split_leakage_audit, stock_returns=reports)
    assert_matches_tuples(result_df.drop("date"), expected)


def config(config_id: int, **overrides) -> tuple:
    defaults = {
        "train_start": date(2020, 3, 31),
        "test_start": date(2020, 6, 30),
        "forecast_date": date(2020, 8, 1),
        "horizon": 2,
        "windows": [1, 2, 2],
        "aggregations": ["mean", "mean", "rank"],
        "lags": [2, 2, 3],
    }
    return (config_id, *(defaults | overrides).values())


def test_config_validation_statuses_and_precedence(run):
    invalid_cases = [
        ("bad_horizon", {"horizon": 0, "test_start": None}),
        ("bad_horizon", {"horizon": None}),
        ("missing_date", {"forecast_date": None, "windows": []}),
        ("bad_windows", {"windows": [], "lags": [0]}),
        ("bad_windows", {"windows": [3, None]}),
        ("bad_lags", {"lags": [None], "aggregations": ["Mean"]}),
        ("bad_aggregation", {"aggregations": ["Mean"], "horizon": 3}),
        ("empty_train", {"horizon": 3, "forecast_date": JAN}),
        ("empty_train", {"horizon": 2**31 - 1}),
        ("empty_test", {"forecast_date": date(2020, 7, 29)}),
    ]
    configs = [config(n, **overrides) for n, (_, overrides) in enumerate(invalid_cases)]
    configs += [config(20), config(21, windows=[1], aggregations=None, lags=None)]
    configs += [config(22, windows=[24_230]), config(23, windows=[2**31 - 1])]
    end_dates = (date(2020, 4, 30), date(2020, 7, 1))
    expected = [
        (n, status, None, None, None, None)
        for n, (status, _) in enumerate(invalid_cases)
    ] + [
        (20, "ok", date(2020, 1, 31), *end_dates, 8),
        (21, "ok", date(2020, 2, 29), *end_dates, 2),
        (22, "ok", date(1, 1, 31), *end_dates, 6),
        (23, "ok", None, *end_dates, 6),
    ]
    assert_matches_tuples(run(datasets.config_bounds, run_configs=configs), expected)


def test_split_zones_respect_day_of_month_in_bounds(run):
    reports = make_return_reports({"A": [0.1] * 8, "B": [0.1, 0.1, 0.1, None]})
    result_df = run(
        datasets.split_zones,
        stock_returns=reports,
        run_configs=[config(1), config(2, horizon=0)],
    )
    zones = ["pre", "warmup", "warmup", "train", "gap", "gap", "test", "post"]
    zone_counts = zip(zones, [2, 2, 2, 1, 1, 1, 1, 1], [2, 1, 1, 1, 1, 1, 0, 0])
    assert_matches_tuples(
        result_df, [(1, month(n), *row) for n, row in enumerate(zone_counts)]
    )


@pytest.mark.parametrize("n_configs", [0, 50])
def test_all_feature_configs_are_profiled_in_a_single_scan(run, n_configs):
    configs = [
        config(n, windows=[1], aggregations=None, lags=None) for n in range(n_configs)
    ]
    reports = make_return_reports({"A": [0.25, None, 1.0]})
    result_df = run(
        features.configured_features, stock_returns=reports, run_configs=configs
    )
    profiles = [("target_today", 2, 0.25, 1.0, 0.625), ("trend_1", 1, 0.75, 0.75, 0.75)]
    assert_matches_tuples(
        result_df, [(n, *profile) for n in range(n_configs) for profile in profiles]
    )
    assert "Union" not in result_df._jdf.queryExecution().toString()


def test_model_inputs_encode_tickers_and_preserve_feature_order(run):
    reports = make_return_reports(
        {"a": [0.1, 0.2, 0.3, 0.5], "B": [None], "É": [None]}, date(2022, 10, 1)
    )
    result_df = run(datasets.model_inputs, stock_returns=reports)
    feature_values = [0.5, None, 0.2, 0.1, 0.3, 0.1] + [None] * 16
    stocks = [
        ("B", 0, [None] * 22, 22),
        ("a", 1, feature_values, 17),
        ("É", 2, [None] * 22, 22),
    ]
    expected = [
        (split, ticker, JAN_23, *rest, None)
        for split in ("test", "forecast")
        for ticker, *rest in stocks
    ]
    assert_matches_tuples(result_df, expected)


def test_missing_labels_are_classified_as_gap_or_future(run):
    reports = make_return_reports({"A": [0.5] * 14, "B": [0.5, None] + [0.25] * 12})
    result_df = run(returns.unlabelled_rows, stock_returns=reports)
    expected = [
        ("B", JAN, 0.5, "gap", 11, False),
        ("A", MAR, 0.5, "future", 11, False),
        ("B", MAR, 0.25, "future", 11, False),
        ("A", month(13), 0.5, "future", 0, True),
        ("B", month(13), 0.25, "future", 0, True),
    ]
    assert_matches_tuples(result_df.filter("n_known IN (0, 11)"), expected)
    assert result_df.count() == 25


def test_return_gaps_are_classified_as_leading_inner_trailing_or_all(run):
    series = {"A": [None, 0.1, nan, inf, 0.1], "B": [None], "C": [0.0] * 6}
    expected = [
        ("A", JAN, JAN, 1, "leading"),
        ("A", MAR, APR, 2, "inner"),
        ("A", JUN, JUN, 1, "trailing"),
        ("B", JAN, JUN, 6, "all"),
    ]
    assert_matches_tuples(
        run(returns.return_gaps, stock_returns=make_return_reports(series)), expected
    )


def test_ticker_is_trainable_only_with_all_96_returns(run):
    start = date(2015, 1, 1)
    month_offsets = {"FULL": range(97), "LATE": range(1, 97), "HOLES": (0, 1, 4)}
    bars = [
        make_price_bar(n, s, utc_midnight(month(n, start)), 1.0)
        for s, offsets in month_offsets.items()
        for n in offsets
    ]
    universe = [
        (s, None, None, None) for s in ("FULL", "FULL", "LATE", "HOLES", "full", None)
    ]
    expected = [
        ("FULL", 2, 97, 96, date(2015, 2, 1), JAN_23, 0, True),
        ("LATE", 1, 96, 95, date(2015, 3, 1), JAN_23, 0, False),
        ("HOLES", 1, 3, 2, date(2015, 2, 1), date(2015, 5, 1), 2, False),
        ("full", 1, 0, 0, None, None, 0, False),
    ]
    assert_matches_tuples(
        run(prices.universe_coverage, price_bars=bars, universe=universe), expected
    )


def test_total_returns_include_dividends_and_both_return_types_are_split_adjusted(run):
    closes = {
        JAN: 7,
        date(2020, 1, 31): 100,
        date(2020, 2, 28): 90,
        APR: 54,
        date(2020, 4, 2): 0,
    }
    quotes = [
        (n, "A", day, None, None, None, closes[day], 1) for n, day in enumerate(closes)
    ]
    actions = [(1, "A", FEB, "dividend", 20), (2, "A", MAR, "split", 2)]
    result_df = run(
        prices.total_returns_from_daily, daily_quotes=quotes, corporate_actions=actions
    )
    expected = [
        (JAN, None, None),
        (FEB, 0.125, -0.1),
        (MAR, None, None),
        (APR, 0.2, 0.2),
    ]
    assert_matches_tuples(result_df.drop("stock"), expected)


def test_sheet_merge_fills_missing_returns_without_overwriting(run):
    sheet_lines = [
        (1, 1, "Date,A,B"),
        (1, 2, "2020-01-31,0.9,0.7"),
        (1, 3, "2020-02-01,0.105,"),
        (2, 1, "Date,A,A,B"),
        (2, 2, "2020-01-01,0.2,0.3,#N/A"),
        (2, 3, "2020-03-01 00:00:00+01:00,0.4,,"),
    ]
    reports = make_return_reports({"A": [0.1, 0.1, None, 0.1]})
    expected = [
        ("A", JAN, 0.1, "supplier", 0.3, True),
        ("A", FEB, 0.1, "supplier", 0.105, False),
        ("A", MAR, 0.4, "sheet", 0.4, False),
        ("A", APR, 0.1, "supplier", None, False),
        ("B", JAN, 0.7, "sheet", 0.7, False),
    ]
    result_df = run(
        refreshes.merge_sheets_into_returns,
        stock_returns=reports,
        return_sheets=sheet_lines,
    )
    assert_matches_tuples(result_df, expected)


def test_label_blockers_count_total_and_solely_blocked_months(run):
    series = {
        "A": [0.0] * 16,
        "B": [0.0, None] + [0.0] * 14,
        "C": [0.0] * 3 + [None] + [0.0] * 12,
    }
    members = [
        (1, 1, "A"),
        (1, 2, "B"),
        (1, 3, "C"),
        (1, 4, "C"),
        (1, 5, "UNKNOWN"),
        (2, 1, "B"),
    ]
    result_df = run(
        portfolios.label_blockers,
        stock_returns=make_return_reports(series),
        portfolio_members=members,
    )
    expected = [
        (1, "A", 1, 0, 0),
        (1, "B", 1, 1, 0),
        (1, "C", 1, 3, 2),
        (2, "B", 3, 1, 1),
    ]
    assert_matches_tuples(result_df, expected)


def test_pairwise_covariance_uses_overlapping_months(run):
    series = {
        "A": [1.0, 2.0, 3.0, 9.0],
        "B": [1.0, 3.0, 2.0],
        "C": [0.1] * 4,
        "D": [None] * 3 + [1.0],
    }
    holdings = {1: "AB", 2: "BAA", 3: "AC", 4: "AD"}
    members = [
        (portfolio_id, 1, stock)
        for portfolio_id, stocks in holdings.items()
        for stock in stocks
    ]
    result_df = run(
        portfolios.pairwise_covariance,
        stock_returns=make_return_reports(series),
        portfolio_members=members,
    )
    expected = [
        ("A", "B", 2, 3, 0.5, 0.5),
        ("A", "C", 1, 4, 0.0, None),
        ("A", "D", 1, 1, None, None),
    ]
    assert_matches_tuples(result_df, expected)


def test_return_matrix_spans_member_history_and_preserves_member_order(run):
    series = {
        "A": [None, 0.1],
        "B": [None] * 3 + [0.2],
        "a": [None],
        "OTHER": [0.0] * 6,
    }
    members = [
        (1, 5, "a"),
        (1, 5, "A"),
        (1, 9, "B"),
        (1, 2, "B"),
        (1, 1, "UNKNOWN"),
        (2, 1, "a"),
    ]
    reports = make_return_reports(series)
    result_df = run(
        portfolios.portfolio_return_matrix,
        stock_returns=reports,
        portfolio_members=members,
    )
    returns_by_month = {FEB: [None, 0.1, None], MAR: [None] * 3, APR: [0.2, None, None]}
    assert_matches_tuples(
        result_df,
        [(1, day, ["B", "A", "a"], rets) for day, rets in returns_by_month.items()],
    )


def compute_relative_features(spark, data_dir: str):
    return features.market_relative_features(spark, data_dir, 2, 2).filter(
        "month(date) = 2"
    )


def test_computes_market_relative_features(run):
    result_df = run(
        compute_relative_features,
        stock_returns=make_return_reports({"A": [0.0, 0.3], "B": [0.0, 0.1]}),
    )
    assert_matches_tuples(
        result_df, [("A", FEB, 0.1, 1.5, sqrt(0.5)), ("B", FEB, -0.1, 0.5, -sqrt(0.5))]
    )


def test_beta_is_null_when_market_return_is_constant_within_tolerance(run):
    reports = make_return_reports({"A": [0.1, 0.3], "B": [0.2, 0.0]})
    assert collect_column(
        run(compute_relative_features, stock_returns=reports), "beta"
    ) == [None, None]


@pytest.mark.parametrize("n_later", [0, 1, 3])
def test_backtest_compares_predicted_and_realised_volatility_at_constant_weights(
    run, n_later
):
    # Uncorrelated with a 1:4 variance ratio, so the minimum-variance weights are 0.8 and 0.2.
    series = {
        "A": [0.1, -0.1] * 12 + [0.1, None, -0.1][:n_later],
        "B": [0.2, 0.2, -0.2, -0.2] * 6 + [0.3, 0.3, 0.3][:n_later],
        "FLAT": [0.0] * 24,
    }
    members = [(1, 1, "A"), (1, 2, "B"), (2, 1, "B"), (3, 1, "FLAT")]
    reports = make_return_reports(series, FEB)
    result_df = run(
        portfolios.covariance_backtest, stock_returns=reports, portfolio_members=members
    )

    def compute_expected_metrics(variance: float, realised_std: float) -> tuple:
        predicted = sqrt(12 * variance * 24 / 23)
        realised = sqrt(12) * realised_std
        return (
            (predicted, realised, realised / predicted)
            if n_later > 1
            else (predicted, None, None)
        )

    expected = [
        (
            1,
            "minimum_variance",
            n_later,
            n_later // 3,
            *compute_expected_metrics(0.008, 0.08),
        ),
        (1, "equal", n_later, n_later // 3, *compute_expected_metrics(0.0125, 0.05)),
        (2, "minimum_variance", n_later, 0, *compute_expected_metrics(0.04, 0)),
        (2, "equal", n_later, 0, *compute_expected_metrics(0.04, 0)),
    ]
    assert_matches_tuples(result_df, expected)


def test_minimum_variance_raises_if_worse_than_equal_weights(monkeypatch):
    monkeypatch.setattr(np.linalg, "solve", lambda *_: np.array([0.9, 0.1]))
    with pytest.raises(ArithmeticError, match="not optimal"):
        next(solvers.minimum_variance(solvers.Market(np.zeros(2), np.eye(2), 0.0)))
