"""Tests for rolling features: hand-computed examples, pandas parity and look-ahead leakage."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import collect_column, month, make_panel
from tests.compare import assert_same_rows
from yearahead.config import FeatureSpec
from yearahead.functions.custom import max_drawdown
from yearahead.functions.months import MonthRange
from yearahead.functions.past_window import AGGREGATION_NAMES
from yearahead.operators.features import features

RETURNS = st.one_of(
    st.none(), st.sampled_from([0.0, -1.0, 0.1]), st.floats(-2, 2, width=16)
)


def test_default_feature_names_and_order():
    names = FeatureSpec().names
    assert len(names) == 22
    assert names[:4] == ["target_today", "trend_3", "mean_3", "min_3"]
    assert names[-2:] == ["autocorr_12_lag_1", "autocorr_12_lag_3"]
    assert FeatureSpec().lookback == 15


def test_skips_lags_larger_than_window():
    assert FeatureSpec([3], [], [3, 4]).names == [
        "target_today",
        "trend_3",
        "autocorr_3_lag_3",
    ]
    assert FeatureSpec([3, 3], None, None).names == ["target_today", "trend_3"]


@pytest.mark.parametrize(
    "changes",
    [
        {"aggregations": ["Mean"]},
        {"aggregations": [lambda window: 1, lambda window: 2]},
        {"windows": []},
        {"windows": [0]},
        {"lags": [-1]},
    ],
)
def test_rejects_invalid_feature_spec(changes):
    with pytest.raises(ValueError):
        FeatureSpec(**changes)


def test_windows_exclude_current_month_and_trend_spans_extra_month(spark):
    panel = make_panel(spark, {"A": [0.01, 0.02, 0.04, 0.06, 0.10]})
    last_row = features(panel, FeatureSpec([3], lags=None), panel.last_month).first()
    assert list(last_row)[2:] == pytest.approx([0.10, 0.09, 0.04, 0.02, 0.06, 0.02])


def test_autocorrelation_requires_window_plus_lag_history(spark):
    features_df = features(
        make_panel(spark, {"A": [0.1, -0.1, 0.1, -0.1, 0.3]}), FeatureSpec([3], [], [1])
    )
    assert collect_column(features_df, "autocorr_3_lag_1") == pytest.approx(
        [None] * 4 + [-1]
    )


def test_constant_window_has_zero_variance_and_null_autocorrelation(spark):
    spec = FeatureSpec([4], ["std", "var", "skew", "kurt", "rank"], [1])
    panel = make_panel(spark, {"A": [0.1] * 6})
    assert list(features(panel, spec, panel.last_month).first())[3:] == [
        0,
        0,
        0,
        0,
        -3,
        2.5,
        None,
    ]


def test_named_aggregations_match_pandas(spark):
    returns = pd.Series(np.random.default_rng(0).normal(0, 0.05, 110))
    returns[[20, 41]], returns[31] = np.nan, returns[28]
    spec = FeatureSpec([4, 7, 50], AGGREGATION_NAMES, [2])
    actual = (
        features(make_panel(spark, {"A": returns}), spec).orderBy("date").toPandas()
    )
    for window in spec.windows:
        rolling = returns.shift().rolling(window)
        expected = {
            f"{name}_{window}": getattr(rolling, name)() for name in AGGREGATION_NAMES
        }
        expected[f"autocorr_{window}_lag_2"] = rolling.corr(returns.shift(3))
        for name, values in expected.items():
            np.testing.assert_allclose(actual[name], values, atol=1e-9, err_msg=name)


def test_custom_aggregation_receives_only_complete_windows_in_date_order(spark):
    def change(window: pd.Series) -> float:
        assert len(window) == 2 and window.notna().all()
        return window.iloc[-1] - window.iloc[0]

    panel = make_panel(spark, {"A": [1, 3, None, 8, 4, 0]})
    features_df = features(
        panel, FeatureSpec([2], [change, lambda window: np.inf], None)
    )
    assert collect_column(features_df, "change_2") == [None, None, 2, None, None, -4]
    assert collect_column(features_df, "<lambda>_2") == [None] * 6


def test_custom_aggregation_receives_long_windows_in_date_order(spark):
    def oldest(window: pd.Series) -> float:
        return window.iloc[0]

    features_df = features(
        make_panel(spark, {"A": range(52)}), FeatureSpec([50], [oldest], None)
    )
    assert collect_column(features_df, "oldest_50") == [None] * 50 + [0, 1]


def test_max_drawdown_treats_initial_value_as_peak():
    windows = np.array([[-0.5, 0.5, 0.1], [1.0, -0.25, 0.0], [0.1, 0.0, 0.2]])
    assert max_drawdown(windows).tolist() == [0.5, 0.25, 0]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(RETURNS, min_size=12, max_size=12), min_size=4, max_size=8))
def test_features_have_no_lookahead_leakage_or_nans(spark, histories):
    spec = FeatureSpec([1, 3], lags=[1])
    early_months = MonthRange(month(0), month(7))
    original = {f"S{n}": history for n, history in enumerate(histories)}
    modified = {stock: history[:8] + [0.77] * 4 for stock, history in original.items()}
    assert_same_rows(
        features(make_panel(spark, original), spec).where(early_months.covers()),
        features(make_panel(spark, modified), spec).where(early_months.covers()),
    )


def test_month_range_features_match_full_history_features(spark):
    returns = np.random.default_rng(1).normal(size=40)
    panel = make_panel(spark, {"A": returns, "DELISTED": returns[:3]})
    spec = FeatureSpec(aggregations=["mean", "count"])
    months = MonthRange(month(30), month(33))
    expected = features(panel, spec).where(
        col("date").between(months.first, months.last)
    )
    assert_same_rows(features(panel, spec, months), expected)
