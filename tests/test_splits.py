"""Tests for run date ranges, train/test/forecast splits and cross-validation folds."""

from dataclasses import replace
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.builders import month, make_panel
from yearahead.config import DEFAULTS, RunConfig
from yearahead.functions.months import MonthRange, shift_months
from yearahead.operators.splits import build_splits, expanding_folds

FIRST = date(2010, 1, 1)
CONFIG = RunConfig(
    train_start=date(2012, 1, 1),
    train_end=date(2015, 12, 1),
    test_start=date(2017, 1, 1),
    test_end=date(2017, 12, 1),
)


@pytest.fixture(scope="module", params=["stock", "panel"])
def sets(spark, request):
    """Return the splits for two stocks with full ten-year histories as pandas DataFrames."""
    returns = np.random.default_rng(42).normal(0.01, 0.05, (2, 120))
    panel = make_panel(spark, dict(zip("AB", returns)), FIRST)
    splits = build_splits(panel, replace(CONFIG, label_scope=request.param))
    return {name: df.toPandas() for name, df in splits._asdict().items()}


@pytest.mark.parametrize(
    "name, offsets",
    [("train", range(24, 72)), ("test", range(84, 96)), ("forecast", [119])],
)
def test_each_split_has_one_row_per_stock_and_month(sets, name, offsets):
    expected = [(stock, month(offset, FIRST)) for stock in "AB" for offset in offsets]
    assert sorted(zip(sets[name].stock, sets[name].date)) == expected


def test_splits_have_disjoint_months(sets):
    for left, right in combinations(sets.values(), 2):
        assert set(left.date).isdisjoint(right.date)


def test_only_train_and_test_have_labels(sets):
    assert list(sets["forecast"]) == ["stock", "date", *CONFIG.features.names]
    for name in ("train", "test"):
        assert list(sets[name]) == [*sets["forecast"], "target"]
        assert sets[name].target.notna().all()


def test_delisted_stock_is_forecast_from_last_panel_month(spark):
    panel = make_panel(spark, {"A": [0.1] * 5, "B": [0.1] * 2})
    row = build_splits(panel, DEFAULTS).forecast.where("stock = 'B'").first()
    assert (row.date, row.target_today) == (month(4), None)


def test_last_month_within_test_period_is_in_test_and_forecast_splits(spark):
    splits = build_splits(
        make_panel(spark, {"A": [0.1] * 2}, date(2023, 1, 1)), DEFAULTS
    )
    assert [df.count() for df in splits] == [0, 2, 1]


def test_default_date_ranges():
    assert DEFAULTS.data_start == date(2014, 1, 1)
    assert DEFAULTS.train == MonthRange(date(2015, 1, 1), date(2022, 1, 1))
    assert DEFAULTS.test == MonthRange(date(2023, 1, 1), date(2023, 12, 1))
    assert replace(DEFAULTS, horizon=24).train.last == date(2021, 1, 1)


def test_mid_month_bounds_include_only_months_starting_in_range():
    config = RunConfig(
        date(2016, 3, 15), date(2024, 5, 31), date(2025, 7, 31), horizon=3
    )
    assert config.train == MonthRange(date(2016, 4, 1), date(2024, 2, 1))
    assert config.test == MonthRange(date(2024, 6, 1), date(2025, 6, 1))


def test_month_arithmetic():
    spring = MonthRange(month(2), month(4))
    summer = MonthRange(month(5), month(7))
    assert shift_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert list(spring) == [month(2), month(3), month(4)]
    assert len(spring | summer) == 6
    assert not (spring & summer).padded(12, 12)
    assert (spring & summer) | summer == summer


def test_expanding_folds_validate_on_subsequent_equal_length_windows():
    folds = expanding_folds(DEFAULTS.train)
    assert [(len(fold.fit), len(fold.validate)) for fold in folds] == [
        (22, 21),
        (43, 21),
        (64, 21),
    ]
    assert all(shift_months(fold.fit.last, 1) == fold.validate.first for fold in folds)


def test_gap_of_horizon_minus_one_prevents_label_overlap():
    for fold in expanding_folds(DEFAULTS.train, gap=11):
        last_label_month = shift_months(fold.fit.last, 12)
        assert shift_months(last_label_month, 1) == shift_months(fold.validate.first, 1)
