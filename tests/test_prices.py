"""Tests for computing monthly returns from price bars and daily quotes."""

import random
from datetime import date, timedelta
from math import nan

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    START,
    make_price_bar,
    collect_column,
    utc_datetime,
    month,
    make_monthly_bars,
    create_input_df,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows
from yearahead.operators import joins
from yearahead.operators.adjustments import adjust_quotes
from yearahead.operators.prices import PriceHistory, first_return_per_month, scan_bars
from yearahead.operators.time_slices import with_slices


def make_price_history(spark, bars, universe=("A",)):
    return PriceHistory(create_input_df(spark, "price_bars", bars), universe, START)


@pytest.mark.parametrize(
    "closes, returns",
    [
        ([None, 100, None, 110], [None, None, 0, 0.1]),
        ([10, 0, 5], [None, -1, None]),
        ([10, nan, -5], [None, 0, -1.5]),
    ],
)
def test_missing_closes_are_forward_filled_and_return_after_zero_is_null(
    spark, closes, returns
):
    returns_df = make_price_history(spark, make_monthly_bars("A", closes)).bar_returns
    assert collect_column(returns_df, "ret", "ts") == pytest.approx(returns)


def test_return_after_missing_month_spans_gap(spark):
    bars = make_monthly_bars("A", [100, 110, 121])
    panel_df = (
        make_price_history(spark, [bars[0], bars[2]], ["A", "WITHOUT_BARS"])
        .monthly_panel()
        .rows()
    )
    assert collect_column(panel_df, "ret") == pytest.approx(
        [None, None, 0.21, None, None, None]
    )


def test_monthly_return_is_first_non_null_return_without_compounding(spark):
    bars = [
        make_price_bar(day, "A", utc_datetime(2020, 1, day), c)
        for day, c in ((2, 100), (3, 102), (4, 150))
    ]
    assert collect_column(
        make_price_history(spark, bars).monthly_panel().rows(), "ret"
    ) == pytest.approx([0.02])


def test_midnight_bar_with_positive_utc_offset_uses_local_month(spark):
    tz = "Europe/Amsterdam"
    bars = [
        make_price_bar(1, "A", utc_datetime(2019, 12, 31, 23), 100, tz),
        make_price_bar(2, "A", utc_datetime(2020, 1, 31, 23), 150, tz),
    ]
    prices = make_price_history(spark, bars)
    assert collect_sorted_tuples(prices.monthly_panel().known(), "date", "ret") == [
        (month(1), 0.5)
    ]
    assert collect_sorted_tuples(prices.utc_months().dropna(), "date", "shifted") == [
        (month(0), True)
    ]


def test_deduplication_uses_latest_fetched_close_and_timezone(spark):
    year_end_ts = utc_datetime(2019, 12, 31, 23)
    later_ts = utc_datetime(2021, 1, 1)
    bars = [
        make_price_bar(9, "A", year_end_ts, 1, "Europe/Amsterdam"),
        make_price_bar(1, "A", year_end_ts, 2, None, later_ts),
        make_price_bar(2, "A", later_ts, 3, fetched_at=later_ts),
        make_price_bar(3, "A", later_ts, None, fetched_at=later_ts),
    ]
    scanned_df = scan_bars(create_input_df(spark, "price_bars", bars), ["A"], START)
    assert collect_column(scanned_df, "adj_close", "ts") == [None]


def test_universe_without_bars_has_empty_panel(spark):
    assert (
        make_price_history(spark, make_monthly_bars("OTHER", [1, 2]))
        .monthly_panel()
        .rows()
        .count()
        == 0
    )


@pytest.fixture(scope="module")
def bursty_bars(spark):
    """Bars skewed toward one stock, nearly all within one minute, with long runs of null closes."""
    rng = random.Random(3)
    closes = (
        [None] * 150 + [5.0] + [None] * 400 + rng.choices([None, 5.0, 6.0, 0.0], k=450)
    )
    burst_bars = [
        make_price_bar(
            100 + n, "HOT", utc_datetime(2020, 3, 5) + timedelta(milliseconds=n), close
        )
        for n, close in enumerate(closes)
    ]
    monthly_bars = make_monthly_bars("HOT", [None] * 6) + make_monthly_bars(
        "CALM", [1, 1, None, 1, 2], first_id=50
    )
    return create_input_df(spark, "price_bars", burst_bars + monthly_bars)


def test_hot_key_is_split_into_balanced_slices(bursty_bars):
    counts_df = with_slices(bursty_bars, 10).groupBy("stock", "slice").count()
    assert counts_df.agg(F.max("count")).first()[0] <= 120


def test_all_hot_keys_are_sliced_regardless_of_key_count(spark):
    bars_df = spark.range(6000).selectExpr(
        "string(id % 30) AS stock", "timestamp_seconds(id) AS ts"
    )
    counts_df = with_slices(bars_df, 120).groupBy("stock", "slice").count()
    assert counts_df.agg(F.max("count")).first()[0] <= 60


def test_slicing_preserves_returns_and_stale_runs(bursty_bars):
    unsliced, sliced = (
        PriceHistory(bursty_bars, ["HOT", "CALM"], START, n_slices)
        for n_slices in (1, 10)
    )
    assert_same_rows(
        sliced.bar_returns.drop("slice"), unsliced.bar_returns.drop("slice")
    )
    assert_same_rows(sliced.stale_runs(3), unsliced.stale_runs(3))
    assert sliced.stale_runs(3).agg(F.max("n_bars")).first()[0] >= 400


def test_monthly_returns_match_bar_returns_for_hot_and_regular_keys(spark, monkeypatch):
    # Synthetic bars near month boundaries, with revisions, duplicates and invalid values.
    rng = random.Random(5)
    timezones = ["Asia/Tokyo", "America/New_York", "nowhere", None]
    bars = [
        (
            n,
            rng.choice(["HOT"] * 8 + ["A", "B", "C", None]),
            utc_datetime(2020, rng.randint(1, 9), 1)
            + timedelta(hours=rng.choice([-3, 2, 30])),
            rng.choice(timezones),
            rng.choice([None, nan, 0.0, 1.0, 2.0, 3.0, 5.0]),
            1,
            rng.choice([None, utc_datetime(2021, 1, 1), utc_datetime(2021, 1, 2)]),
        )
        for n in range(600)
    ]
    monkeypatch.setattr(joins, "ROWS_PER_KEY", 100)
    prices = make_price_history(spark, bars + bars[:99], ["HOT", "A", "B", "C"])
    expected_df = first_return_per_month(prices.bar_returns).drop("n_bars")
    assert_same_rows(prices.monthly_panel().records, expected_df)


def test_dividends_and_splits_adjust_earlier_closes_only(spark):
    days = [date(2024, 1, day) for day in (4, 5, 8)]
    quotes = [
        (n, "A", days[n], None, None, None, c, 1) for n, c in enumerate([100, 80, 30])
    ]
    actions = [
        (1, "A", date(2024, 1, 6), "dividend", 20),
        (2, "A", days[2], "split", 2),
        (2, "A", days[2], "split", 2),
        (3, "A", date(2024, 1, 9), "split", 10),
        (4, "A", days[1], "dividend", 100),
    ]
    adjusted_df = adjust_quotes(
        create_input_df(spark, "daily_quotes", quotes),
        create_input_df(spark, "corporate_actions", actions),
    )
    assert collect_column(adjusted_df, "adj_close", "trade_date") == pytest.approx(
        [37.5, 30, 30]
    )
