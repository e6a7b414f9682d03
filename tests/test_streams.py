"""Tests for streaming queries with failures, restarts and out-of-order input files."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from yearahead.models.forecast import train_model
from yearahead.plans import streams
from yearahead.plans.inputs import build_train_set
from yearahead.plans.sql import get_statement
from yearahead.sources.tables import read_table


def fail_after_second_batch(process_batch):
    """Wrap ``process_batch`` to fail after writing the second batch but before it is committed."""
    results = []

    def process_then_fail(batch_df):
        results.append(process_batch(batch_df))
        if len(results) == 2:
            raise InterruptedError

    return process_then_fail


def assert_daily_totals(totals_df, data_dir: str) -> None:
    actual = totals_df.toArrow()
    expected = run_sql(get_statement("daily_feed_totals"), data_dir)
    assert_same_rows(
        actual.drop_columns("approx_stocks"), expected.drop_columns("n_stocks")
    )
    approx_counts = actual.sort_by("fetch_day")["approx_stocks"].to_numpy()
    exact_counts = expected.sort_by("fetch_day")["n_stocks"].to_numpy()
    assert (
        np.abs(approx_counts - exact_counts) <= np.maximum(2, 0.05 * exact_counts)
    ).all()


def test_feed_monitor_matches_batch_daily_totals(spark, small_dir):
    assert_daily_totals(streams.stream_feed_monitor(spark, small_dir), small_dir)
