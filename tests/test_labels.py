"""Tests for forward compounded return labels."""

import pytest

from tests.builders import collect_column, month, make_panel, collect_sorted_tuples
from yearahead.config import RunConfig
from yearahead.operators.labels import build_labels, build_labels_by_horizon


def test_label_compounds_only_future_months(spark):
    panel = make_panel(spark, {"A": [None, 0.2, -0.5, 0.1]})
    assert collect_column(build_labels(panel, 2), "target") == pytest.approx(
        [-0.4, -0.45]
    )


def test_total_loss_is_exactly_minus_one_and_larger_losses_are_not_clipped(spark):
    panel = make_panel(spark, {"A": [0, -1, 0.5], "B": [0, -1.5, 1]})
    assert collect_column(build_labels(panel, 2), "target") == [-1, -2]


def test_panel_scope_drops_incomplete_month_for_all_stocks(spark):
    panel = make_panel(spark, {"A": [0.1, 0.25, 0.5], "B": [0.1, None, 0.75]})
    assert build_labels(panel, 1).count() == 3
    assert collect_sorted_tuples(
        build_labels(panel, 1, "panel"), "stock", "date", "target"
    ) == [
        ("A", month(1), 0.5),
        ("B", month(1), 0.75),
    ]


@pytest.mark.parametrize("horizon", [0, -3])
def test_rejects_non_positive_horizon(spark, horizon):
    with pytest.raises(ValueError, match="horizon"):
        build_labels(make_panel(spark, {"A": [0.1]}), horizon)
    with pytest.raises(ValueError, match="horizon"):
        RunConfig(horizon=horizon)


def test_rejects_unknown_label_scope():
    with pytest.raises(ValueError, match="scope"):
        RunConfig(label_scope="sector")


def test_empty_horizon_list_produces_no_labels(spark):
    assert (
        build_labels_by_horizon(make_panel(spark, {"A": [0.1, 0.2]}), []).count() == 0
    )
