"""Tests for ranking, pair generation and approximate quantiles against brute-force results."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from tests.builders import collect_column, collect_sorted_tuples
from tests.compare import run_reference_query, load_wide_returns
from yearahead.operators import diagnostics
from yearahead.operators.pairs import (
    STOCKS_PER_BLOCK,
    blocked_self_join,
    with_group_size,
)
from yearahead.operators.ranking import mean_ranks, with_position
from yearahead.plans.features import feature_bin_edges
from yearahead.plans.returns import OUTLIER_QUANTILES, monthly_return_quantiles
from yearahead.session import small_table


def assert_near_quantile(values: pd.Series, estimate: float, quantile: float) -> None:
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.002) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.002) * len(values) - 1


def test_monthly_quantiles_are_within_rank_error(spark, data_dir):
    returns = load_wide_returns(data_dir)
    rows = monthly_return_quantiles(spark, data_dir).collect()
    assert sorted(row.date for row in rows) == list(returns.index)
    for row in rows:
        values = returns.loc[row.date].dropna()
        assert row.n_returns == len(values)
        for name, quantile in OUTLIER_QUANTILES.items():
            if values.empty:
                assert row[name] is None
            else:
                assert_near_quantile(values, row[name], quantile)


def test_bin_edges_are_within_rank_error(spark, data_dir):
    train = run_reference_query("train_test_forecast_sets", data_dir).query(
        "split == 'train'"
    )
    rows = feature_bin_edges(spark, data_dir).collect()
    assert len(rows) == 22 * 19
    for row in rows:
        values = train[row.feature].dropna()
        assert row.n_values == len(values)
        assert_near_quantile(values, row.edge, row.edge_no / 20)


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(1000).select((col("id") % 10 == 0).alias("rare"), "id")
    numbered_df = with_position(df, ["rare"], ["id"])
    assert collect_column(numbered_df, "position", "rare", "id") == [
        *range(900),
        *range(100),
    ]
    assert collect_sorted_tuples(numbered_df.select("total").distinct(), "total") == [
        (100,),
        (900,),
    ]


def test_tied_values_get_mean_rank(spark):
    values = pd.Series(np.random.default_rng(0).integers(0, 40, 300)).clip(upper=25)
    df = small_table(spark, [(value,) for value in values], "value bigint")
    expected = sorted(set(zip(values, values.rank())))
    assert (
        collect_sorted_tuples(mean_ranks(df, [], "value"), "value", "rank") == expected
    )


def test_blocked_self_join_returns_each_pair_in_large_group_once(spark):
    stocks = [f"S{n:03d}" for n in range(3 * STOCKS_PER_BLOCK)]
    members = [(1, stock) for stock in stocks] + [(2, "S000")]
    df = with_group_size(small_table(spark, members, "club int, stock string"), "club")
    pairs_df = blocked_self_join(df, "club").selectExpr(
        "a.stock AS one", "b.stock AS other"
    )
    assert collect_sorted_tuples(pairs_df, "one", "other") == list(
        combinations(stocks, 2)
    )


def test_ks_statistic_is_exact_across_orders_of_magnitude(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=600) * 10.0 ** rng.integers(-6, 12, 600)
    train = np.sort(values[:400])
    test = np.sort(values[400:])
    ecdfs = [
        np.searchsorted(sample, values, "right") / len(sample)
        for sample in (train, test)
    ]
    rows = [("train", value) for value in train] + [("test", value) for value in test]
    drift_df = diagnostics.compute_drift(
        small_table(spark, rows, "split string, x double"), ["x"]
    )
    assert np.isclose(drift_df.first().ks, np.abs(ecdfs[0] - ecdfs[1]).max())


def test_undefined_statistics_are_null_for_constant_and_all_null_features(spark):
    df = spark.range(500).selectExpr(
        "IF(id < 400, 'train', 'test') AS split",
        "0.1D AS constant",
        "double(NULL) AS empty",
        "double(id) AS rising",
    )
    feature_cols = ["constant", "empty", "rising"]
    correlations_df = diagnostics.pairwise_correlations(df, feature_cols)
    assert collect_sorted_tuples(correlations_df, "n_rows", "correlation") == [
        (0, None),
        (0, None),
        (500, None),
    ]
    drift_df = diagnostics.compute_drift(df, feature_cols)
    assert collect_column(drift_df, "ks", "feature") == [0, None, 1]
    assert collect_column(drift_df, "mean_shift", "feature")[:2] == [None, None]
