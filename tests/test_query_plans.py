"""Tests for the query plan properties that let jobs scale to a large cluster."""

import contextlib
import io
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests import builders
from tests.compare import assert_same_rows
from yearahead import session as sessions
from yearahead.config import DEFAULTS, FeatureSpec, RunConfig
from yearahead.operators import joins
from yearahead.operators.features import with_features
from yearahead.operators.labels import with_target
from yearahead.operators.prices import PriceHistory
from yearahead.plans import backtests, features, portfolios, prices, refreshes, returns
from yearahead.portfolio.covariance import PortfolioRisk
from yearahead.portfolio.members import Holdings, materialize_series
from yearahead.sources.price_files import with_verdicts
from yearahead.sources.tables import read_table, table_path
from yearahead.stores.features import FeatureStore
from yearahead.stores.prices import ReturnStore


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_features_and_label_share_one_shuffle_and_one_sort(spark):
    df = spark.range(9).selectExpr(
        "string(id) stock", "make_date(id, 1, 1) date", "1D ret"
    )
    plan = get_query_plan(with_features(with_target(df, 12), DEFAULTS.features))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "Python" not in plan


def test_scans_push_down_date_filters_and_prune_columns(spark, tiny_dir):
    plan = get_query_plan(features.feature_bin_edges(spark, tiny_dir), "formatted")
    assert (
        "GreaterThanOrEqual(ret_date,2013-10-01), LessThan(ret_date,2022-02-01)" in plan
    )
    plan = get_query_plan(prices.price_scan(spark, tiny_dir), "formatted")
    assert "GreaterThanOrEqual(ts," in plan
    assert not re.search(r"ReadSchema:.*(volume|note)", plan)


def test_deduplication_uses_partial_aggregation_without_sorting(spark, tiny_dir):
    plan = get_query_plan(prices.price_scan(spark, tiny_dir))
    assert "partial_max_by" in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "job", [backtests.top_expected_returns, portfolios.minimum_variance_portfolio]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(job(spark, tiny_dir))
    )


@pytest.fixture
def large_scale(spark):
    """A session configured to plan queries on small tables as if they were cluster-scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture the intermediate DataFrames that jobs checkpoint."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    return checkpointed_dfs


def get_table_scans(substring: str, dfs) -> list[str]:
    plans = (get_query_plan(df, "formatted").split("\n\n") for df in dfs)
    return [
        node
        for nodes in plans
        for node in nodes
        if "ReadSchema" in node and substring in node
    ]


def test_wide_export_pushes_down_ticker_filter_to_every_scan(spark, tiny_dir, steps):
    prices.monthly_returns_wide_csv(spark, tiny_dir)
    scans = get_table_scans("adj_close", steps)
    assert scans and all("In(stock, [" in scan for scan in scans)


def test_portfolio_job_reads_reports_once(spark, tiny_dir, steps):
    result_df = portfolios.tangent_portfolio(spark, tiny_dir)
    assert (
        sum(bool(get_table_scans("reported_at", [df])) for df in [*steps, result_df])
        == 1
    )


def create_skewed_df(session):
    """Create a DataFrame in which 90% of the rows share one ``key``."""
    return session.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS key"
    )


def get_shuffle_sizes(node) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle under an executed plan node."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_sizes(node.executedPlan())
    if not node.nodeName().endswith("QueryStage"):
        children = (node.children().apply(n) for n in range(node.children().size()))
        return [sizes for child in children for sizes in get_shuffle_sizes(child)]
    has_map_stats = (
        node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined()
    )
    stage_sizes = (
        [list(node.mapStats().get().bytesByPartitionId())] if has_map_stats else []
    )
    return stage_sizes + get_shuffle_sizes(node.plan())


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Skewed tables in which one stock has 90% of the bars and one sheet has 90% of the lines."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    skewed_df = create_skewed_df(spark)
    tables = {
        "price_bars": """id AS bar_id; string(key % 500) AS stock; 'UTC' AS tz;
            sin(id) AS adj_close;
            timestamp_seconds(1600000000 + id) AS ts; timestamp_seconds(id) AS fetched_at""",
        "universe": "string(key % 500) AS stock",
        "return_sheets": """key % 500 AS sheet_id; int(id) AS line_no;
            '2020-01-01,' || sin(id) AS line_text""",
    }
    for name, columns in tables.items():
        skewed_df.selectExpr(*columns.split(";")).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize(
    "job",
    [
        prices.price_scan,
        prices.bar_returns,
        prices.monthly_returns,
        refreshes.monthly_returns_refresh,
        returns.return_sheet_audit,
    ],
)
def test_hot_key_does_not_skew_shuffles(
    large_scale, skewed_dir, steps, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1)
    monkeypatch.setattr(sessions, "MAX_BROADCAST_ROWS", 0)
    result_df = job(large_scale, skewed_dir)
    result_df.collect()
    plans = (df._jdf.queryExecution().executedPlan() for df in [*steps, result_df])
    large_shuffles = [
        sizes
        for plan in plans
        for sizes in get_shuffle_sizes(plan)
        if sum(sizes) > 100_000
    ]
    assert large_shuffles and all(
        max(sizes) < 0.55 * sum(sizes) for sizes in large_shuffles
    )


@pytest.mark.parametrize("n_broadcast", [1, 10_000])
def test_skew_aware_join_matches_left_join_without_skew(
    large_scale, monkeypatch, n_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", n_broadcast)
    df = create_skewed_df(large_scale).selectExpr("id", "nullif(key, 10) AS key")
    counts_df = df.groupBy("key").count().filter("key IS NULL OR key != 20")
    joined_df = joins.skew_aware_left_join(
        df, counts_df, "key", weight="count", spread="id"
    )
    counts_by_key = dict(counts_df.collect())
    assert sorted(joined_df.collect()) == [
        (*row, counts_by_key.get(row.key)) for row in df.collect()
    ]
    sizes = get_shuffle_sizes(joined_df._jdf.queryExecution().executedPlan())
    assert all(max(task_bytes) < 0.2 * sum(task_bytes) for task_bytes in sizes)


def test_salted_join_matches_inner_join_without_skew(large_scale):
    df = create_skewed_df(large_scale)
    lookup_df = large_scale.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(df, lookup_df, "key", spread="id")
    assert sorted(joined_df.collect()) == sorted(lookup_df.join(df, "key").collect())
    sizes = get_shuffle_sizes(joined_df._jdf.queryExecution().executedPlan())
    assert all(max(task_bytes) < 0.4 * sum(task_bytes) for task_bytes in sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_widely_held_stock_does_not_skew_joins(large_scale, how):
    large_scale.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    members_df = create_skewed_df(large_scale).selectExpr(
        "string(key) stock", "id portfolio_id", "1 slot"
    )
    stocks_df = large_scale.range(20_000).selectExpr("string(id) stock", "sin(id) ret")
    series_df = materialize_series(
        stocks_df.selectExpr("*", "DATE'2020-01-01' date"), "ret"
    )
    holdings = Holdings(members_df)
    forecasts_df = stocks_df.filter("ret >= 0")
    joined_df = holdings.attach(holdings.known_to(series_df), forecasts_df, how=how)
    expected_df = members_df.join(series_df, "stock").join(forecasts_df, "stock", how)
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())
    sizes = get_shuffle_sizes(joined_df._jdf.queryExecution().executedPlan())
    assert sizes and all(
        max(task_bytes) < 0.3 * sum(task_bytes) for task_bytes in sizes
    )


@pytest.mark.parametrize(
    "job",
    [
        portfolios.pairwise_covariance,
        portfolios.label_blockers,
        portfolios.covariance_backtest,
        portfolios.rebalanced_portfolio_backtest,
    ],
)
def test_salting_widely_held_stocks_preserves_results(
    spark, tiny_dir, monkeypatch, job
):
    unsalted_df = job(spark, tiny_dir)
    monkeypatch.setattr(joins, "ROWS_PER_KEY", 2)
    assert_same_rows(job(spark, tiny_dir), unsalted_df)


def total_shuffle_bytes(df) -> int:
    df.collect()
    return sum(map(sum, get_shuffle_sizes(df._jdf.queryExecution().executedPlan())))


def test_returns_are_shuffled_once_across_portfolio_optimizations(spark):
    rng = np.random.default_rng(0)
    panel = builders.make_panel(
        spark, {str(n): rng.normal(size=80) for n in range(100)}
    )
    members_df = spark.range(100).selectExpr(
        "id % 20 AS portfolio_id", "1 slot", "string(id) stock"
    )
    risk = PortfolioRisk(members_df, panel, panel.months)

    def build_problems(n_cases: int):
        assets_df = risk.assets.selectExpr(
            "*", "0D mu", f"explode(sequence(1, {n_cases})) AS number"
        )
        return risk.problems(assets_df, ["portfolio_id", "number"])

    assert total_shuffle_bytes(build_problems(12)) < 2 * total_shuffle_bytes(
        build_problems(1)
    )


def test_semi_join_with_large_key_list_avoids_shuffle(large_scale, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1)
    df = large_scale.range(20_000).selectExpr("nullif(id % 50, 7) AS key", "id")
    keys_df = large_scale.range(3, 90).toDF("key")
    filtered_df = joins.skew_aware_semi_join(df, keys_df, "key", spread="id")
    assert total_shuffle_bytes(filtered_df) == 0
    assert sorted(filtered_df.collect()) == sorted(df.join(keys_df, "key").collect())


def test_feature_store_writes_features_without_shuffling_them(
    spark, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, *args, **options):
        plans.append(get_query_plan(writer._df, "formatted"))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store = FeatureStore(
        spark, str(tmp_path), RunConfig(features=FeatureSpec([1], [], []))
    )
    reports = [
        *builders.make_return_reports({"A": [0.5, 0.0, 1.5]}),
        builders.make_return_report(9, "LATE", 2, 0.1),
    ]
    written_df = store.apply(builders.create_input_df(spark, "stock_returns", reports))
    assert builders.collect_column(written_df, "date") == 2 * [
        builders.month(n) for n in range(3)
    ]
    assert builders.collect_column(written_df, "trend_1") == [
        None,
        None,
        1.0,
        None,
        None,
        None,
    ]
    nodes = [node for plan in plans for node in plan.split("\n\n") if "trend_1" in node]
    assert nodes and not any("Exchange" in node for node in nodes)


def test_bars_are_validated_once_for_both_outputs(large_scale):
    first, second = (
        builders.make_price_bar(n, "A", builders.utc_datetime(2020, 1, 1), 1.0)
        for n in (1, 2)
    )
    bars_df = builders.create_input_df(
        large_scale, "price_bars", [first, second, second]
    )
    validated_df = with_verdicts(bars_df.selectExpr("*", "string(NULL) AS raw_line"))
    verdicts = builders.collect_sorted_tuples(validated_df, "bar_id", "verdict")
    assert verdicts == [(1, "superseded"), (2, "ok"), (2, "repeat")]
    assert total_shuffle_bytes(validated_df.filter("verdict = 'ok'")) == 0


def test_monthly_returns_use_one_shuffle_without_hot_keys(large_scale, steps):
    bars_df = large_scale.range(20_000, numPartitions=2).selectExpr(
        "id AS bar_id",
        "string(id % 100) AS stock",
        "timestamp_seconds(1600000000 + id * 30000) AS ts",
        "'UTC' AS tz",
        "2 + sin(id) AS adj_close",
        "timestamp_seconds(id) AS fetched_at",
    )
    panel = PriceHistory(
        bars_df, [str(n) for n in range(100)], builders.START
    ).monthly_panel()
    plans = (df._jdf.queryExecution().executedPlan() for df in steps)
    assert (
        sum(sum(sizes) > 100_000 for plan in plans for sizes in get_shuffle_sizes(plan))
        == 1
    )
    assert panel.known().count() == 19_900


def test_return_store_reads_universe_once_and_skips_slicing_without_hot_keys(
    spark, tmp_path, steps
):
    data_dir = builders.write_input_tables(
        tmp_path, spark, universe=[("A", None, None, None)]
    )
    store = ReturnStore(
        spark, data_dir, read_table(spark, data_dir, "universe"), builders.START
    )
    for bar in builders.make_monthly_bars("A", [1.0, 2.0]):
        store.apply(builders.create_input_df(spark, "price_bars", [bar]))
    assert builders.collect_column(store.read(), "ret") == [1.0]
    assert sum("universe.parquet" in str(df.inputFiles()) for df in steps) == 1
    assert not any("rangepartitioning" in get_query_plan(df) for df in steps)


def test_change_detection_scans_refreshed_panel_once(spark, tmp_path):
    bars = builders.make_monthly_bars("A", [1.0] * 12 + [2.0])
    universe = [("A", None, None, None)]
    data_dir = builders.write_input_tables(
        tmp_path, spark, price_bars=bars, universe=universe
    )
    first_build_ts = builders.utc_datetime(2021, 1, 1)
    changes_df = refreshes.monthly_returns_refresh(
        spark, data_dir, first_build=first_build_ts
    )
    assert len(get_table_scans("ret", [changes_df])) == 1
    assert builders.collect_column(changes_df, "change") == ["unchanged"] * 12 + [
        "inserted"
    ]


def test_feature_store_shuffles_returns_once_when_writing_tables(
    spark, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def parquet_spy(writer, path, **options):
        plans[path.split("/")[-3]] = get_query_plan(writer._df, "formatted")
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    store = FeatureStore(
        spark, str(tmp_path), RunConfig(features=FeatureSpec([1], [], []))
    )
    store.apply(
        builders.create_input_df(
            spark, "stock_returns", builders.make_return_reports({"A": [0.5, 0.0]})
        )
    )
    assert "Exchange" not in plans["reports"]
    exchanges = re.findall(r"\) Exchange\nInput.*ret#.*", plans["features"])
    assert len(exchanges) == 1 and "version" not in exchanges[0]


def test_incremental_feature_refresh_shuffles_only_required_months(
    spark, tmp_path, monkeypatch
):
    def with_target_spy(df, horizon):
        shuffle_bytes.append(total_shuffle_bytes(df))
        return with_target(df, horizon)

    monkeypatch.setattr("yearahead.stores.features.with_target", with_target_spy)
    rng, shuffle_bytes = np.random.default_rng(0), []
    series = {str(n): rng.normal(size=12) for n in range(2000)}
    reports_df = builders.create_input_df(
        spark, "stock_returns", builders.make_return_reports(series)
    )
    config = RunConfig(horizon=1, features=FeatureSpec([1], [], []))
    store = FeatureStore(spark, str(tmp_path), config)
    store.apply(reports_df.filter("month(ret_date) < 12"))
    store.apply(reports_df.filter("month(ret_date) = 12"))
    assert shuffle_bytes[1] < shuffle_bytes[0]
