"""Tests for incremental stores with late-arriving data, replayed batches and failed writes."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    START,
    make_price_bar,
    utc_datetime,
    utc_midnight,
    month,
    make_monthly_bars,
    make_return_report,
    create_input_df,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows
from yearahead.config import FeatureSpec, RunConfig
from yearahead.operators.panel import Panel
from yearahead.operators.splits import build_model_table
from yearahead.session import small_table
from yearahead.sources import filesystem
from yearahead.sources.keyed_table import KeyedTable
from yearahead.sources.tables import read_table
from yearahead.stores.features import FeatureStore
from yearahead.stores.prices import BarStore, PanelStore, ReturnStore, compare_panels

SCHEMA = "key int, value string"


def inject_write_failure(monkeypatch, fail_on_write: int) -> None:
    """Fail write number ``fail_on_write`` after its files are written but before it commits."""
    original_mark_finished = filesystem.mark_finished
    calls = []

    def commit_or_fail(spark, path):
        calls.append(path)
        if len(calls) == fail_on_write:
            raise InterruptedError
        original_mark_finished(spark, path)

    monkeypatch.setattr(filesystem, "mark_finished", commit_or_fail)


def test_inserts_updates_and_deletes_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/a table", SCHEMA, ["key"], compact_after=3)
    assert table.read().count() == 0
    table.upsert(small_table(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    first_snapshot_df = table.read()
    table.upsert(small_table(spark, [(1, None)], SCHEMA))
    replacement_df = small_table(spark, [(3, "c"), (4, None)], SCHEMA)
    table.replace(table.read().filter("key > 1"), replacement_df)
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, None),
        (3, "c"),
        (4, None),
    ]
    assert table.all_versions().count() == 6

    table.upsert(small_table(spark, [(2, "back")], SCHEMA))
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, None),
        (2, "back"),
        (3, "c"),
        (4, None),
    ]
    assert table.all_versions().count() == 4
    assert collect_sorted_tuples(first_snapshot_df, "value") == [("a",), ("b",), ("c",)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    ts = utc_midnight(START)
    early = utc_datetime(2021, 1, 1)
    late = utc_datetime(2022, 1, 1)
    newer_df = create_input_df(
        spark, "price_bars", [make_price_bar(1, "A", ts, None, fetched_at=late)]
    )
    older_df = create_input_df(
        spark, "price_bars", [make_price_bar(2, "A", ts, 5, fetched_at=early)]
    )
    store = BarStore(spark, str(tmp_path))
    store.apply(newer_df)
    rows_before = store.read().collect()
    inject_write_failure(monkeypatch, 1)
    with pytest.raises(InterruptedError):
        store.apply(older_df)
    assert store.read().collect() == rows_before

    for batch_df in (older_df, older_df, newer_df):
        store.apply(batch_df)
    merged_df = store.read().filter(col("first_fetched_at") == early)
    assert collect_sorted_tuples(merged_df, "bar_id", "adj_close") == [(1, None)]
    committed_dirs = filesystem.list_committed_dirs(spark, f"{tmp_path}/bars", depth=2)
    assert spark.read.parquet(*committed_dirs, recursiveFileLookup=True).count() == 2


def test_price_revision_recomputes_later_months_and_deletes_undefined_returns(
    spark, tmp_path
):
    store = ReturnStore(spark, str(tmp_path), ["A"], START)
    store.apply(
        create_input_df(
            spark, "price_bars", make_monthly_bars("A", [1, None, None, 2, None, 4, 8])
        )
    )
    assert store.read().count() == 6
    revision = make_price_bar(
        99, "A", utc_midnight(month(3)), 0, fetched_at=utc_datetime(2030, 1, 1)
    )
    store.apply(create_input_df(spark, "price_bars", [revision]))
    expected = [(month(1), 0), (month(2), 0), (month(3), -1), (month(6), 1)]
    assert collect_sorted_tuples(store.read(), "date", "ret") == expected


def test_panel_grows_and_shrinks_with_its_date_range(spark, tmp_path):
    store = PanelStore(spark, str(tmp_path), ["A", "B"], START)
    month_end_ts = utc_datetime(2020, 2, 29, 23)
    store.apply(create_input_df(spark, "price_bars", make_monthly_bars("A", [1])))
    store.apply(
        create_input_df(
            spark,
            "price_bars",
            [make_price_bar(7, "A", month_end_ts, 2, "Europe/Amsterdam")],
        )
    )
    assert store.read().count() == 6
    assert collect_sorted_tuples(store.read().dropna(), "date", "ret") == [
        (month(2), 1)
    ]

    corrected_tz_df = create_input_df(
        spark, "price_bars", [make_price_bar(8, "A", month_end_ts, 2, "Europe/London")]
    )
    for _ in range(2):
        store.apply(corrected_tz_df)
        assert store.read().count() == 4
        assert collect_sorted_tuples(store.read().dropna(), "date", "ret") == [
            (month(1), 1)
        ]


def test_incremental_features_match_full_rebuild(
    spark, messy_dir, tmp_path, monkeypatch
):
    config = RunConfig(horizon=3, features=FeatureSpec([4], ["mean", "count"], [2]))
    reports_df = read_table(spark, messy_dir, "stock_returns")
    in_date_range = col("ret_date").between(date(2016, 1, 1), date(2020, 1, 1))
    in_first_batch = (
        in_date_range & (col("stock") != "AAA") & (col("report_id") % 50 != 0)
    )
    store = FeatureStore(spark, str(tmp_path), config)
    store.apply(reports_df.filter(in_first_batch))
    inject_write_failure(monkeypatch, 2)
    with pytest.raises(InterruptedError):
        store.apply(reports_df.filter(~in_first_batch))
    store.apply(reports_df.filter(~in_first_batch))

    panel = Panel.from_reports(reports_df)
    assert_same_rows(store.read(), build_model_table(panel, config, panel.months))
    assert store.apply(reports_df).count() == 0


def test_compacts_only_hot_partitions_and_stops_reading_replaced_dirs(spark, tmp_path):
    schema = "date date, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["date"], compact_after=2)
    table.upsert(small_table(spark, [(month(0), 0), (month(12), 0)], schema))
    for value in (1, 2):
        table.upsert(
            small_table(spark, [(month(12), value)], schema), note={"last": value}
        )
    replaced_dirs = table.replaced_folders()
    assert [path.rpartition("/")[2] for path in replaced_dirs] == ["part=2021_0"] * 2

    reopened = KeyedTable(spark, str(tmp_path), schema, ["date"])
    assert collect_sorted_tuples(reopened.read(), "date", "value") == [
        (month(0), 0),
        (month(12), 2),
    ]
    assert reopened.note == {"last": 2}
    input_files = " ".join(reopened.read().inputFiles())
    assert not any(path.removeprefix("file:") in input_files for path in replaced_dirs)


def create_bars_df(spark, offsets, stocks):
    fetched_at = utc_datetime(2030, 1, 1 if len(stocks) > 1 else 2)
    close = len(stocks)
    rows = [
        make_price_bar(n, s, utc_midnight(month(n)), close, "UTC", fetched_at)
        for s in stocks
        for n in offsets
    ]
    return create_input_df(spark, "price_bars", rows)


def create_records_df(spark, offsets, stocks):
    reports = [
        make_return_report(n, s, n, 1 / len(stocks), 2040 - len(stocks))
        for s in stocks
        for n in offsets
    ]
    forecasts = [
        (n, "m", s, month(n), 0.1, utc_datetime(2030, 1, 1))
        for s in stocks
        for n in offsets
    ]
    dfs = (
        create_input_df(spark, "stock_returns", reports),
        create_input_df(spark, "outside_forecasts", forecasts),
    )
    return dfs[0].unionByName(dfs[1], allowMissingColumns=True)


def test_initial_load_skips_bar_lookup_join(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("yearahead.stores.prices.join_evenly")
    store = PanelStore(spark, str(tmp_path), ["A"], START)
    store.apply(
        create_input_df(spark, "price_bars", make_monthly_bars("A", [1.0, 2.0, 1.0]))
    )
    assert [row.ret for row in store.read().orderBy("date").collect()] == [
        None,
        1.0,
        -0.5,
    ]


def test_current_batch_closes_are_not_read_back_from_store(
    spark, tmp_path, monkeypatch
):
    def folders_spy(*args):
        read_dirs.extend(paths := original_folders(*args))
        return paths

    store = ReturnStore(spark, str(tmp_path), ["A"], START)
    original_folders = KeyedTable._folders
    read_dirs = []
    monkeypatch.setattr(KeyedTable, "_folders", folders_spy)
    bars = make_monthly_bars("A", [1.0, 2.0, 1.0, 3.0])
    store.apply(create_input_df(spark, "price_bars", bars[:3]))
    assert not read_dirs
    store.apply(create_input_df(spark, "price_bars", bars[3:]))
    assert read_dirs and all("/000000001/" in path for path in read_dirs)
    assert collect_sorted_tuples(store.read(), "date", "ret") == [
        (month(1), 1),
        (month(2), -0.5),
        (month(3), 2),
    ]


@pytest.mark.parametrize("rows_per_key", [3, 10_000])
def test_edge_case_bars_give_same_returns_with_and_without_key_splitting(
    spark, tmp_path, monkeypatch, rows_per_key
):
    monkeypatch.setattr("yearahead.operators.joins.ROWS_PER_KEY", rows_per_key)
    early = utc_datetime(2019, 1, 1)
    late = utc_datetime(2030, 1, 1)
    first_batch = [
        *make_monthly_bars("A", [1, 2, None, 4, 8, 16]),
        *make_monthly_bars("B", [1, 3], 10),
    ]
    second_batch = [
        first_batch[3],
        make_price_bar(
            20, "A", utc_midnight(month(0)), 1, "America/New_York", late
        ),  # Before START in the new time zone
        make_price_bar(21, "A", utc_midnight(month(1)), 50, fetched_at=early),
        *2 * [make_price_bar(22, "A", utc_midnight(month(4)), None, None, late)],
        make_price_bar(None, "A", utc_midnight(month(5)), 99),
        make_price_bar(None, "A", utc_midnight(month(6)), 99),
        make_price_bar(23, None, utc_midnight(month(1)), 5),
        make_price_bar(24, "B", None, 5, fetched_at=late),
        make_price_bar(25, "B", utc_midnight(month(30)), 6),
    ]
    universe_df = small_table(spark, [("A",), ("A",), ("B",), (None,)], "stock string")
    store = ReturnStore(spark, str(tmp_path), universe_df, START)
    for batch in (first_batch, [], second_batch):
        store.apply(create_input_df(spark, "price_bars", batch))
    assert collect_sorted_tuples(store.read(), "stock", "date", "ret") == [
        *[("A", month(n), ret) for n, ret in enumerate([0, 1, 0, 3], 2)],
        ("B", month(1), 2),
        ("B", month(30), 1),
    ]


def test_diff_of_recomputed_rows_matches_full_panel_diff(spark, tmp_path):
    revision = make_price_bar(
        20, "A", utc_midnight(month(3)), None, None, utc_datetime(2030, 1, 1)
    )
    batches = [
        [
            *make_monthly_bars("A", [1, 2, 1, 4, 8])[1:],
            *make_monthly_bars("B", [1, 3, 6], 10)[1:],
        ],
        [],
        [
            revision,
            revision,
            make_price_bar(21, None, utc_midnight(START), 1),
            make_price_bar(22, "C", utc_midnight(START), 1),
        ],
        [make_price_bar(23, "B", utc_midnight(month(9)), 3)],
    ]
    store = PanelStore(spark, str(tmp_path), ["A", "B", "C", "C"], START)
    change_types = set()
    for batch in batches:
        full_snapshot_df = store.read()
        recomputed, before_df = store.apply(create_input_df(spark, "price_bars", batch))
        changes = compare_panels(before_df, store.read(), within=recomputed).toArrow()
        assert_same_rows(changes, compare_panels(full_snapshot_df, store.read()))
        change_types.update(changes["change"].to_pylist())
    assert change_types == {"inserted", "updated", "unchanged"}


@pytest.mark.parametrize("aligned", [False, True])
def test_edge_case_reports_refresh_features_written_with_different_shuffle_partitions(
    spark, tmp_path, monkeypatch, aligned
):
    def create_keyed_table(*args, **_):
        return KeyedTable(*args, aligned=aligned)

    config = RunConfig(horizon=1, features=FeatureSpec([1], [], []))
    first_batch = [
        make_return_report(10 * ord(s) + n, s, n, n / 8)
        for s in "ABCDEF"
        for n in range(4)
    ]
    first_batch += [
        first_batch[0],
        make_return_report(1, None, 1, 0.5),
        make_return_report(None, "G", 1, 0.5),
    ]
    second_batch = [
        first_batch[1],
        *2 * [make_return_report(ord(s), s, 3, None, 2031) for s in "ABCDEF"],
    ]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")
    with monkeypatch.context() as patch:
        patch.setattr("yearahead.stores.features.KeyedTable", create_keyed_table)
        store = FeatureStore(other_session, str(tmp_path), config)
    for batch in ([], first_batch):
        store.apply(create_input_df(other_session, "stock_returns", batch))

    store = FeatureStore(spark, str(tmp_path), config)
    changes_df = store.apply(create_input_df(spark, "stock_returns", second_batch))
    expected = [(s, month(n), "recomputed") for s in "ABCDEF" for n in (2, 3)]
    assert collect_sorted_tuples(changes_df, "stock", "date", "change") == expected
    panel = Panel.from_reports(
        create_input_df(spark, "stock_returns", first_batch + second_batch).dropna(
            subset="stock"
        )
    )
    assert_same_rows(store.read(), build_model_table(panel, config, panel.months))
