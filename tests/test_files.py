"""Tests for CSV export, CSV ingestion and other job output files."""

import csv

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows, run_reference_query
from yearahead.config import FeatureSpec
from yearahead.operators.panel import Panel
from yearahead.plans import features, prices, returns
from yearahead.sources import csv_files
from yearahead.sources.price_files import load_price_files
from yearahead.sources.tables import read_result


def test_saved_panel_round_trips_and_is_overwritten_on_rerun(
    spark, messy_dir, tmp_path
):
    output_dir = str(tmp_path / "not" / "yet" / "there")
    prices.monthly_returns(spark, messy_dir, universe=["ZELUNT"], output_dir=output_dir)
    panel_df = prices.monthly_returns(spark, messy_dir, output_dir=output_dir)
    assert_same_rows(
        csv_files.read_long_returns(spark, f"{output_dir}/monthly_returns"),
        panel_df,
        0,
        0,
    )


def test_failed_write_preserves_existing_panel(spark, tmp_path):
    returns_df = spark.range(3).selectExpr(
        "string(id) stock", "DATE'2020-01-01' date", "0.1D ret"
    )
    path = csv_files.write_long_returns(returns_df, str(tmp_path))
    failing_df = returns_df.selectExpr(
        "stock", "date", "double(raise_error('lost')) ret"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        csv_files.write_long_returns(failing_df, str(tmp_path))
    assert_same_rows(csv_files.read_long_returns(spark, path), returns_df, 0, 0)


def test_writes_no_files_when_save_is_disabled(spark, messy_dir, tmp_path):
    prices.monthly_returns(spark, messy_dir, output_dir=str(tmp_path), save=False)
    assert not list(tmp_path.iterdir())


def test_wide_csv_is_sorted_and_unpivots_losslessly(spark, messy_dir, tmp_path):
    output_dir = tmp_path / "results"
    tickers = ["ZELUNT", "DRAVUN.XA", "KYMBRO"]
    prices.monthly_returns_wide_csv(spark, messy_dir, output_dir=str(output_dir))
    (output_dir / "notes.txt").write_text("kept")
    prices.monthly_returns_wide_csv(
        spark, messy_dir, universe=tickers, output_dir=str(output_dir)
    )

    path = output_dir / "monthly_returns_div.csv"
    header, *lines = csv.reader(path.read_text().splitlines())
    assert header == ["date", *tickers]
    assert [line[0] for line in lines] == sorted(line[0] for line in lines)
    assert all(line[3] == "" for line in lines)
    assert (output_dir / "notes.txt").exists()
    unpivoted_df = Panel.from_wide(
        csv_files.read_wide_returns(spark, str(path), tickers)
    ).rows()
    long_df = prices.monthly_returns(spark, messy_dir, universe=tickers, save=False)
    assert_same_rows(unpivoted_df, long_df, 0, 0)


@pytest.fixture
def price_files(tmp_path) -> str:
    # The invalid lines are synthetic test data.
    ts = "2020-01-01T00:00:00Z"
    later_ts = "2020-02-01T00:00:00.000001Z"
    valid_line = f"2,A,{ts},UTC,10.5,7,{later_ts}"
    files = {
        "one.csv": [
            valid_line,
            f"1,A,{ts},UTC,9,7,{ts}",
            f"3,B,{ts},UTC,,7,{ts}",
            "not,a,bar",
        ],
        "two.csv": [
            valid_line,
            valid_line,
            f"4,C,{ts},UTC,NaN,7,{ts}",
            f"5,D,{ts},+01:00,1,,{ts}",
        ],
    }
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    for name, lines in files.items():
        header = "bar_id,stock,ts,tz,adj_close,volume,fetched_at"
        (input_dir / name).write_text("\n".join([header, *lines]))
    return str(input_dir)


def test_every_input_line_is_loaded_or_quarantined(spark, price_files, tmp_path):
    load_price_files(spark, price_files, str(tmp_path))
    summary_df = load_price_files(spark, price_files, str(tmp_path))
    assert dict(collect_sorted_tuples(summary_df, "verdict", "n_rows")) == {
        "ok": 1,
        "repeat": 2,
        "superseded": 1,
        "no_close": 1,
        "bad_close": 1,
        "no_zone": 1,
        "malformed": 1,
    }
    valid_df = read_result(spark, str(tmp_path), "loaded_bars")
    assert collect_sorted_tuples(valid_df, "bar_id", "adj_close") == [(2, 10.5)]
    quarantine_df = read_result(spark, str(tmp_path), "quarantined_bars")
    assert collect_sorted_tuples(
        quarantine_df.dropna(subset="raw_line"), "raw_line"
    ) == [("not,a,bar",)]


def test_malformed_sheet_lines_are_quarantined(spark, messy_dir, tmp_path):
    audit_pdf = returns.return_sheet_audit(spark, messy_dir, str(tmp_path)).toPandas()
    quarantine_df = read_result(spark, str(tmp_path), "quarantined_lines")
    assert (
        quarantine_df.count()
        == audit_pdf[~audit_pdf.verdict.isin(["good", "header"])].n_lines.sum()
    )
    assert ("2019-02-30,1,1,1,1", "bad_date") in collect_sorted_tuples(
        quarantine_df, "line_text", "verdict"
    )


def test_invalid_horizons_are_reported(spark, messy_dir, tmp_path, caplog):
    returns.multi_horizon_labels(spark, messy_dir, str(tmp_path))
    invalid_horizons_df = read_result(spark, str(tmp_path), "bad_horizons")
    assert collect_sorted_tuples(invalid_horizons_df, "config_id", "horizon") == [
        (4, 0),
        (5, None),
    ]
    assert "without a usable horizon" in caplog.text


def test_writes_one_feature_table_per_valid_config(spark, tiny_dir, tmp_path):
    features.configured_features(spark, tiny_dir, str(tmp_path))
    valid_configs_pdf = run_reference_query("config_bounds", tiny_dir).query(
        "verdict == 'ok'"
    )
    table_names = {path.name for path in tmp_path.iterdir()}
    assert table_names == {
        f"features_{config_id}" for config_id in valid_configs_pdf.config_id
    }
    assert (
        read_result(spark, str(tmp_path), "features_1").columns[2:]
        == FeatureSpec().names
    )
