"""Jobs that build, validate and label the panel of reported returns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearahead.config import DEFAULTS, RunConfig
from yearahead.functions.rolling import compound_growth
from yearahead.operators import labels, panel, run_configs
from yearahead.plans.inputs import load_supplier_panel
from yearahead.session import resolve_output_dir
from yearahead.sources import sheets
from yearahead.sources.tables import read_table, save_result

logger = logging.getLogger(__name__)

OUTLIER_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense monthly panel of reported returns, resolving restatements.

    One row per ``stock`` and month (``date``), with ``ret`` and the number of distinct reports,
    ``n_reports``.
    """
    return panel.build_panel_from_reports(read_table(spark, data_dir, "stock_returns"))


def return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months, distinguishing interior gaps from late listings and delistings.

    One row per ``stock`` and gap from ``first_date`` to ``last_date``, with ``n_months`` and a
    ``kind`` of leading, inner, trailing or all.
    """
    return panel.find_return_gaps(load_supplier_panel(spark, data_dir))


def monthly_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cross-sectional return quantiles for setting outlier thresholds.

    One row per month (``date``), with ``n_returns`` and the approximate quantiles ``p01`` to
    ``p99``.
    """
    return panel.monthly_quantiles(
        load_supplier_panel(spark, data_dir), OUTLIER_QUANTILES
    )


def trailing_growth(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Compute the compound growth factor over each trailing window, including the current month.

    One row per ``stock`` and month (``date``), with ``growth_<window>``, which is null if any
    return in the window is missing.
    """
    columns = [
        compound_growth(1 - window, 0).alias(f"growth_{window}") for window in windows
    ]
    return load_supplier_panel(spark, data_dir).rows().select("stock", "date", *columns)


def forward_returns(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute labels as returns compounded over ``config.horizon``, using ``config.label_scope``.

    One row per labelled ``stock`` and month (``date``), with ``target``.
    """
    return labels.build_labels(
        load_supplier_panel(spark, data_dir), config.horizon, config.label_scope
    )


def complete_dates(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report monthly label coverage, flagging the months the panel-wide label rule would keep.

    One row per month (``date``), with ``n_stocks``, ``n_labelled`` and ``complete``.
    """
    returns = load_supplier_panel(spark, data_dir).rows()
    return labels.label_coverage(labels.with_target(returns, config.horizon))


def unlabelled_rows(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Return unlabelled rows with the reason for each, flagging each stock's forecast row.

    One row per unlabelled ``stock`` and month (``date``), with its return ``target_today``, a
    ``reason`` of future or gap, the ``n_known`` returns within the horizon, and
    ``is_forecast_row``.
    """
    return labels.rows_without_label(
        load_supplier_panel(spark, data_dir), config.horizon
    )


def multi_horizon_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build labels for each horizon in ``run_configs``, saving invalid horizons to a reject table.

    One row per labelled ``horizon``, ``stock`` and month (``date``), with ``target``.
    """
    configs = read_table(spark, data_dir, "run_configs")
    job_dir = resolve_output_dir(spark, output_dir, "multi_horizon_labels")
    rejected = save_result(
        run_configs.find_invalid_horizons(configs), job_dir, "bad_horizons"
    )
    if not rejected.isEmpty():
        logger.warning(
            "configurations without a usable horizon are listed in %s", job_dir
        )
    returns = load_supplier_panel(spark, data_dir)
    return labels.build_labels_by_horizon(
        returns, run_configs.requested_horizons(configs, returns)
    )


def stack_return_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide return sheets, each with its own ticker columns, into one long table.

    One row per cell of a well-formed line, keyed by ``sheet_id``, ``line_no`` and ``slot``, with
    its ``stock``, month (``date``) and ``ret``.
    """
    return sheets.unpivot_cells(
        sheets.classify_lines(read_table(spark, data_dir, "return_sheets"))
    )


def return_sheet_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines, and count lines and invalid cells per sheet.

    One row per ``sheet_id`` and ``verdict``, with ``n_lines``, the ``first_line``, and the counts
    of empty (``n_empty``) and invalid (``n_junk``) cells.
    """
    lines = sheets.classify_lines(read_table(spark, data_dir, "return_sheets"))
    job_dir = resolve_output_dir(spark, output_dir, "return_sheet_audit")
    save_result(sheets.get_malformed_lines(lines), job_dir, "quarantined_lines")
    return sheets.summarise_lines(lines)
