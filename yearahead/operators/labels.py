"""Forward-return labels: a stock's compounded return over the months following each row.

The label excludes the row's own return, so features can use that return without target leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from yearahead.config import RunConfig, validate_horizon, validate_label_scope
from yearahead.functions.months import MonthRange, to_month_index, shift_months
from yearahead.functions.rolling import compound_growth, monthly_window
from yearahead.operators.panel import Panel, get_latest_reports, fill_months


def forward_return(horizon: int) -> Column:
    """Compound the returns of the next ``horizon`` months; the result is null if any is missing."""
    validate_horizon(horizon)
    return compound_growth(1, horizon) - 1


def label_coverage(labelled_df: DataFrame) -> DataFrame:
    """Count stocks and non-null labels per month, flagging fully labelled months ``complete``."""
    counts = [count("*").alias("n_stocks"), count("target").alias("n_labelled")]
    return labelled_df.groupBy("date").agg(
        *counts, expr("count(target) = count(*) AS complete")
    )


def with_target(df: DataFrame, horizon: int, scope: str = "stock") -> DataFrame:
    """Add the ``target`` label column to a dense panel.

    With scope ``"panel"``, all labels in a month are set to null if any stock's label is missing.
    """
    validate_label_scope(scope)
    labelled_df = df.withColumn("target", forward_return(horizon))
    if scope == "stock":
        return labelled_df
    # Coverage has only one row per month, so it is safe to broadcast.
    flagged_df = labelled_df.join(
        broadcast(label_coverage(labelled_df)), "date", "left"
    )
    return flagged_df.select(*df.columns, expr("IF(complete, target, NULL) AS target"))


def build_labels(
    panel: Panel, horizon: int, scope: str = "stock", months: MonthRange | None = None
) -> DataFrame:
    """Return ``(stock, date, target)`` for labelled rows, optionally limited to ``months``."""
    validate_horizon(horizon)
    panel_df = panel.rows(None if months is None else months.padded(after=horizon))
    return (
        with_target(panel_df, horizon, scope).filter("target IS NOT NULL").drop("ret")
    )


def build_labels_by_horizon(panel: Panel, horizons: Sequence[int]) -> DataFrame:
    """Return ``(horizon, stock, date, target)`` for all ``horizons`` in one pass over the panel."""
    targets = array(*[struct(lit(h), forward_return(h)) for h in horizons])
    return (
        panel.rows()
        .withColumn(
            "targets", targets.cast("array<struct<horizon: int, target: double>>")
        )
        .select("stock", "date", inline("targets"))
        .filter("target IS NOT NULL")
        .select("horizon", "stock", "date", "target")
    )


def rows_without_label(panel: Panel, horizon: int) -> DataFrame:
    """Return unlabelled rows with a ``reason``; each stock's latest row is its forecast row."""
    validate_horizon(horizon)
    n_known = count("ret").over(monthly_window().rowsBetween(1, horizon))
    is_too_recent = col("date") > shift_months(panel.months.last, -horizon)
    label_status_df = panel.rows().select(
        "stock",
        "date",
        col("ret").alias("target_today"),
        when(is_too_recent, "future").otherwise("gap").alias("reason"),
        n_known.cast("int").alias("n_known"),
        (col("date") == panel.months.last).alias("is_forecast_row"),
    )
    return label_status_df.filter(col("n_known") < horizon)


def longest_horizon(months: MonthRange) -> Column:
    """Count the consecutive non-null returns after each row of a dense panel over ``months``."""
    forward_window = (
        Window.partitionBy("stock")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_gap = F.min(expr("IF(ret IS NULL, date, NULL)")).over(forward_window)
    end = coalesce(next_gap, lit(shift_months(months.last, 1)))
    return to_month_index(end) - to_month_index("date") - 1


def audit_leakage(
    reports_df: DataFrame,
    config: RunConfig,
    horizons: Sequence[int],
    test_started_at: datetime,
) -> DataFrame:
    """Check labels for test-period leakage, per horizon and training month.

    ``overlaps_test`` flags labels that share a month with the first test label. ``n_hindsight``
    counts labels that depend on a report received at or after ``test_started_at``.
    """
    latest_df = get_latest_reports(reports_df, "reported_at").select(
        "stock",
        "date",
        "ret",
        (col("reported_at") >= test_started_at).alias("hindsight"),
    )
    months = MonthRange.of(reports_df, "ret_date") & config.train.padded(
        after=max(horizons)
    )

    def build_audit_struct(horizon: int) -> Column:
        validate_horizon(horizon)
        label_window = monthly_window().rowsBetween(1, horizon)
        return struct(
            lit(horizon).alias("horizon"),
            (count("ret").over(label_window) == horizon).alias("labelled"),
            F.max("hindsight").over(label_window).alias("hindsight"),
        )

    overlaps_test = add_months("date", "horizon") > config.test.first
    return (
        fill_months(latest_df, months.first, months.last)
        .select("date", array(*map(build_audit_struct, horizons)).alias("verdicts"))
        .filter(config.train.covers())
        .select("date", inline("verdicts"))
        .groupBy("horizon", "date", overlaps_test.alias("overlaps_test"))
        .agg(
            count_if("labelled").alias("n_labelled"),
            expr("count_if(labelled AND hindsight) AS n_hindsight"),
        )
    )
