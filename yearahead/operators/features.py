"""Model features computed from each stock's historical returns, with no look-ahead."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from yearahead.config import Aggregation, FeatureSpec
from yearahead.functions.clock import to_utc_date
from yearahead.functions.custom import apply_trailing_window
from yearahead.functions.months import (
    MonthRange,
    to_month_index,
    from_month_index,
    shift_months,
)
from yearahead.functions.past_window import TrailingWindow
from yearahead.functions.rolling import BY_STOCK
from yearahead.operators.panel import Panel, fill_months, report_versions
from yearahead.operators.versions import VERSION, get_latest_versions
from yearahead.session import repartition_by_keys


def _with_sql_columns(
    df: DataFrame, expr_maps: Iterable[Mapping[str, str]]
) -> DataFrame:
    exprs = {name: sql for expr_map in expr_maps for name, sql in expr_map.items()}
    return df.selectExpr("*", *[f"{sql} AS {name}" for name, sql in exprs.items()])


def with_features(
    df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = BY_STOCK
) -> DataFrame:
    """Replace ``ret`` in a dense panel with the feature columns in ``spec.names``."""
    windows = [TrailingWindow(length, keys) for length in spec.windows]
    prepared_df = _with_sql_columns(
        df, [window.returns(spec.lags_within(window.length)) for window in windows]
    )
    prepared_df = _with_sql_columns(
        prepared_df, [window.moments() for window in windows]
    )
    feature_exprs: list[str | Column] = ["ret"]
    for window in windows:
        feature_exprs.append(window.trend())
        feature_exprs += [
            (
                apply_trailing_window(agg, window)
                if callable(agg)
                else window.statistic(agg)
            )
            for agg in spec.aggregations
        ]
        feature_exprs += [
            window.autocorrelation(lag) for lag in spec.lags_within(window.length)
        ]
    feature_cols = [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for expr, name in zip(feature_exprs, spec.names, strict=True)
    ]
    return prepared_df.select(
        *[name for name in df.columns if name != "ret"], *feature_cols
    )


def features(
    panel: Panel, spec: FeatureSpec, months: MonthRange | None = None
) -> DataFrame:
    """Compute each stock's features for ``months`` (default: all), reading only needed history."""
    if months is None:
        return with_features(panel.rows(), spec)
    return with_features(panel.rows(months.padded(spec.lookback)), spec).filter(
        months.covers()
    )


def rolling_aggregates(
    df: DataFrame, windows: Sequence[int], aggregations: Sequence[Aggregation]
) -> DataFrame:
    """Replace ``ret`` in a dense panel with a column per aggregation and window (``mean_3``)."""
    features_df = with_features(df, FeatureSpec(windows, aggregations, lags=None))
    return features_df.drop("target_today", *[f"trend_{window}" for window in windows])


def compute_point_in_time_features(
    reports_df: DataFrame, spec: FeatureSpec, months: MonthRange, cutoff_day: int
) -> DataFrame:
    """Compute features for ``months`` using only the reports available at each month's cutoff.

    A month's row uses reports received before 00:00 UTC on ``cutoff_day`` of the following month.
    Each report is replicated to the few as-of months that can use it, and restatements are resolved
    independently for each as-of month.
    """
    first, last = (to_month_index(lit(month)) for month in (months.first, months.last))
    history = months.padded(spec.lookback)
    visible_from = to_month_index(date_sub(to_utc_date("reported_at"), cutoff_day - 1))
    visibility_df = report_versions(
        reports_df.filter(history.covers("ret_date")), "reported_at"
    ).select(
        "stock",
        "date",
        greatest(to_month_index("date"), visible_from, first).alias("_from"),
        least(to_month_index("date") + spec.lookback, last).alias("_to"),
        "ret",
        VERSION,
    )
    # Deduplicate early: among versions with the same visibility range, only the latest is used.
    latest_df = get_latest_versions(visibility_df, ["stock", "date", "_from", "_to"])
    # A placeholder dated before the history ensures that stocks with no visible reports get rows.
    placeholder_cols = {
        "date": lit(shift_months(history.first, -1)),
        "_from": first,
        "_to": last,
    }
    placeholders_df = (
        reports_df.select("stock").distinct().withColumns(placeholder_cols)
    )
    combined_df = latest_df.unionByName(placeholders_df, allowMissingColumns=True)
    exploded_df = (
        repartition_by_keys(combined_df.filter("_from <= _to"), "stock")
        .withColumn("as_of", explode(sequence("_from", "_to")))
        .select(
            "stock", from_month_index("as_of").alias("as_of"), "date", "ret", VERSION
        )
    )
    keys = ("stock", "as_of")
    snapshots_df = get_latest_versions(exploded_df, [*keys, "date"]).drop(VERSION)
    dense_df = fill_months(
        snapshots_df, add_months("as_of", -spec.lookback), col("as_of"), keys
    )
    return with_features(dense_df, spec, keys).filter("date = as_of").drop("as_of")


def count_missing(feature_names: Sequence[str]) -> Column:
    """Count the null feature columns in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in feature_names))
