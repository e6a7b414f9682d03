"""Feature diagnostics: drift, redundancy and stability of the correlation with the label."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    from_json,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    signum,
    stddev_samp,
    try_divide,
    when,
)

from yearahead.functions.numeric import correlation, is_non_constant
from yearahead.operators.panel import QUANTILE_ACCURACY
from yearahead.operators.splits import Fold
from yearahead.session import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
    single_row,
)

register_pickle_by_value(__name__)

# Distributions are compared at this many decimals so that floating-point noise cannot break a tie.
_DRIFT_DECIMALS = 9

# Finer bins make a larger histogram and leave fewer values to sort; results do not depend on it.
_BINS_PER_UNIT = 4096


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to ``(feature, value)``, using feature indices as they are cheaper to group by."""
    values = ", ".join(f"double(`{name}`)" for name in features)
    return df.selectExpr(*id_cols, f"posexplode(array({values})) AS (feature, value)")


def _reindex_by_feature(results: DataFrame, features: Sequence[str]) -> DataFrame:
    """Map feature indices back to names, adding a row of nulls for each missing feature."""
    exploded = posexplode(from_json(lit(json.dumps(list(features))), "array<string>"))
    lookup = single_row(results.sparkSession).select(exploded.alias("place", "feature"))
    return lookup.join(
        results.withColumnRenamed("feature", "place"), "place", "left"
    ).drop("place")


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the non-null count, minimum, maximum and mean of each feature."""
    values = _unpivot_features(df, features)
    summaries = values.groupBy("feature").agg(
        count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
    )
    return _reindex_by_feature(summaries, features).fillna({"n_values": 0})


def compute_bin_edges(df: DataFrame, features: Sequence[str], n_bins: int) -> DataFrame:
    """Compute the inner edges of ``n_bins`` approximately equal-frequency bins per feature."""
    quantiles = [edge / n_bins for edge in range(1, n_bins)]
    values = _unpivot_features(df, features)
    sketches = values.groupBy("feature").agg(
        count("value").alias("n_values"),
        percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("edges"),
    )
    return (
        _reindex_by_feature(sketches, features)
        .select("feature", "n_values", posexplode("edges").alias("place", "edge"))
        .selectExpr("feature", "place + 1 AS edge_no", "n_values", "edge")
    )


def _kolmogorov_smirnov(values: DataFrame) -> DataFrame:
    """Compute each feature's exact KS statistic ``ks`` between its train and test distributions.

    To avoid a full sort, a histogram gives the CDF difference at every bin edge and bounds it
    within each bin. Only the few bins that could exceed the maximum at the edges are then evaluated
    value by value. Bins are uniform on a signed log scale, which bounds their count for any double.
    """
    binned = (
        values.filter("value IS NOT NULL")
        .withColumn(
            "value", expr(f"rint(value * 1e{_DRIFT_DECIMALS}) / 1e{_DRIFT_DECIMALS}")
        )
        .withColumn(
            "bin", expr(f"floor(sign(value) * log1p(abs(value)) * {_BINS_PER_UNIT})")
        )
    )
    counts = [
        expr(f"count_if(split = '{split}') AS {split}") for split in ("train", "test")
    ]
    by_feature = Window.partitionBy("feature")

    def compute_cdf_diff(window: WindowSpec) -> Column:
        train, test = (F.sum(split).over(window) for split in ("train", "test"))
        return train / col("n_train") - test / col("n_test")

    candidate_bins = materialize(
        binned.groupBy("feature", "bin")
        .agg(*counts)
        .withColumns(
            {f"n_{split}": F.sum(split).over(by_feature) for split in ("train", "test")}
        )
        .filter("n_train > 0 AND n_test > 0")
        .withColumn("at_end", compute_cdf_diff(by_feature.orderBy("bin")))
        .withColumn("at_start", expr("at_end - train / n_train + test / n_test"))
        .withColumn("best", F.max(F.abs("at_end")).over(by_feature))
        .filter("greatest(at_end + test / n_test, train / n_train - at_end) >= best")
        .select("feature", "bin", "n_train", "n_test", "at_start")
    )
    within_bin_diff = compute_cdf_diff(
        Window.partitionBy("feature", "bin").orderBy("value")
    )
    return (
        binned.join(broadcast_if_small(candidate_bins), ["feature", "bin"])
        .groupBy(*candidate_bins.columns, "value")
        .agg(*counts)
        .withColumn("distance", F.abs(col("at_start") + within_bin_diff))
        .groupBy("feature")
        .agg(least(F.max("distance"), lit(1.0)).alias("ks"))
    )


def compute_drift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure each feature's drift between the train and test rows, as marked by ``split``.

    ``mean_shift`` is in training-set standard deviations; ``ks`` is the two-sample
    Kolmogorov-Smirnov statistic.
    """
    values = _unpivot_features(
        materialize(df.select("split", *features)), features, "split"
    )
    train, test = (
        expr(f"IF(split = '{split}', value, NULL)") for split in ("train", "test")
    )
    shift = try_divide(avg(test) - avg(train), stddev_samp(train))
    means = values.groupBy("feature").agg(
        count(train).alias("n_train"),
        count(test).alias("n_test"),
        avg(train).alias("train_mean"),
        avg(test).alias("test_mean"),
        when(is_non_constant(train), shift).alias("mean_shift"),
    )
    drift_stats = means.join(_kolmogorov_smirnov(values), "feature", "left")
    return _reindex_by_feature(drift_stats, features).fillna(0, ["n_train", "n_test"])


def compute_stability(
    df: DataFrame, features: Sequence[str], folds: Sequence[Fold]
) -> DataFrame:
    """Correlate each feature with ``target``, over the training set and per validation period.

    A feature is ``stable`` if its correlation has the same sign in every period.
    """
    values = _unpivot_features(
        df.filter("target IS NOT NULL"), features, "date", "target"
    )
    by_fold = {
        f"corr_{fold.number}": correlation(
            *[when(fold.validate.covers(), col(name)) for name in ("value", "target")]
        )
        for fold in folds
    }
    correlations = (
        values.filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            count("*").alias("n_rows"),
            correlation("value", "target").alias("corr_all"),
            *[column.alias(name) for name, column in by_fold.items()],
        )
        .withColumn(
            "stable", F.abs(sum(signum(name) for name in by_fold)) == len(folds)
        )
    )
    return _reindex_by_feature(correlations, features).fillna(
        {"n_rows": 0, "stable": False}
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments for each column pair, over rows where both are non-null.

    Entry (i, j) of each matrix describes column i over the rows where column j is also non-null.
    """
    centre = None
    totals = 0.0
    minima = np.inf
    maxima = -np.inf
    for batch in batches:
        values = batch.to_tensor(null_to_nan=True).to_numpy()
        not_null = ~np.isnan(values)
        if centre is None:
            centre = np.nansum(values, axis=0) / np.maximum(not_null.sum(axis=0), 1)
        mask = not_null.astype(float)
        diffs = np.where(not_null, values - centre, 0.0)
        totals += np.array(
            [mask.T @ mask, diffs.T @ mask, (diffs**2).T @ mask, diffs.T @ diffs]
        )
        subsets = [values[row_mask] for row_mask in not_null.T]
        minima = np.fmin(
            minima, [np.fmin.reduce(subset, initial=np.inf) for subset in subsets]
        )
        maxima = np.fmax(
            maxima, [np.fmax.reduce(subset, initial=-np.inf) for subset in subsets]
        )
    if centre is None:
        return
    n, sums, sum_squares, cross_products = totals
    offset = sums / np.maximum(n, 1)
    column_stats = {
        "mean": centre[:, None] + offset,
        "scatter": sum_squares - sums * offset,
        "min": minima.T,
        "max": maxima.T,
    }
    a, b = np.triu_indices(len(centre), 1)
    moments = {"a": a, "b": b, "n": n[a, b].astype(np.int64)}
    moments["scatter"] = (cross_products - sums * offset.T)[a, b]
    for name, matrix in column_stats.items():
        moments |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.record_batch(moments)


def pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are non-null.

    Each partition is reduced to moments with a few matrix products, and Spark merges the moments
    (Chan, Golub and LeVeque, 1979). This avoids evaluating hundreds of aggregates per row.
    """
    features = sorted(features)
    fields = [
        f"{stat}_{x} double" for stat in ("mean", "scatter", "min", "max") for x in "ab"
    ]
    schema = ", ".join(["a bigint, b bigint, n bigint, scatter double", *fields])
    # Append a row of nulls so that every pair appears even if the input is empty.
    padded = df.unionByName(single_row(df.sparkSession), allowMissingColumns=True)
    values = padded.selectExpr(*[f"double(`{name}`)" for name in features])
    partial_moments = values.mapInArrow(_pair_moments, schema)
    window = "OVER (PARTITION BY a, b)"
    shifts = {
        f"shift_{x}": expr(
            f"mean_{x} - try_divide(sum(n * mean_{x}) {window}, sum(n) {window})"
        )
        for x in "ab"
    }
    correlation_expr = expr("""
        IF(min(min_a) < max(max_a) AND min(min_b) < max(max_b),
           try_divide(sum(scatter + n * shift_a * shift_b),
                      sqrt(sum(scatter_a + n * shift_a * shift_a)
                           * sum(scatter_b + n * shift_b * shift_b))),
           NULL)""")
    return (
        partial_moments.withColumns(shifts)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_rows"), correlation_expr.alias("correlation"))
        .select(
            get(lit(features), expr("int(a)")).alias("feature_a"),
            get(lit(features), expr("int(b)")).alias("feature_b"),
            "n_rows",
            "correlation",
        )
    )
