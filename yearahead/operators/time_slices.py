"""Skew-resistant window operations that spread a hot stock's bars across multiple tasks.

Bars are range-partitioned by stock and time into slices of similar size. Most stocks fit in one
slice, while a hot stock spans a number proportional to its row count, even if its bars are bursty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from yearahead.operators.joins import split_hot_keys
from yearahead.operators.versions import VERSION
from yearahead.session import repartition_by_keys, materialize, task_count

_SLICE_KEY = ["stock", "slice"]

# Sentinel slice id for stocks that are not range-partitioned.
_UNSLICED = -1


def latest_before(value: Column, keys: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)


def with_slices(
    bars: DataFrame, n_slices: int | None = None, only_busy: bool = False
) -> DataFrame:
    """Add a ``slice`` id to each bar, using one slice per task by default.

    With ``only_busy``, only hot stocks are sliced, which saves two shuffles for the rest. Use it
    with materialized ``bars``, since detecting hot keys takes extra passes over the data.
    """
    cold_df, hot_df = split_hot_keys(bars, "stock") if only_busy else (None, bars)
    parts = [] if cold_df is None else [cold_df.withColumn("slice", lit(_UNSLICED))]
    if hot_df is not None:
        sliced_df = hot_df.repartitionByRange(
            n_slices or task_count(bars.sparkSession), "stock", "ts"
        )
        # Range bounds are sampled, so materialize the slice ids to keep them stable across reads.
        parts.append(materialize(sliced_df.withColumn("slice", spark_partition_id())))
    return repartition_by_keys(reduce(DataFrame.unionByName, parts), *_SLICE_KEY)


def deduplicate_within_slices(bars: DataFrame) -> DataFrame:
    """Keep the highest ``version`` of each bar.

    Expects the output of :func:`with_slices`, with few versions per bar. Requires no shuffle and
    shares its sort with :func:`with_previous`.
    """
    next_ts = lead("ts").over(Window.partitionBy(*_SLICE_KEY).orderBy("ts", VERSION))
    return (
        bars.withColumn("_next", next_ts)
        .filter("_next IS DISTINCT FROM ts")
        .drop("_next")
    )


def with_previous(bars: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the latest non-null ``value`` from a stock's earlier bars, with unbounded lookback.

    ``bars`` must come from :func:`with_slices`. The window runs within each slice, and a small
    lookup table carries a stock's last value forward to its later slices.
    """
    carryover_df = (
        bars.filter(col("slice") != _UNSLICED)
        .groupBy(*_SLICE_KEY)
        .agg(max_by(value, when(value.isNotNull(), col("ts"))).alias("_final"))
        .select(
            *_SLICE_KEY,
            latest_before(col("_final"), ["stock"], "slice").alias("_handed"),
        )
        .dropna(subset="_handed")
    )
    # The broadcast has at most one row per slice: only its first stock can start in an earlier one.
    return (
        bars.withColumn(output_col, latest_before(value, _SLICE_KEY, "ts"))
        .join(broadcast(carryover_df), _SLICE_KEY, "left")
        .withColumn(output_col, coalesce(output_col, "_handed"))
        .drop("_handed")
    )
