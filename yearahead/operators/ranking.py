"""Exact running totals and ranks within groups that are too large for one task.

A window partitioned by month would sort all of a month's stocks in a single task. Instead, rows
are range-partitioned, running totals are computed within each partition, and offsets are joined
from a table with one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from yearahead.session import materialize, task_count


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before`` and its sum as ``total``.

    ``order_cols`` must be unique within a group. Empty ``group_cols`` puts all rows in one group.
    """
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), *group_cols, *order_cols
    )
    # Range bounds are sampled, so materialize to keep partition IDs stable across both reads.
    helper_cols = {"_range": spark_partition_id(), "_weight": weight, "_all": lit(True)}
    partitioned_df = materialize(partitioned_df.withColumns(helper_cols))
    group_cols = group_cols or ["_all"]
    keys = [*group_cols, "_range"]

    def sum_preceding_weights(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_total = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_weight")

    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            sum_preceding_weights(group_cols, ["_range"]).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*group_cols)).alias("total"),
        )
    )
    return (
        partitioned_df.withColumn("before", sum_preceding_weights(keys, order_cols))
        .join(offsets_df, keys)
        .select(*df.columns, expr("before + _offset AS before"), "total")
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the group size as ``total``."""
    return with_running_total(df, group_cols, order_cols, lit(1)).withColumnRenamed(
        "before", "position"
    )


def mean_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the one-based ascending ``rank`` of each distinct value per group, averaging ties."""
    counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("n_tied"))
    ranked_df = with_running_total(counts_df, group_cols, [value_col], col("n_tied"))
    return ranked_df.select(
        *group_cols, value_col, expr("before + (n_tied + 1) / 2 AS rank")
    )
