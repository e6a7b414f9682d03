"""Evaluate forecasts by their cross-sectional ranking of stocks within each month.

A model's monthly forecasts scale with the stock universe, so they are never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    row_number,
)

from yearahead.functions.numeric import correlation
from yearahead.functions.rolling import monthly_window
from yearahead.operators.panel import STOCK_MONTH
from yearahead.operators.ranking import mean_ranks, with_position
from yearahead.session import materialize, map_concurrently

MODEL_MONTH = ["model_name", "date"]

# Round labels to this many decimals before ranking, so floating-point noise cannot break a tie.
_LABEL_DECIMALS = 9


def rank_correlations(forecasts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute Spearman correlation with the labels and directional hit rate per model and month."""
    pairs_df = materialize(
        forecasts_df.join(labels_df, STOCK_MONTH).select(
            *MODEL_MONTH,
            "predicted",
            F.round("target", _LABEL_DECIMALS).alias("target"),
        )
    )

    def rank_column(column: str) -> DataFrame:
        return mean_ranks(pairs_df, MODEL_MONTH, column).withColumnRenamed(
            "rank", f"{column}_rank"
        )

    predicted_ranks_df, target_ranks_df = map_concurrently(
        pairs_df.sparkSession, rank_column, ["predicted", "target"]
    )
    return (
        pairs_df.join(predicted_ranks_df, [*MODEL_MONTH, "predicted"])
        .join(target_ranks_df, [*MODEL_MONTH, "target"])
        .groupBy(*MODEL_MONTH)
        .agg(
            count("*").alias("n_stocks"),
            correlation("predicted_rank", "target_rank").alias("rank_corr"),
            expr("avg(int((predicted > 0) = (target > 0))) AS hit_rate"),
        )
    )


def decile_returns(forecasts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute the mean predicted and realised returns per model, month and forecast decile."""
    # Clamp the mean so rounding error cannot push a decile of tied values above the next decile.
    mean_predicted = least(
        greatest(avg("predicted"), F.min("predicted")), F.max("predicted")
    )
    return (
        with_position(forecasts_df, MODEL_MONTH, ["predicted", "stock"])
        .join(labels_df, STOCK_MONTH, "left")
        .groupBy(*MODEL_MONTH, expr("int(10 * position DIV total) + 1 AS decile"))
        .agg(
            count("*").alias("n_stocks"),
            mean_predicted.alias("mean_predicted"),
            count("target").alias("n_labelled"),
            avg("target").alias("mean_target"),
        )
    )


def select_top_forecasts(forecasts_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest forecasts per model and month.

    ``is_new`` flags stocks that were not in the previous month's list. Spark applies the limit in
    every task before the shuffle, so only each partition's top rows are shuffled.
    """
    rank_window = Window.partitionBy(*MODEL_MONTH).orderBy(desc("predicted"), "stock")
    prev_listed_date = lag("date").over(monthly_window(["model_name", "stock"]))
    return (
        forecasts_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("is_new", ~prev_listed_date.eqNullSafe(add_months("date", -1)))
        .select(*MODEL_MONTH, "place", "stock", "predicted", "is_new")
    )
