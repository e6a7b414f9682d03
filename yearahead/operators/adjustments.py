"""Convert raw daily prices into total-return prices.

Quotes are deduplicated by stock and day, and corporate actions are aggregated to one multiplier per
quote, before any window runs over them. Each stock's window therefore has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    try_divide,
    when,
)

from yearahead.functions.months import MonthRange, truncate_to_month
from yearahead.functions.numeric import is_positive
from yearahead.functions.rolling import monthly_window
from yearahead.operators.panel import fill_months
from yearahead.operators.versions import VERSION, get_latest_versions
from yearahead.session import materialize

QUOTE_KEY = ["stock", "trade_date"]


def get_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each stock and day, if its close is finite and positive."""
    latest = get_latest_versions(
        quotes.withColumnRenamed("quote_id", VERSION), QUOTE_KEY
    )
    return latest.filter(is_positive("raw_close")).drop(VERSION)


def _compute_adjustment_multipliers(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each quote's multipliers from actions with an ex-date in (its date, next quote date].

    Exploding each quote into one row per day of that range turns the as-of join into an equi-join.
    """
    next_date = lead("trade_date").over(
        Window.partitionBy("stock").orderBy("trade_date")
    )
    prior_quotes = (
        quotes.select(
            *QUOTE_KEY, "raw_close", datediff(next_date, "trade_date").alias("n_days")
        )
        .withColumn("offset", explode(sequence(lit(1), "n_days")))
        .select(
            *QUOTE_KEY, "raw_close", date_add("trade_date", "offset").alias("ex_date")
        )
    )
    valid_actions = actions.filter(
        col("kind").isin("split", "dividend") & is_positive("amount")
    )
    split = expr("IF(kind = 'split', 1 / amount, 1)")
    dividend = expr(
        "IF(kind = 'dividend' AND amount < raw_close, 1 - amount / raw_close, 1)"
    )
    return (
        valid_actions.distinct()
        .join(prior_quotes, ["stock", "ex_date"])
        .groupBy(*QUOTE_KEY)
        .agg(
            product(split * dividend).alias("factor"),
            product(split).alias("split_factor"),
        )
    )


def adjust_quotes(quotes: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust the valid quotes, leaving each stock's last close unchanged.

    Adds ``factor`` for all later dividends and splits, ``split_factor`` for the splits alone, and
    ``adj_close``.
    """
    quotes = get_valid_quotes(quotes)
    reverse_window = (
        Window.partitionBy("stock")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_factors = {
        name: coalesce(product(name).over(reverse_window), lit(1.0))
        for name in ("factor", "split_factor")
    }
    return (
        quotes.join(_compute_adjustment_multipliers(quotes, actions), QUOTE_KEY, "left")
        .withColumns(cumulative_factors)
        .withColumn("adj_close", expr("raw_close * factor"))
    )


def monthly_bars(adjusted_quotes: DataFrame) -> DataFrame:
    """Aggregate adjusted quotes into one bar per stock and month, ignoring invalid prices."""

    def adjust_price(column: str) -> Column:
        return when(is_positive(column), col(column) * col("factor"))

    valid_open_date = when(is_positive("raw_open"), col("trade_date"))
    return adjusted_quotes.groupBy(
        "stock", truncate_to_month("trade_date").alias("date")
    ).agg(
        min_by(adjust_price("raw_open"), valid_open_date).alias("adj_open"),
        F.max(adjust_price("raw_high")).alias("adj_high"),
        F.min(adjust_price("raw_low")).alias("adj_low"),
        max_by("adj_close", "trade_date").alias("adj_close"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_days"),
    )


def month_end_returns(adjusted_quotes: DataFrame) -> DataFrame:
    """Build a dense panel of total returns and price returns between month-end quotes."""
    closes = {
        "total_ret": col("adj_close"),
        "price_ret": expr("raw_close * split_factor"),
    }
    month_ends = materialize(
        adjusted_quotes.groupBy(
            "stock", truncate_to_month("trade_date").alias("date")
        ).agg(
            *[max_by(close, "trade_date").alias(name) for name, close in closes.items()]
        )
    )
    months = MonthRange.of(month_ends)
    prior_window = monthly_window().rowsBetween(Window.unboundedPreceding, -1)
    return fill_months(month_ends, months.first, months.last).withColumns(
        {
            name: try_divide(name, last(name, True).over(prior_window)) - 1
            for name in closes
        }
    )
