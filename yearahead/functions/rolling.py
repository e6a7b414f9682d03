"""Window functions over the monthly return column ``ret``.

Frames are row-based, so the input must be dense: one row per series and month, null where the
return is missing. A statistic is null unless its frame is complete. All expressions share the same
partitioning and ordering, so any number of them costs one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, count, lag, product, when

from yearahead.functions.numeric import finite_or_null

BY_STOCK = ("stock",)


def monthly_window(partition_keys: Sequence[str] = BY_STOCK) -> WindowSpec:
    """Return a window spec partitioned by ``partition_keys`` and ordered by month."""
    return Window.partitionBy(*partition_keys).orderBy("date")


def lagged_return(months: int) -> Column:
    """Get the return from ``months`` months before each row."""
    return lag("ret", months).over(monthly_window())


def aggregate_complete_window(agg_expr: Column, start: int, end: int) -> Column:
    """Evaluate ``agg_expr`` over row offsets ``start`` to ``end``; null if any return is missing."""
    frame = monthly_window().rowsBetween(start, end)
    return when(count("ret").over(frame) == end - start + 1, agg_expr.over(frame))


def compound_growth(start: int, end: int) -> Column:
    """Compute the compound growth factor over month offsets ``start`` to ``end``.

    Uses a direct product, since a sum of logarithms is undefined for returns of -100% and below.
    Adding zero normalizes -0.0 to 0.0.
    """
    return finite_or_null(
        aggregate_complete_window(product(col("ret") + 1), start, end) + 0.0
    )
