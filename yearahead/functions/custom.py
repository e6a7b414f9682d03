"""Rolling features computed by user-defined Python functions.

A function takes one complete window as a pandas Series, oldest return first, and returns a scalar.
Functions decorated with :func:`vectorized` take a batch of windows instead, which is much faster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from yearahead.functions.past_window import TrailingWindow
from yearahead.session import register_pickle_by_value

register_pickle_by_value(__name__)


def vectorized(function: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Mark a function as mapping a matrix with one window per row to one scalar per row."""
    function.takes_many_windows = True
    return function


@vectorized
def return_range(windows: np.ndarray) -> np.ndarray:
    """Compute the maximum minus the minimum return in each window."""
    return np.ptp(windows, axis=1)


@vectorized
def max_drawdown(windows: np.ndarray) -> np.ndarray:
    """Compute the largest peak-to-trough decline in each window, as a fraction of the peak."""
    wealth = np.cumprod(1 + windows, axis=1)
    running_peak = np.maximum(np.maximum.accumulate(wealth, axis=1), 1)
    return (1 - wealth / running_peak).max(axis=1)


def apply_trailing_window(
    function: Callable, trailing_window: TrailingWindow
) -> Column:
    """Apply ``function`` to each row's trailing window of returns.

    Incomplete windows yield null without calling ``function``. Non-finite results also become null.
    """
    length = trailing_window.length

    @arrow_udf("double")
    def evaluate(returns: pa.Array) -> pa.Array:
        values = returns.fill_null([None] * length).flatten()
        windows = values.to_numpy(zero_copy_only=False).reshape(-1, length)
        # Use a column-major layout, since NumPy is slow to reduce over many short rows.
        by_month = np.ascontiguousarray(windows.T)
        is_complete = ~np.isnan(by_month).any(axis=0)
        windows, results = by_month.compress(is_complete, axis=1).T, np.full(
            len(returns), np.nan
        )
        if not getattr(function, "takes_many_windows", False):
            results[is_complete] = [function(pd.Series(window)) for window in windows]
        elif len(windows):
            results[is_complete] = function(windows)
        return pa.array(results, mask=~np.isfinite(results))

    return evaluate(expr(trailing_window.array))
