"""Numeric expressions that return null for missing or undefined values, never NaN or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    greatest,
    stddev_pop,
    try_divide,
    when,
)


def finite_or_null(value: str | Column) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def is_positive(column: str) -> Column:
    """Return whether the value is finite and greater than zero; null for null input."""
    return expr(f"{column} > 0 AND {column} < double('inf')")


def is_non_constant(value: str | Column) -> Column:
    """Return an aggregate that checks for more than one distinct value.

    Variance is unreliable here: merging partial variances of equal values leaves rounding error.
    """
    return F.min(value) < F.max(value)


def differs_beyond_tolerance(min_value: Column, max_value: Column) -> Column:
    """Return whether two means differ by more than the rounding error from summation order."""
    return max_value - min_value > 1e-13 * greatest(F.abs(min_value), F.abs(max_value))


def correlation(x: str | Column, y: str | Column) -> Column:
    """Return the Pearson correlation as an aggregate; null if either input is constant.

    ``x`` and ``y`` must be null in the same rows. The built-in ``corr`` fails on constant input
    in ANSI mode.
    """
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), coefficient)


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns of equal length."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, p) -> s + p)"
    )
