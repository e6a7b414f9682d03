"""Latest-version deduplication for feeds with duplicate and restated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

VERSION = "version"
VERSION_TYPE = "decimal(38, 0)"


def version_of(arrival_col: str, id_col: str) -> Column:
    """Build a numeric version that orders records by arrival time, then by id.

    A struct would give the same order but force Spark to sort the whole feed; a decimal lets
    :func:`get_latest_versions` use a hash aggregation.
    """
    micros = f"CAST(unix_micros({arrival_col}) AS DECIMAL(18, 0))"
    return expr(f"{micros} * {2**64}BD + {id_col}").alias(VERSION)


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the record with the highest ``version`` per key, preserving its null values.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per input
    partition. ``extra_aggs`` are additional aggregates over all versions of a key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, VERSION)]
    return df.groupBy(*keys).agg(
        *[expr(f"max_by(`{name}`, {VERSION}) AS `{name}`") for name in value_cols],
        F.max(VERSION).alias(VERSION),
        *extra_aggs,
    )
