"""Skew-aware joins that keep partitions balanced regardless of the session configuration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from yearahead import session
from yearahead.session import broadcast_if_small, materialize, task_count

BROADCAST_KEYS = 20_000
ROWS_PER_KEY = 10_000

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8

# Expected number of sampled rows for a key at the ``ROWS_PER_KEY`` threshold.
_COUNTED_ROWS_PER_KEY = 100


def _broadcast_key_limit(df: DataFrame) -> int:
    """Return how many keys to broadcast so no remaining key exceeds one task's share of rows."""
    return max(BROADCAST_KEYS, task_count(df.sparkSession))


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, weight: str, spread: str
) -> DataFrame:
    """Left-join a narrow lookup table with one row per ``key`` and its frequency in ``weight``.

    The most frequent keys use a broadcast join. Any remaining keys use a shuffle join, in which
    already matched rows are distributed by the hash of their ``spread`` column to avoid skew.
    The join is null-safe: null keys match each other.
    """
    lookup_df, broadcast_limit = materialize(lookup_df), _broadcast_key_limit(df)
    value_cols = [name for name in lookup_df.columns if name != key]

    def pack_values(source_df: DataFrame, name: str) -> DataFrame:
        return source_df.select(col(key).alias("_key"), struct(*value_cols).alias(name))

    keys_match = col(key).eqNullSafe(col("_key"))
    if lookup_df.count() <= broadcast_limit:
        joined_df = df.join(
            broadcast(pack_values(lookup_df, "_found")), keys_match, "left"
        )
        return joined_df.select(*df.columns, "_found.*")

    hot_lookup_df = pack_values(
        lookup_df.orderBy(desc(weight), key).limit(broadcast_limit), "_heavy"
    )
    shuffle_key = when(col("_heavy").isNull(), xxhash64(key)).otherwise(
        xxhash64(key, spread)
    )
    return (
        df.join(broadcast(hot_lookup_df), keys_match, "left")
        .drop("_key")
        .join(
            pack_values(lookup_df, "_light"),
            keys_match & (shuffle_key == xxhash64("_key")),
            "left",
        )
        .withColumn("_found", coalesce("_heavy", "_light"))
        .select(*df.columns, "_found.*")
    )


def join_evenly(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Inner-join like :func:`skew_aware_left_join`, computing key frequencies from ``df``."""
    if lookup_df.count() <= _broadcast_key_limit(df):
        return df.join(broadcast(lookup_df), key)
    weighted_df = lookup_df.join(df.groupBy(key).agg(count("*").alias("_n_rows")), key)
    return (
        skew_aware_left_join(df, weighted_df, key, "_n_rows", spread)
        .dropna(subset="_n_rows")
        .drop("_n_rows")
    )


def skew_aware_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, which must contain distinct keys.

    Rows are shuffled only if both the included and excluded key sets are too large to broadcast.
    """
    if keys_df.count() <= _broadcast_key_limit(df):
        return df.join(broadcast(keys_df), key)
    df = df.select(key, *df.drop(key).columns).filter(isnotnull(key))
    excluded_keys_df = materialize(
        df.select(key).distinct().join(keys_df, key, "left_anti")
    )
    if excluded_keys_df.count() <= session.MAX_BROADCAST_ROWS:
        return df.join(broadcast(excluded_keys_df), key, "left_anti")
    return join_evenly(df, keys_df, key, spread)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into unskewed rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot if it has more than about ``ROWS_PER_KEY`` rows. Counts are estimated from a
    sample, as in range partitioning. All rows for a key end up in the same output. Hot keys beyond
    the broadcast limit are too small to overload a task and are treated as unskewed.
    """
    fraction = min(_COUNTED_ROWS_PER_KEY / ROWS_PER_KEY, 1.0)
    counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    candidates_df = counts_df.filter(col("count") > fraction * ROWS_PER_KEY).orderBy(
        desc("count"), key
    )
    hot_keys_df = materialize(candidates_df.limit(_broadcast_key_limit(df)).select(key))
    if not hot_keys_df.count():
        return df, None
    hot_keys_df = broadcast(hot_keys_df)
    return df.join(hot_keys_df, key, "left_anti"), df.join(
        hot_keys_df, key, "left_semi"
    )


class HotKeys:
    """Values of ``key`` with over ``ROWS_PER_KEY`` rows, computed once and reused across joins."""

    def __init__(self, df: DataFrame, key: str) -> None:
        counts_df = df.groupBy(col(key).alias("_hot")).count()
        self._keys = materialize(
            counts_df.filter(col("count") > ROWS_PER_KEY).select("_hot")
        )
        self._n_keys = self._keys.count()

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        spread: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner or left join, where the first column of ``on`` is the skewed key.

        For hot keys, ``df`` is salted by ``spread`` and ``lookup_df`` is replicated for every salt.
        """
        if not self._n_keys:
            return df.join(lookup_df, list(on), how)
        hot_keys_df = broadcast_if_small(self._keys, self._n_keys)
        n_salts = nvl2(
            "_hot", lit(_SALTS_PER_TASK * task_count(df.sparkSession)), lit(1)
        )

        def with_salt(source_df: DataFrame, salt: Column) -> DataFrame:
            flagged_df = source_df.join(hot_keys_df, col(on[0]) == col("_hot"), "left")
            return flagged_df.withColumn("_salt", salt).drop("_hot")

        salted_df = with_salt(df, pmod(F.hash(spread), n_salts))
        replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Inner-join a narrow, materialized ``df`` with a lookup table too wide to broadcast.

    Keys with more than ``ROWS_PER_KEY`` rows are salted, and their lookup rows replicated per salt.
    """
    hot_keys_df = materialize(
        df.groupBy(key).count().filter(col("count") > ROWS_PER_KEY).select(key)
    )
    if not (n_hot_keys := hot_keys_df.count()):
        return lookup_df.join(broadcast_if_small(df), key)
    hot_keys_df = broadcast_if_small(hot_keys_df, n_hot_keys)
    n_salts = lit(_SALTS_PER_TASK * task_count(df.sparkSession)).cast("long")
    replicated_df = lookup_df.join(hot_keys_df, key).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_df = df.join(hot_keys_df, key).withColumn(
        "_salt", pmod(xxhash64(spread), n_salts)
    )
    unskewed_df = lookup_df.join(df.join(hot_keys_df, key, "left_anti"), key)
    return unskewed_df.unionByName(
        replicated_df.join(salted_df, [key, "_salt"]).drop("_salt")
    )
