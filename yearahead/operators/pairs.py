"""Within-group stock pairs, for jobs whose output is itself pairwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from yearahead.session import repartition_by_keys, materialize

STOCKS_PER_BLOCK = 64


def with_group_size(df: DataFrame, group_col: str, at_least: int = 1) -> DataFrame:
    """Add the group size as ``n_members``, dropping groups with fewer than ``at_least`` rows."""
    sizes_df = df.groupBy(group_col).agg(count("*").alias("n_members"))
    return df.join(
        materialize(sizes_df.filter(col("n_members") >= at_least)), group_col
    )


def blocked_self_join(
    df: DataFrame, group_col: str, diagonal: bool = False
) -> DataFrame:
    """Return ``(group_col, a, b)`` for each pair of rows in a group with ``a.stock < b.stock``.

    ``df`` must have the group size in ``n_members``. Large groups are hashed into blocks and each
    pair of blocks gets its own join key, so no key has more than about ``STOCKS_PER_BLOCK`` rows
    per side. If ``diagonal`` is true, each row is also paired with itself.
    """
    n_blocks = ceil(col("n_members") / STOCKS_PER_BLOCK)
    replicated_df = repartition_by_keys(df, group_col, "stock").select(
        group_col,
        pmod(xxhash64("stock"), n_blocks),
        explode(sequence(lit(0), n_blocks - 1)),
        struct(*[name for name in df.columns if name not in (group_col, "n_members")]),
    )
    join_keys = [group_col, "block_a", "block_b"]
    left_df = repartition_by_keys(
        replicated_df.toDF(group_col, "block_a", "block_b", "a"), *join_keys
    )
    right_df = replicated_df.toDF(group_col, "block_b", "block_a", "b")
    pair_filter = "a.stock <= b.stock" if diagonal else "a.stock < b.stock"
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter(pair_filter)
        .select(group_col, "a", "b")
    )
