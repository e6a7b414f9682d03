"""Seeded global shuffle of a corpus into shards of equal row counts. Runs in the JVM.

Records are hash-partitioned into buckets that fit in memory, and each bucket is permuted with
Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of the corpus, which is
split into shards. The full records cross the network only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from yearahead.llm.frames import let, unwrap_row, wrap_row
from yearahead.operators.ranking import with_running_total
from yearahead.session import materialize, task_count

BUCKET_BYTES = 8 << 20


def record_bytes(text: str | Column = "text") -> Column:
    """Return the record size in bytes: the UTF-8 text length (0 if null) plus 8 for the id."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 8


def fisher_yates(n: Column, swap_index: Callable[[Column], Column]) -> Column:
    """Return the final positions of ``n`` items when step i swaps i and ``swap_index(i)`` <= i.

    Spark arrays are immutable, so the swaps are traced as a graph instead, in O(n log n). Step i
    creates two nodes: 2i + 1 for item i at position ``swap_index(i)``, and 2i for the displaced
    item at position i. Sorting the nodes by position shows which step displaces each one, and hence
    its successor. Pointer doubling then resolves every item's first node to its last.
    """

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high.cast("long"), 32) + low

    def high_bits(packed: Column) -> Column:
        return shiftright(packed, 32)

    def low_bits(packed: Column) -> Column:
        return packed.bitwiseAND(2**32 - 1).cast("int")

    def get_position(node: Column) -> Column:
        step = shiftright(node, 1)
        return when(node % 2 == 1, swap_index(step)).otherwise(step).cast("int")

    def find_successors(by_position: Column) -> Column:
        def link_successor(entry: Column, idx: Column) -> Column:
            next_entry = get(by_position, idx + 1)
            successor = when(
                high_bits(next_entry) == high_bits(entry), low_bits(next_entry) - 1
            ).otherwise(low_bits(entry))
            return pack(low_bits(entry), successor)

        return transform(sort_array(transform(by_position, link_successor)), low_bits)

    n = n.cast("int")
    nodes = transform(
        sequence(lit(0), 2 * n - 1), lambda node: pack(get_position(node), node)
    )
    return aggregate(
        sequence(lit(0), ceil(log2(n))),
        let(sort_array(nodes), find_successors),
        lambda successors, _: transform(successors, lambda node: successors[node]),
        lambda last: transform(
            sequence(lit(0), n - 1), lambda i: get_position(last[2 * i + 1])
        ),
    )


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id", "text"),
    size: Column | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a 0-based ``slot``. Shard row counts differ by at most one.

    The order is independent of input partitioning. It depends on the ``keys``, the seed and the
    number of buckets, which is derived from the total ``size`` (by default :func:`record_bytes`).
    Null, empty and very long texts are handled like any other, and rows with duplicate keys each
    get a slot. Empty input returns an empty DataFrame. Other columns pass through; existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = record_bytes() if size is None else size
    rows = wrap_row(docs, draw=xxhash64(lit(seed), *keys), size=size)
    row_hashes = materialize(rows.select("draw", "size"))
    n_rows, n_bytes = row_hashes.agg(count("*"), F.sum("size")).first()
    n_buckets = max(n_shards, math.ceil((n_bytes or 0) / bucket_bytes))
    n_tasks = min(n_buckets, task_count(docs.sparkSession))
    bucket = pmod("draw", lit(n_buckets))

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        """Put adjacent buckets in the same partition so that each file holds consecutive slots."""
        partition_id = expr(f"int(bucket * {n_tasks} div {n_buckets})")
        return df.withColumn("task", partition_id).repartitionById(n_tasks, "task")

    def get_swap_index(step: Column) -> Column:
        return pmod(xxhash64(lit(seed), "bucket", step), step + 1)

    counts = row_hashes.groupBy(bucket.alias("bucket")).count()
    permutations = repartition_by_bucket(
        with_running_total(counts, [], ["bucket"], col("count"))
    )
    permutations = permutations.withColumn(
        "places", fisher_yates(col("count"), get_swap_index)
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("task", "bucket").orderBy("draw")) - 1
    )
    shard_start = expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    sharded = (
        repartition_by_bucket(rows.withColumn("bucket", bucket))
        .withColumn("arrival", index_in_bucket)
        .join(permutations.hint("merge"), ["task", "bucket"])
        .withColumn("position", expr("before + places[arrival]"))
        .withColumn("shard", expr(f"int(position * {n_shards} div {max(n_rows, 1)})"))
        .withColumn("slot", col("position") - shard_start)
    )
    return unwrap_row(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new directory and read it back.

    Within each shard, file names sort in slot order.
    """
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(output_dir)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
