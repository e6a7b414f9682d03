"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

Built = TypeVar("Built")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows but uses hundreds of megabytes off-heap for documents.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _BATCH_BYTES)


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, then add ``columns``."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unwrap_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform(seed: int, *keys: str | Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str | Column) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by taking the lowest key hashes."""
    sample_key = uniform(0x5A3D, *keys)
    # Pre-filter so that each task does not send its own `max_rows` candidates.
    fraction = (1.2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *inputs
) -> Callable[[], Built]:
    """Broadcast plain-data inputs; return a getter that calls ``factory`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["inputs"])
        return state["built"]

    return get_or_create
