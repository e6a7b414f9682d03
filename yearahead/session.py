"""Spark session setup and helpers for shared storage, parallelism and broadcasts."""

from __future__ import annotations

import logging
import posixpath
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearahead.sources.filesystem import escape_glob

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
MAX_BROADCAST_ROWS = 200_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Jobs and micro-batches repeat the same stages; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Small row groups limit per-task buffer memory, and small pages allow fine-grained data skipping.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.row.count.limit": 8192,
    "parquet.size.statistics.enabled": False,
}

# Computed doubles are high-cardinality and unsorted, so these options only add overhead.
_DISABLED_NUMERIC_OPTIONS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
)

_PARTITION_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("yearahead")
    builder = builder.config(map=SESSION_SETTINGS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="yearahead-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory.

    A job therefore needs an explicit ``output_dir`` to resume or replace an earlier run.
    """
    resolved_dir = output_dir or f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
    logger.info("%s writes to %s", job, resolved_dir)
    return resolved_dir


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Like :func:`resolve_output_dir`, but isolate the job's state in its own subdirectory."""
    return resolve_output_dir(spark, output_dir and f"{output_dir}/{job}", job)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write Parquet with options tuned for tables of mostly computed numeric columns."""
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    col_options = {
        f"{option}#{name}": False
        for option in _DISABLED_NUMERIC_OPTIONS
        for name in double_cols
    }
    rows.write.options(**_PARQUET_WRITE_OPTIONS, **col_options).parquet(path)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for wide tables that are read repeatedly.

    Parquet supports column pruning, whereas a checkpoint is fully deserialized on every read.
    Unlike a checkpoint, the files remain until the shared directory is cleared.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/columns-{uuid.uuid4().hex}"
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``.

    Expects a narrow, materialized DataFrame. Triggers a count unless ``n_rows`` is given.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return rows.hint("broadcast") if n_rows <= MAX_BROADCAST_ROWS else rows


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use for a wide stage.

    If none is configured, use the default parallelism, with a minimum of 200 outside local mode.
    """
    sc = spark.sparkContext
    for setting in _PARTITION_SETTINGS:
        if configured := spark.conf.get(setting, None):
            return int(configured)
    return max(sc.defaultParallelism, 1 if sc.master.startswith("local") else 200)


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``rows`` with an explicit partition count before a compute-heavy step.

    Adaptive execution sizes partitions by bytes alone and would coalesce them into too few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def call_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
