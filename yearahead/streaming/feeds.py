"""Utilities for streaming a directory of Parquet files.

Late records are never dropped, because a restatement can arrive years after its month. The streams
therefore use no watermarks, and history is persisted in tables, where only storage limits its size.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yearahead.session import map_concurrently, task_count
from yearahead.sources import filesystem
from yearahead.sources.stages import Stages
from yearahead.sources.tables import SCHEMAS, table_path

# The arrival timestamp column for each feed.
ARRIVAL_TIME_COLUMNS = {
    "price_bars": "fetched_at",
    "stock_returns": "reported_at",
    "outside_forecasts": "submitted_at",
}

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, with one shuffle partition per task.

    A query copies the session config when it starts. Values set by the caller are not overridden.
    """
    with _query_start_lock:
        defaults = {
            "spark.sql.shuffle.partitions": task_count(spark),
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_foreach_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    run_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``stream``.

    The query resumes from the checkpoint in ``run_dir``. With a trigger ``interval`` such as
    ``"5 minutes"`` it keeps polling; otherwise it stops after processing all available data.
    An interrupted batch is reprocessed, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{run_dir}/progress")
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start()


class Backfill:
    """Processes stored tables as a single stream of roughly ``num_batches`` micro-batches.

    With ``replay``, a copy of each table is range-partitioned by arrival time, so records stream in
    their original arrival order; a changed table is replayed from the start. Otherwise, the source
    files are read in place, and later runs pick up newly added files. ``folder`` is the stream's
    output directory; different ``settings`` map to a different directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_names: Sequence[str],
        run_dir: str,
        num_batches: int,
        replay: bool,
        settings: Mapping | None = None,
    ) -> None:
        self._spark = spark
        self._batches = num_batches
        self._replay = replay
        self._paths = {name: table_path(data_dir, name) for name in table_names}
        sources = [
            filesystem.get_path_metadata(spark, path) if replay else path
            for path in self._paths.values()
        ]
        self.stages = Stages(spark, run_dir, {"sources": sources, "settings": settings})
        self.folder = self.stages.folder

    def _open(self, table_name: str) -> DataFrame:
        path = self._paths[table_name]
        if self._replay:
            num_files = self._batches * task_count(self._spark)
            source_df = self._spark.read.schema(SCHEMAS[table_name]).parquet(path)
            replay_df = source_df.repartitionByRange(
                num_files, ARRIVAL_TIME_COLUMNS[table_name]
            )
            path = self.stages.once(table_name, replay_df.write.parquet)
        files_per_batch = math.ceil(
            filesystem.count_data_files(self._spark, path) / self._batches
        )
        # Use a glob pattern so that the path can also refer to a single file.
        pattern = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
        return read_file_stream(
            self._spark, pattern, table_name, max(files_per_batch, 1)
        )

    def run(
        self,
        process_batch: Callable[[DataFrame], object],
        transform: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    ) -> None:
        """Union the tables by column name and call ``process_batch`` per batch until caught up."""
        streams = map_concurrently(self._spark, self._open, self._paths)
        union = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        start_foreach_batch_query(
            transform(union), process_batch, self.folder
        ).awaitTermination()
