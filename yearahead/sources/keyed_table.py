"""A Parquet table with one current row per key, for incremental jobs that upsert."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    nvl,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from yearahead.functions.clock import to_utc_date
from yearahead.functions.months import MonthRange, to_month_index
from yearahead.operators.versions import VERSION, get_latest_versions
from yearahead.session import broadcast_if_small, materialize, small_table, task_count
from yearahead.sources import filesystem

# Number of hash slots (``cell`` values) for tickers. Each table bucket is a group of slots.
N_HASH_SLOTS = 4096

# Column that marks rows as already repartitioned for writing.
LANE = "_lane"

_TASKS_PER_BUCKET = 4
_UNDATED = date(1970, 1, 1)
_STATE_FILE = "_state.json"


def stock_hash_slot() -> Column:
    """Return the hash slot of the ``stock`` column."""
    return pmod(xxhash64("stock"), lit(N_HASH_SLOTS)).cast("int")


@dataclass(frozen=True)
class Extent:
    """The min and max month index per hash slot, used for partition pruning."""

    months: dict[int, tuple[float, float]]

    @classmethod
    def of(
        cls, df: DataFrame, date_col: str | Column = "date", cell: Column | None = None
    ) -> Extent:
        """Compute the extent of rows with a ``stock`` column. A null date is unbounded."""
        month = to_month_index(date_col).cast("double")
        bounds = (F.min(nvl(month, lit(-math.inf))), F.max(nvl(month, lit(math.inf))))
        slot_bounds = (
            df.groupBy(stock_hash_slot() if cell is None else cell)
            .agg(*bounds)
            .collect()
        )
        return cls({slot: (first, last) for slot, first, last in slot_bounds})

    @classmethod
    def everywhere(cls, months: MonthRange) -> Extent:
        """Return an extent covering ``months`` for all stocks."""
        bounds = tuple(
            12 * (day.year - 1970) + day.month - 1
            for day in (months.first, months.last)
        )
        return cls(dict.fromkeys(range(N_HASH_SLOTS) if months else (), bounds))

    def padded(self, before: float = 0, after: float = 0) -> Extent:
        """Widen each range by ``before`` and ``after`` months; either may be infinite."""
        return Extent(
            {
                slot: (first - before, last + after)
                for slot, (first, last) in self.months.items()
            }
        )

    def covers(self, cell: Column) -> Column:
        """Return whether a row's ``date`` is within the month range of its hash slot."""
        bounds_json = json.dumps(
            [self.months.get(slot, (1, 0)) for slot in range(N_HASH_SLOTS)]
        )
        bounds = from_json(lit(bounds_json), "array<array<double>>")[cell]
        return to_month_index("date").between(bounds[0], bounds[1])


class KeyedTable:
    """A merge-on-read table, partitioned by year and stock bucket for partition pruning.

    The year comes from the ``date`` or ``ts`` key, and the bucket from the ``stock`` or ``cell``
    key. The number of buckets is set by the size of the cluster that first writes the table.
    If that writer sets ``aligned``, the hash slots match Spark's hash partitioning by ``stock``,
    so per-stock results can be written without another shuffle.

    Each write adds a directory with only the changed rows and becomes visible once committed.
    Partial writes are therefore never read, and existing DataFrames stay valid. The latest write
    of a key wins, unless ``schema`` has a ``version`` column: then the highest version wins,
    regardless of write order. A partition is compacted after ``compact_after`` writes to it.

    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        aligned: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._compact_after = compact_after
        self._stored_schema = f"{schema}, _write int, _deleted boolean"
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        date_exprs = {"date": col("date"), "ts": to_utc_date("ts")}
        slot_exprs = {"stock": stock_hash_slot(), "cell": col("cell")}
        self._day = next(
            (date_exprs[key] for key in keys if key in date_exprs), lit(_UNDATED)
        )
        self._cell = next(
            (slot_exprs[key] for key in keys if key in slot_exprs), lit(0)
        )
        n_buckets = min(math.ceil(task_count(spark) / _TASKS_PER_BUCKET), N_HASH_SLOTS)
        self._known = {"number": 0, "n_buckets": n_buckets, "writes": {}, "note": None}
        if aligned:
            self._known["n_cells"] = task_count(spark)

    def _state(self) -> dict:
        """Return the latest committed state, including the ``writes`` in each partition."""
        next_commit_dir = f"{self._path}/{self._known['number'] + 1:09d}"
        if filesystem.list_committed_dirs(self._spark, next_commit_dir):
            latest = filesystem.list_committed_dirs(self._spark, self._path, depth=2)[
                -1
            ]
            self._known = json.loads(
                filesystem.read_text(self._spark, f"{latest}/{_STATE_FILE}")
            )
        return self._known

    @property
    def cell(self) -> Column:
        """The hash slot expression to use for an :class:`Extent` of this table."""
        n_slots = self._state().get("n_cells")
        return (pmod(F.hash("stock"), lit(n_slots)) if n_slots else self._cell).alias(
            "cell"
        )

    @property
    def note(self):
        """The latest user metadata committed with a write, such as a calendar, or ``None``."""
        return self._state()["note"]

    @property
    def is_blank(self) -> bool:
        """Whether the table has no rows, current or superseded. Reads only metadata."""
        return not self._state()["writes"]

    def _partitions(self, extent: Extent | None) -> dict[str, list[str]]:
        state = self._state()
        if extent is None:
            return state["writes"]
        ranges: dict[int, set] = {}
        for slot, bounds in extent.months.items():
            ranges.setdefault(slot % state["n_buckets"], set()).add(bounds)

        def overlaps(year: int, bucket: int) -> bool:
            january = 12 * (year - 1970)
            return any(
                first < january + 12 and last >= january
                for first, last in ranges.get(bucket, ())
            )

        return {
            part: writes
            for part, writes in state["writes"].items()
            if overlaps(*map(int, part.split("_")))
        }

    def _folders(self, partitions: Iterable[tuple[str, list[str]]]) -> list[str]:
        return [
            f"{self._path}/{write}/part={part}"
            for part, writes in partitions
            for write in writes
        ]

    def _scan(self, partitions: Iterable[tuple[str, list[str]]]) -> DataFrame:
        if paths := self._folders(partitions):
            return self._spark.read.schema(self._stored_schema).parquet(*paths)
        return small_table(self._spark, [], self._stored_schema)

    def _write(
        self, df: DataFrame, replacing: Iterable[str] = (), note=None
    ) -> DataFrame:
        state = self._state()
        commit_number = state["number"] + 1
        write_id = f"{commit_number:09d}/{uuid.uuid4().hex[:12]}"
        write_dir = f"{self._path}/{write_id}"
        part = concat_ws(
            "_", zeroifnull(F.year(self._day)), self.cell % state["n_buckets"]
        )
        output = df.withColumns({"_write": lit(commit_number), "part": part})
        output = (
            output.drop(LANE)
            if LANE in df.columns
            else output.hint("rebalance", "part")
        )
        output.write.partitionBy("part").parquet(write_dir, compression="zstd")

        writes = {
            part: ids for part, ids in state["writes"].items() if part not in replacing
        }
        for partition_dir in filesystem.glob_paths(self._spark, write_dir, "part=*"):
            partition_name = partition_dir.rpartition("=")[2]
            writes[partition_name] = [*writes.get(partition_name, ()), write_id]
        note = state["note"] if note is None else note
        state = state | {"number": commit_number, "writes": writes, "note": note}
        filesystem.write_text(
            self._spark, f"{write_dir}/{_STATE_FILE}", json.dumps(state)
        )
        filesystem.mark_finished(self._spark, write_dir)
        self._known = state
        return (
            self._spark.read.schema(df.drop(LANE).schema)
            .parquet(write_dir)
            .drop("part")
        )

    def _resolve(self, df: DataFrame, n_writes: int) -> DataFrame:
        if VERSION in self._columns:
            df = df.drop("_write", "_deleted")
            return get_latest_versions(df, self._keys) if n_writes > 1 else df
        if n_writes > 1:
            df = get_latest_versions(
                df.withColumnRenamed("_write", VERSION), self._keys
            )
        return df.filter("_deleted IS NOT TRUE").drop("_write", "_deleted", VERSION)

    def all_versions(self, extent: Extent | None = None) -> DataFrame:
        """Read the stored rows, including superseded versions, without a shuffle."""
        return self._scan(self._partitions(extent).items()).drop("_write", "_deleted")

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        partitions = self._partitions(None).items()
        n_writes = max((len(writes) for _, writes in partitions), default=0)
        if VERSION in self._columns or n_writes < 2:
            return self._resolve(self._scan(partitions), n_writes)
        # Deduplicate only the deltas. While they are small, the base rows avoid a shuffle.
        base = self._resolve(
            self._scan((part, writes[:1]) for part, writes in partitions), 1
        )
        deltas = self._scan((part, writes[1:]) for part, writes in partitions)
        unchanged = base.join(deltas, self._keys, "left_anti")
        return unchanged.unionByName(self._resolve(deltas, n_writes - 1))

    def read_part(
        self, extent: Extent, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the current rows in the extent's partitions whose keys pass ``key_filter``."""
        partitions = self._partitions(extent)
        n_writes = max(map(len, partitions.values()), default=0)
        return self._resolve(key_filter(self._scan(partitions.items())), n_writes)

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the current rows whose keys occur in ``df``."""
        if not self._partitions(None):
            return self.read()
        keys = materialize(df.select(*self._keys).distinct())
        extent, keys = Extent.of(keys, self._day, self.cell), broadcast_if_small(keys)
        return self.read_part(
            extent, lambda stored: stored.join(keys, self._keys, "left_semi")
        )

    def in_lanes(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by stock, with a single bucket per task, and add ``LANE``.

        Rows that keep this column are written without repartitioning, so columns computed per
        ``LANE`` and stock before the write are never shuffled. An aligned table skips the shuffle
        if ``df`` is already hash-partitioned by stock into the same number of partitions.
        """
        state = self._state()
        min_partitions = state.get("n_cells", state["n_buckets"])
        n_partitions = min_partitions * math.ceil(
            task_count(self._spark) / min_partitions
        )
        if "n_cells" in state:
            # Spark tracks the hash partitioning by stock, so the column is only a marker.
            return df.repartition(n_partitions, "stock").withColumn(LANE, lit(0))
        return df.withColumn(LANE, self._cell % n_partitions).repartitionById(
            n_partitions, LANE
        )

    def upsert(self, df: DataFrame, note=None) -> DataFrame:
        """Upsert ``df``, whose keys must be unique, and return the written rows.

        ``note`` is optional JSON-serializable metadata stored in the same commit.
        """
        partitions = self._partitions(None).items()
        if to_compact := {
            part: ids for part, ids in partitions if len(ids) >= self._compact_after
        }:
            current = self._resolve(self._scan(to_compact.items()), self._compact_after)
            self._write(current, replacing=to_compact)
        return self._write(df, note=note)

    def replace(self, existing: DataFrame, replacement: DataFrame, note=None) -> None:
        """Replace the ``existing`` subset with ``replacement``, writing only the changed rows."""
        value_cols = [name for name in self._columns if name not in self._keys]
        old, new = (
            df.select(*self._keys, struct(*value_cols).alias(name))
            for df, name in ((existing, "old"), (replacement, "new"))
        )
        changed = old.join(new, self._keys, "full").filter("NOT old <=> new")
        self.upsert(
            changed.selectExpr(*self._keys, "new.*", "new IS NULL AS _deleted"), note
        )

    def replaced_folders(self) -> list[str]:
        """List directories replaced by compaction. Delete them only once no job reads them."""
        state = self._state()
        active = {
            (write, f"part={part}")
            for part, writes in state["writes"].items()
            for write in writes
        }

        def is_obsolete(partition_dir: str) -> bool:
            *_, commit, attempt, part = partition_dir.split("/")
            return (
                int(commit) <= state["number"]
                and (f"{commit}/{attempt}", part) not in active
            )

        return list(
            filter(
                is_obsolete,
                filesystem.glob_paths(self._spark, self._path, "*/*/part=*"),
            )
        )
