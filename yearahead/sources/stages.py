"""Checkpoint the stages of a long job so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from yearahead.session import write_parquet
from yearahead.sources import filesystem

logger = logging.getLogger(__name__)


def _describe(value: object) -> str:
    """Serialize a setting that JSON cannot encode, identifying functions by name and bytecode."""
    code = getattr(value, "__code__", None)
    if code is None:
        return str(value)
    constants = [
        constant for constant in code.co_consts if not hasattr(constant, "co_code")
    ]
    return f"{value.__qualname__} {code.co_code.hex()} {code.co_names} {constants}"


class Stages:
    """Stage checkpoints, stored in a subdirectory of ``run_dir`` keyed by a hash of the settings.

    Each attempt writes to a new directory and adds the commit marker last, so a partial write is
    never treated as complete and retries need no cleanup.
    """

    def __init__(self, spark: SparkSession, run_dir: str, settings: Mapping) -> None:
        serialized = json.dumps(settings, sort_keys=True, indent=2, default=_describe)
        self._spark = spark
        self.folder = (
            f"{run_dir}/settings-{hashlib.sha256(serialized.encode()).hexdigest()[:16]}"
        )
        if not filesystem.glob_paths(spark, self.folder, "settings.json"):
            filesystem.write_text(spark, f"{self.folder}/settings.json", serialized)

    def once(self, name: str, save: Callable[[str], None]) -> str:
        """Return a stage's checkpoint path, calling ``save(path)`` only if none is committed."""
        stage_dir = f"{self.folder}/{name}"
        if filesystem.list_committed_dirs(self._spark, stage_dir):
            logger.info("reusing the finished stage %s", stage_dir)
        else:
            with filesystem.new_version(self._spark, stage_dir) as path:
                save(path)
        return filesystem.latest_version(self._spark, stage_dir)

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a Parquet checkpoint, computing and saving it first if missing."""
        checkpoint_path = self.once(name, lambda path: write_parquet(compute(), path))
        return self._spark.read.parquet(checkpoint_path)

    def text(self, name: str, compute: Callable[[], str]) -> str:
        """Read a small text checkpoint, computing and saving it first if missing."""

        def save(path: str) -> None:
            filesystem.write_text(self._spark, f"{path}/{name}.txt", compute())

        return filesystem.read_text(self._spark, f"{self.once(name, save)}/{name}.txt")
