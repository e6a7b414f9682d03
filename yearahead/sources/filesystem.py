"""Hadoop FileSystem helpers for HDFS, object stores and local disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(
    spark: SparkSession, path: str, start: int = 0, size: int | None = None
) -> bytes:
    """Read a small file, or ``size`` bytes at offset ``start`` of a large one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(start)
        return bytes(stream.readAllBytes() if size is None else stream.readNBytes(size))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target``, creating parent directories as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs,
        hadoop_path,
        *_get_filesystem_and_path(spark, target),
        False,
        True,
        fs.getConf(),
    )


def get_path_metadata(spark: SparkSession, path: str) -> dict:
    """Return the qualified path, file count, size and modification time, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return {
        "path": status.getPath().toString(),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
        "modified": status.getModificationTime(),
    }


def count_data_files(spark: SparkSession, path: str) -> int:
    """Count a table's data files, excluding marker files."""
    return get_path_metadata(spark, path)["files"] - len(glob_paths(spark, path, "_*"))


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to indicate that ``folder`` is complete."""
    write_text(spark, f"{folder}/{_FINISHED}", "")


def list_committed_dirs(spark: SparkSession, parent: str, depth: int = 1) -> list[str]:
    """List the committed directories ``depth`` levels below ``parent``, sorted by name."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, parent, "*/" * depth + _FINISHED)
    ]


@contextmanager
def new_version(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new version directory under ``parent`` and commit it if the block succeeds.

    Earlier versions are never deleted, so their readers are unaffected.
    """
    committed_dirs = list_committed_dirs(spark, parent)
    version = (
        int(committed_dirs[-1].rpartition("/")[2].split("-")[1]) + 1
        if committed_dirs
        else 1
    )
    version_dir = f"{parent}/version-{version:09d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    mark_finished(spark, version_dir)


def latest_version(spark: SparkSession, parent: str) -> str:
    """Return the latest directory committed by :func:`new_version` under ``parent``."""
    committed_dirs = list_committed_dirs(spark, parent)
    if not committed_dirs:
        raise FileNotFoundError(f"nothing has been saved in {parent}")
    return committed_dirs[-1]
