"""Tests for shared storage, broadcast hints and versioned results."""

from types import SimpleNamespace

import pytest

from tests.test_query_plans import get_query_plan
from yearahead.session import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    resolve_output_dir,
    get_shared_dir,
)
from yearahead.sources import filesystem
from yearahead.sources.tables import read_result, save_result


def mock_cluster_session(conf: dict, checkpoint_dir: str | None = None):
    """Return a mock of a SparkSession running on a cluster."""
    checkpoint_dirs = [checkpoint_dir]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(
            f"{path}/{len(checkpoint_dirs)}"
        ),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_configured_checkpoint_dir_is_set_once_and_reused():
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://names/shared"}, "file:/tmp/other"
    )
    assert get_shared_dir(session) == get_shared_dir(session) == "hdfs://names/shared/1"


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_default_output_dir_is_unique_per_run_under_shared_dir(spark):
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_output_dir_is_logged(spark, caplog):
    with caplog.at_level("INFO", "yearahead"):
        assert resolve_output_dir(spark, None, "job") in caplog.text


@pytest.mark.parametrize("n_rows", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, n_rows):
    plan = get_query_plan(broadcast_if_small(spark.range(n_rows)), "extended")
    assert ("broadcast" in plan) == (n_rows <= MAX_BROADCAST_ROWS)


def test_reads_last_complete_version_after_interrupted_write(spark, tmp_path):
    first_df, _ = (
        save_result(spark.range(size), str(tmp_path), "numbers") for size in (1, 2)
    )
    pending_version = filesystem.new_version(spark, f"{tmp_path}/numbers")
    with pytest.raises(InterruptedError), pending_version as version_dir:
        spark.range(3).write.parquet(version_dir)
        raise InterruptedError
    assert (first_df.count(), read_result(spark, str(tmp_path), "numbers").count()) == (
        1,
        2,
    )
