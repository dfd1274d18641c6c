"""Test shared checkpoint directories, table formats and concurrent jobs."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from reelhouse.session import run_concurrently, task_count
from reelhouse.sources.lakehouse import FORMAT_SETTING, Lakehouse, Table
from reelhouse.sources.scratch import materialize, get_checkpoint_folder
from tests.support import settings, collect_tuples


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal stub of a cluster SparkSession for configuration lookups."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        ).uri
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_cluster_session({}))


def test_task_count_uses_shuffle_partitions_while_cluster_scales_up():
    assert (
        task_count(fake_cluster_session({"spark.sql.shuffle.partitions": "4000"}))
        == 4000
    )


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))]
        )
    assert completed


def test_table_file_format_is_configurable(spark, tmp_path):
    with settings(spark, {FORMAT_SETTING: "orc"}):
        stored_df = Lakehouse(spark, str(tmp_path)).replace(
            Table("test", "ids", "id bigint"), spark.range(1)
        )
    assert collect_tuples(stored_df) == [(0,)]
    assert {Path(file).suffix for file in stored_df.inputFiles()} == {".orc"}
