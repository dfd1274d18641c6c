"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import is_single_machine, run_concurrently
from reelhouse.sources.files import Location

_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory. Only single-machine sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def create_persistent_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a unique checkpoint subdirectory that is kept after the application exits."""
    return (
        get_checkpoint_folder(spark) / f"reelhouse-{purpose}-{uuid4().hex}"
    ).make_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a unique checkpoint subdirectory that is deleted when the application exits."""
    folder = create_persistent_folder(spark, purpose)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    The result survives executor loss, truncates lineage in iterative jobs, and gives the optimizer
    accurate size statistics at planning time. A small table can then be broadcast before the large
    side of the join is shuffled unnecessarily.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _materialized_locations[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _materialized_locations.pop(df).remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release ``previous_df``. Intended for iterative jobs."""
    materialized_df = materialize(rows)
    release_materialized(previous_df)
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
