"""Helpers for running streaming queries with the available-now trigger and replaying historical data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from reelhouse.session import run_concurrently, task_count
from reelhouse.sources.files import Location
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.sources.scratch import create_scratch_folder

# State store defaults, unless set in the session: keep state off-heap and avoid a read before every write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS_SETTING = "spark.reelhouse.statePartitions"
_STREAM_START_LOCK = Lock()


@contextmanager
def _stream_settings(spark: SparkSession, state_partitions: int) -> Iterator[None]:
    """Temporarily override the session config while one query starts. The query keeps its own copy."""
    with _STREAM_START_LOCK:
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_stream_checkpoint_location(lake: Lakehouse, table: Table) -> Location:
    """Return the checkpoint location (offsets and state) of the stream that writes to a table."""
    return lake.root / "_progress" / table.full_name


def run_available_now(
    stream_df: DataFrame,
    lake: Lakehouse,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Resume from the table's checkpoint, pass all available data to ``write_batch``, and stop.

    After a crash the last micro-batch is retried with the same id, so ``write_batch`` must be idempotent.
    Spark fixes the number of state partitions on the first run. It defaults to ``spark.reelhouse.statePartitions``,
    which should be sized for long-term growth, or to the session's task count if that is unset.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    default_partitions = int(
        lake.spark.conf.get(STATE_PARTITIONS_SETTING, str(task_count(lake.spark)))
    )
    with _stream_settings(lake.spark, state_partitions or default_partitions):
        query = writer.start(
            checkpointLocation=get_stream_checkpoint_location(lake, table).uri
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    job: Callable[..., DataFrame], *source_dfs: DataFrame, num_deliveries: int = 3
) -> DataFrame:
    """Replay full Bronze tables through a streaming job and return its result after the last delivery.

    Each table is hash-partitioned into deliveries, regardless of time order. For each delivery, the
    files are moved into an input folder and ``job`` is called with one stream per table. The job
    therefore stops after every delivery and restarts from its checkpoint, as it would on a schedule.
    """
    spark = source_dfs[0].sparkSession
    folders = [create_scratch_folder(spark, "replay") for _ in source_dfs]
    delivery_col = pmod(xxhash64("*"), lit(num_deliveries)).alias("delivery")
    writers = [
        df.select("*", delivery_col).write.partitionBy("delivery") for df in source_dfs
    ]
    run_concurrently(
        spark,
        [
            partial(writer.parquet, (folder / "held").uri)
            for writer, folder in zip(writers, folders)
        ],
    )

    input_folders = [(folder / "watched").make_folder() for folder in folders]
    streams = [
        spark.readStream.schema(df.schema).parquet(folder.uri, recursiveFileLookup=True)
        for df, folder in zip(source_dfs, input_folders)
    ]
    for delivery_id in range(num_deliveries):
        for folder in folders:
            staged_partition = folder / "held" / f"delivery={delivery_id}"
            if staged_partition.exists():
                staged_partition.move_to(folder / "watched" / str(delivery_id))
        result = job(*streams)
    return result
