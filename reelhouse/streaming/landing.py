"""Streaming ingestion of landing zone files into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelhouse.bronze.csv_ingest import OpenFiles
from reelhouse.bronze.tables import BRONZE_TABLES, CATALOGUE_COLUMNS, LINEAGE_COLUMNS
from reelhouse.sources.archive import archived_records, restore_csv_files
from reelhouse.sources.lakehouse import Lakehouse
from reelhouse.sources.landing import Landing
from reelhouse.sources.scratch import create_scratch_folder
from reelhouse.streaming.runner import run_available_now


def ingest_landing_stream(
    lake: Lakehouse, landing: Landing, source: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Append a source's new files to its Bronze table and return the table.

    The stream shares its ingestion ledger with the daily ingest, so neither a retried micro-batch nor a daily
    run over the same folder ingests a file twice.
    """
    table = BRONZE_TABLES[source]

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        paths = [row.path for row in batch_df.select("path").distinct().collect()]
        if paths and (pending_files := OpenFiles(landing, lake, paths)).drops:
            pending_files.store_records(source, batch_df)
            pending_files.close(pending_files.drops)

    if landing.source_folder(source).exists():
        run_available_now(
            landing.record_stream(source, CATALOGUE_COLUMNS[source], files_per_batch),
            lake,
            table,
            append_batch,
        )
    return lake.read_or_empty(table).drop(*LINEAGE_COLUMNS)


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    source: str = "movies_info",
) -> DataFrame:
    """Replay a source's archived file drops as a stream: the latest first, then the rest after a restart."""
    lake = Lakehouse(spark, lake_dir)
    staging, landing = (
        Landing(spark, create_scratch_folder(spark, "landing").uri) for _ in range(2)
    )
    restore_csv_files(
        archived_records(spark, data_dir).where(col("source_name") == source), staging
    )
    drops = staging.source_folder(source).entries()
    for new_drops in (drops[-1:], drops[:-1]):
        for drop in new_drops:
            (staging.source_folder(source) / drop).move_to(
                landing.source_folder(source).make_folder() / drop
            )
        bronze_df = ingest_landing_stream(lake, landing, source)
    return bronze_df
