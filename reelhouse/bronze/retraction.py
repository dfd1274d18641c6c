"""Retraction of one day's loads from Bronze.

A tombstone marker hides the loads from all readers atomically. The day's partitions are then moved from the
catalogue tables to an archive, so the cost depends only on that day and no other load is rewritten. Two kinds of
rows are only soft-deleted by the marker: registered history, which the lakehouse does not own, and stored quotes,
which prevent their API responses from being re-ingested. The ledger does the same for landing files.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, unix_micros

from reelhouse.bronze.tables import (
    BRONZE_TABLES,
    CATALOGUE_COLUMNS,
    LOADED_AT,
    QUOTES,
    Bronze,
)
from reelhouse.functions.dates import to_utc_date
from reelhouse.session import run_concurrently
from reelhouse.sources.files import Location
from reelhouse.sources.lakehouse import Lakehouse
from reelhouse.sources.landing import CORRUPT_RECORD_COLUMN

# Lineage values for rows copied from historical data. They put these rows in separate partitions.
_HISTORY_LINEAGE_DEFAULTS = {
    "file": None,
    CORRUPT_RECORD_COLUMN: None,
    "rows_before": -2,
}


def copy_history(history: Bronze, lake: Lakehouse) -> None:
    """Bootstrap Bronze with a copy of ``history``, partitioning the catalogue tables by load day."""
    lineage = {name: lit(value) for name, value in _HISTORY_LINEAGE_DEFAULTS.items()}
    lineage["drop"] = date_format(to_utc_date(LOADED_AT), "yyyyMMdd'T000000.000000Z'")

    def copy_table(source: str) -> None:
        table = BRONZE_TABLES[source]
        if source != QUOTES:
            lake.put_partitions(table, history[source].withColumns(lineage))
        elif not lake.has(table):
            lake.append(table, history[source].withColumn("response_id", lit(None)))

    run_concurrently(
        lake.spark, [partial(copy_table, source) for source in BRONZE_TABLES]
    )
    lake.create_layer("bronze")


def get_load_time_range(bronze: Bronze, day: date) -> tuple[int, int] | None:
    """Return the first and last load times of a UTC day in epoch microseconds, or None if it has no loads."""
    day_filter = col(LOADED_AT).between(
        datetime.combine(day, time.min, UTC), datetime.combine(day, time.max, UTC)
    )
    micros = unix_micros(LOADED_AT)
    first_micros, last_micros = (
        bronze.load_times().where(day_filter).agg(F.min(micros), F.max(micros)).first()
    )
    return None if first_micros is None else (first_micros, last_micros)


def archive_loads(lake: Lakehouse, day: date, archive_dir: Location) -> None:
    """Move a day's partitions from the catalogue tables to a new archive directory."""
    for source in CATALOGUE_COLUMNS:
        table = BRONZE_TABLES[source]
        table_dir = lake.location(table)
        for name in table_dir.entries():
            if name.startswith(f"drop={day:%Y%m%d}T"):
                (table_dir / name).move_to(
                    (archive_dir / table.full_name).make_folder() / name
                )
