"""Ad hoc ingestion of files outside the landing zone, such as a supplier's one-off export."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql.functions import col, lit, xxhash64

from reelhouse.bronze.rate_ingest import append_responses
from reelhouse.bronze.tables import BRONZE_TABLES, LOADED_AT
from reelhouse.operators.schemas import enforce_schema
from reelhouse.sources.lakehouse import Lakehouse
from reelhouse.sources.landing import (
    CSV_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    HEADER_ALIASES,
    format_drop_name,
)

log = logging.getLogger(__name__)

# Lineage values for rows that did not come from a landing file. They put these rows in a separate partition.
IMPORT_LINEAGE_DEFAULTS = {"file": None, CORRUPT_RECORD_COLUMN: None, "rows_before": -1}


def import_csv(lake: Lakehouse, source: str, path: str, loaded_at: datetime) -> None:
    """Append a CSV file, or a directory of CSVs with the same header, to Bronze with load time ``loaded_at``.

    Columns are matched by name: extra columns are dropped, and a missing column raises an error. The import
    is idempotent: reusing ``loaded_at`` is treated as a retry and leaves the existing load unchanged.
    """
    table = BRONZE_TABLES[source]
    load_ts = lit(loaded_at)
    lake.create_layer("bronze")
    is_same_load = (col("drop") == format_drop_name(load_ts)) & (
        col("rows_before") == IMPORT_LINEAGE_DEFAULTS["rows_before"]
    )
    if not lake.read_or_empty(table).where(is_same_load).isEmpty():
        log.warning(
            "%s already has an import at %s; %s was not loaded",
            table.full_name,
            loaded_at,
            path,
        )
        return
    raw_df = lake.spark.read.csv(path, enforceSchema=False, **CSV_OPTIONS)
    lineage = {LOADED_AT: load_ts, "drop": format_drop_name(load_ts)} | {
        name: lit(value) for name, value in IMPORT_LINEAGE_DEFAULTS.items()
    }
    bronze_df = raw_df.withColumnsRenamed(HEADER_ALIASES).withColumns(lineage)
    lake.put_partitions(
        table, enforce_schema(bronze_df, table.schema, allow_undeclared=True)
    )


def import_rate_responses(lake: Lakehouse, path: str, loaded_at: datetime) -> None:
    """Append quotes from saved exchange rate API responses, one per file, with load time ``loaded_at``."""
    responses_df = lake.spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        lit(loaded_at).alias("fetched_at"),
        col("value").alias("json_text"),
    )
    append_responses(responses_df, lake)
