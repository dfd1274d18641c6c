"""Report on the sources, file counts and data volume of each landing drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when, zeroifnull

from reelhouse.bronze.tables import CATALOGUE_COLUMNS
from reelhouse.functions.text import first_matching_label
from reelhouse.sources.archive import archived_files, archived_records
from reelhouse.sources.landing import expected_header


def landing_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and volume of each source per archived drop, to detect missing or undersized deliveries.

    ``status`` is 'delivered', 'rejected' (no file has the expected header), 'missing' or 'unknown_source'.
    ``records`` is the number of rows that accepted files add to Bronze. ``bytes`` is the total size of all files.
    """
    records_df = archived_records(spark, data_dir)
    header = expected_header(CATALOGUE_COLUMNS)
    source_name = explode(lit(list(CATALOGUE_COLUMNS))).alias("source_name")
    expected_df = (
        records_df.select("landed_at").distinct().select("landed_at", source_name)
    )
    has_valid_header = col("header") == header
    metrics = {
        "files": count("file_id"),
        "accepted_files": count_if(has_valid_header),
        "records": F.sum(
            when(has_valid_header, col("filled_records") - 1).otherwise(0)
        ),
        "bytes": zeroifnull(F.sum("bytes")),
    }
    status = first_matching_label(
        {
            "unknown_source": header.isNull(),
            "delivered": col("accepted_files") > 0,
            "rejected": col("files") > 0,
            "missing": lit(True),
        }
    )
    return (
        archived_files(records_df)
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy("landed_at", "source_name")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .select("landed_at", "source_name", status.alias("status"), *metrics)
    )
