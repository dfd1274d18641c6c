"""Recovery from a day of bad loads, and a recovery drill for failed rebuilds."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, raise_error, when

from reelhouse.audits.quality_log import new_run_id
from reelhouse.bronze.retraction import archive_loads, copy_history, get_load_time_range
from reelhouse.bronze.tables import (
    LOADED_AT,
    Bronze,
    get_latest_load_days,
    record_retraction,
)
from reelhouse.gold.changes import detect_film_changes, compute_film_digests
from reelhouse.gold.tables import FACT, GOLD_TABLES, STAR_TABLES
from reelhouse.operators.joins import union_by_name
from reelhouse.plans.lease import exclusive_run
from reelhouse.plans.publish import republish
from reelhouse.plans.tasks import null_cells, refresh_silver_and_gold
from reelhouse.reports.business import DEFAULT_AS_OF
from reelhouse.silver.tables import REVIEWS, SILVER_TABLES
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.sources.scratch import materialize
from reelhouse.streaming.live import reset_live_tables

DEFAULT_BAD_DAY = date(2026, 3, 17)

_DRILL_FAILURE = "this write fails for a recovery drill"


def retract_day(lake: Lakehouse, day: date, as_of: date) -> DataFrame:
    """Remove a UTC day's loads from Bronze, rebuild Silver and Gold, and return the ``detect_film_changes`` result.

    Silver retains the highest amounts and every credit ever loaded, so a later load cannot undo a bad one. The
    loads are archived under ``retracted/`` with the streaming tables that ingested them; the next catch-up run
    rebuilds those tables. A corrected delivery later on the same day is loaded as usual. If interrupted, call
    this again: it then reports the changes since the last complete star schema.
    """
    if not lake.has_layer("bronze"):
        raise ValueError(f"{lake.root.uri} has no Bronze")
    with exclusive_run(lake):
        if not lake.is_sealed(STAR_TABLES):
            refresh_silver_and_gold(Bronze.of(lake), lake, as_of)
        previous_digests = materialize(compute_film_digests(lake))
        archive_dir = lake.root / "retracted" / day.isoformat() / new_run_id()
        if load_time_range := get_load_time_range(Bronze.of(lake), day):
            reset_live_tables(lake, archive_dir)
            record_retraction(lake, *load_time_range)
        archive_loads(lake, day, archive_dir)
        republish(lake)
        refresh_silver_and_gold(Bronze.of(lake), lake, as_of)
        return materialize(
            detect_film_changes(previous_digests, compute_film_digests(lake))
        )


def retract_bad_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    bad_day: date = DEFAULT_BAD_DAY,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Remove a bad day's loads from the stored Bronze layer, rebuild Silver and Gold, and return the changed films.

    If the lakehouse has no Bronze layer, it is first copied from ``data_dir``, so by default this runs on a copy.
    """
    lake = Lakehouse(spark, lake_dir)
    if not lake.has_layer("bronze"):
        copy_history(Bronze.open(spark, data_dir), lake)
    return retract_day(lake, bad_day, as_of)


def failed_rebuild_recovery(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run a recovery drill: fail a rebuild in Silver, then in Gold, complete it, and return table counts per phase.

    This shows on the cluster's own storage that readers still see complete tables. A new lakehouse is built without
    the latest load day (phase 'before'). Two rebuilds from all loads each fail on one write ('failed'), and a third
    succeeds ('after'). Each attempt reuses the tables that earlier attempts completed and builds the rest.
    """
    lake = Lakehouse(spark)
    bronze = Bronze.open(spark, data_dir)
    tables = (*SILVER_TABLES, *GOLD_TABLES)
    [latest_day] = get_latest_load_days(bronze.load_times())
    refresh_silver_and_gold(bronze.where(col(LOADED_AT) < latest_day), lake, as_of)
    phase_counts = [_count_rows_and_nulls(lake, "before", tables)]
    rebuild_lake = Lakehouse(spark, lake.root.uri, rebuild_id=new_run_id())
    for table in (REVIEWS, FACT):
        _FaultInjectingLakehouse(rebuild_lake, table).attempt_rebuild(bronze, as_of)
        phase_counts.append(_count_rows_and_nulls(lake, "failed", [table]))
    refresh_silver_and_gold(bronze, rebuild_lake, as_of)
    return union_by_name([*phase_counts, _count_rows_and_nulls(lake, "after", tables)])


class _FaultInjectingLakehouse(Lakehouse):
    """A lakehouse on the same root that injects a failure into the last task of one table's write job."""

    def __init__(self, lake: Lakehouse, failing_table: Table) -> None:
        super().__init__(lake.spark, lake.root.uri, lake.rebuild_id)
        self._failing = failing_table

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        if table == self._failing:
            failing_filter = when(
                col("id") == 0, raise_error(_DRILL_FAILURE)
            ).otherwise(True)
            df = df.unionByName(
                self.spark.range(0, 1, 1, 1).where(failing_filter).drop("id"),
                allowMissingColumns=True,
            )
        return super().replace(table, df)

    def attempt_rebuild(self, bronze: Bronze, as_of: date) -> None:
        """Run a rebuild until the injected failure occurs. Raise on any other outcome."""
        try:
            refresh_silver_and_gold(bronze, self, as_of)
        except Exception as error:
            if _DRILL_FAILURE not in str(error):
                raise
        else:
            raise RuntimeError(
                f"the write of {self._failing.full_name} was meant to fail"
            )


def _count_rows_and_nulls(
    lake: Lakehouse, phase: str, tables: Iterable[Table]
) -> DataFrame:
    """Snapshot the row and null cell counts currently visible to readers of each table."""

    def profile_table(table: Table) -> DataFrame:
        df = lake.read(table)
        label_columns = (
            lit(phase).alias("phase"),
            lit(table.full_name).alias("table_name"),
        )
        return df.agg(*label_columns, count("*").alias("row_count"), null_cells(df))

    return materialize(union_by_name(map(profile_table, tables)))
