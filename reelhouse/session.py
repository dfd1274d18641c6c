"""Spark session defaults, and helpers for sizing parallelism and submitting jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these defaults, so any other session also works."""
    builder = SparkSession.builder.appName("reelhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return (
        re.fullmatch(r"local(-cluster)?(\[.*])?", spark.sparkContext.master) is not None
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose it.

    Uses one task per core. A cluster may still be scaling up, so there the shuffle partition count is the minimum.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Cache the column expressions that a function builds, per Spark context.

    Building a cleaning rule takes hundreds of JVM calls, and a single run uses it many times.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkSession.active().sparkContext, *args)
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently, so that one job's last tasks do not leave the cluster idle.

    All jobs have finished by the time this returns or raises, so a retry never races with a running job.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
