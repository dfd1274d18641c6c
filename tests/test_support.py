"""Test the helper that other tests use to measure shuffle bytes."""

from __future__ import annotations

from functools import partial

from tests.support import measure_shuffle_bytes


def test_shuffle_bytes_are_counted_after_shuffle_file_cleanup(spark):
    def run_shuffle(cleaned: bool) -> None:
        pair_rdd = spark.sparkContext.range(1000, numSlices=2).keyBy(str).partitionBy(2)
        pair_rdd.count()
        if cleaned:
            pair_rdd.cleanShuffleDependencies(blocking=True)

    _, bytes_without_cleanup = measure_shuffle_bytes(
        spark, partial(run_shuffle, cleaned=False)
    )
    _, bytes_with_cleanup = measure_shuffle_bytes(
        spark, partial(run_shuffle, cleaned=True)
    )
    assert bytes_with_cleanup == bytes_without_cleanup > 0
