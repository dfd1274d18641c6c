"""Test streaming queries and upserts with late data, restarts and crashes. All rows are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc, explode, expr, lit, timestamp_seconds
from reelhouse.bronze.tables import RAW_DDL
from reelhouse.sources.keyed_table import MergeOnReadTable
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.streaming.monitors import (
    FEED_LOADS,
    feed_arrivals,
    follow_feed_arrival,
    follow_reading_quality,
)
from reelhouse.streaming.reviews import follow_review_scores, follow_reviews
from reelhouse.streaming.runner import run_available_now, replay
from tests.support import create_df, march_timestamp, create_raw_df, row, collect_tuples

VERSIONS = Table("test", "versions", "key string, version int")


class FileStreamSource:
    """A streaming source that reads raw rows from a directory of Parquet files."""

    def __init__(self, spark, base_dir: Path, source: str):
        self._spark = spark
        self._folder = str(base_dir / source)
        self._source = source
        self.deliver()
        self.stream = spark.readStream.schema(RAW_DDL[source]).parquet(self._folder)

    def deliver(self, *rows):
        create_raw_df(self._spark, self._source, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


def crash_after_writing(patch, method_name="put_partitions"):
    """Patch a Lakehouse write method to raise OSError after the write succeeds."""
    original_write = getattr(Lakehouse, method_name)

    def write_then_raise(*args):
        original_write(*args)
        raise OSError("the machine is gone")

    patch.setattr(Lakehouse, method_name, write_then_raise)


def data_files(lake, table):
    return set(Path(lake.location(table).uri).rglob("*.parquet"))


def test_merging_scattered_keys_does_not_rewrite_existing_files(spark, lake):
    table = MergeOnReadTable(lake, VERSIONS, ["key"], [desc("version")])
    table.merge(spark.range(200_000).selectExpr("nullif(id, 0) AS key", "2 AS version"))
    files_before = data_files(lake, VERSIONS)
    table.merge(
        spark.range(0, 200_000, 200).selectExpr("nullif(id, 0) AS key", "3 AS version")
    )
    assert (
        files_before < data_files(lake, VERSIONS)
        and lake.read(VERSIONS).count() == 201_000
    )

    table.merge(create_df(spark, VERSIONS.ddl, [("1", 1), ("new", 1)]))
    table.merge(create_df(spark, VERSIONS.ddl, []))
    expected = [(1, 1), (2, 199_000), (3, 1000)]
    assert sorted(collect_tuples(table.read().groupBy("version").count())) == expected
    table.compact()
    assert (
        sorted(collect_tuples(lake.read(VERSIONS).groupBy("version").count()))
        == expected
    )


def test_crash_during_merge_or_compaction_causes_no_data_loss(spark, lake):
    table = MergeOnReadTable(lake, VERSIONS, ["key"], [desc("version")])
    table.merge(create_df(spark, VERSIONS.ddl, [("a", 1), ("b", 1)]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        crash_after_writing(patch, "append")
        table.merge(create_df(spark, VERSIONS.ddl, [("a", 2)]))
    for batch in ([("a", 2)], [("b", 5)], [("c", 1)]):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                "reelhouse.sources.files.Location.write_text", lambda *_: 1 / 0
            )
            table.compact()
        table.merge(create_df(spark, VERSIONS.ddl, batch))
        table.compact()
    assert sorted(collect_tuples(table.read())) == [("a", 2), ("b", 5), ("c", 1)]


def test_replay_splits_single_load_into_multiple_micro_batches(spark, lake):
    batch_sizes = []
    history_df = create_raw_df(spark, "movies_financials", map(row, range(300)))
    replay(
        lambda stream: run_available_now(
            stream,
            lake,
            VERSIONS,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        ),
        history_df,
    )
    assert len(batch_sizes) == 3 and min(batch_sizes) > 50 and sum(batch_sizes) == 300


def test_feed_arrivals_handles_hot_key_with_one_load_per_second(spark):
    loads_df = spark.range(150_000).select(
        lit(1), timestamp_seconds("id"), explode(lit([False, True]))
    )
    arrivals_df = feed_arrivals(loads_df.toDF(*FEED_LOADS.schema.names))
    is_correct_expr = "financials_at = info_at AND matched_loads = least(86401, 150000 - unix_seconds(info_at))"
    assert collect_tuples(
        arrivals_df.groupBy(expr(is_correct_expr).alias("right")).count()
    ) == [(True, 150_000)]


def test_reviews_are_written_exactly_once_despite_crash_and_duplicates(
    spark, lake, tmp_path
):
    feed = FileStreamSource(spark, tmp_path, "movies_reviews")
    feed.deliver(
        *[row(1, nome="ana", nota="8")] * 12_000,
        row(1, nome=" ana", nota="8"),
        row(None),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_writing(patch)
        follow_reviews(lake, feed.stream)
    feed.deliver(
        row(1, march_timestamp(29), nome="ana", nota="8"),
        row(None, march_timestamp(1)),
        row(2, nome="bo"),
    )
    deduplicated = collect_tuples(
        follow_reviews(lake, feed.stream), "id_filme", "nome_usuario"
    )
    assert sorted(deduplicated, key=str) == [
        (1, "ana"),
        (1, "ana"),
        (2, "bo"),
        (None, None),
    ]


def test_retried_batch_does_not_double_count_reviews(spark, lake, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "movies_reviews")
    feed.deliver(row(1, nota="8"), row(1, nota="bad"), row(2, nota="1"))
    follow_review_scores(lake, feed.stream)
    feed.deliver(row(1, nota="8"), row(1, nota="5"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_writing(patch, "append")
        follow_review_scores(lake, feed.stream)
    assert sorted(collect_tuples(follow_review_scores(lake, feed.stream))) == [
        (1, 3, 2, 6.5),
        (2, 1, 1, 1.0),
    ]


def test_late_metrics_update_windows_and_session_config_is_preserved(
    spark, lake, tmp_path
):
    feed = FileStreamSource(spark, tmp_path, "movies_metrics")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    feed.deliver(
        *[row(1, march_timestamp(4))] * 19,
        row(2, march_timestamp(4), popularity="NaN"),
        row(3, march_timestamp(29)),
    )
    assert not any(
        alert
        for (alert,) in collect_tuples(
            follow_reading_quality(lake, 0.05, feed.stream), "alert"
        )
    )
    feed.deliver(row(None, march_timestamp(2, 23, 59), num_votes="Drama"))
    windows = {
        start: counts
        for start, *counts in collect_tuples(
            follow_reading_quality(lake, 0.05, feed.stream)
        )
    }
    assert (windows[march_timestamp(2, 0)], windows[march_timestamp(3, 0)]) == (
        [21, 1, 2, True],
        [20, 0, 1, False],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_financials_arriving_weeks_late_still_match_info_load(spark, lake, tmp_path):
    info_feed = FileStreamSource(spark, tmp_path, "movies_info")
    financials_feed = FileStreamSource(spark, tmp_path, "movies_financials")
    info_feed.deliver(
        row(1, march_timestamp(2)), row(2, march_timestamp(29)), row("junk")
    )
    financials_feed.deliver(
        row(1, march_timestamp(2, 8, 59)), row(1, march_timestamp(3, 9, 1))
    )
    expected_unmatched = [
        (1, march_timestamp(2), None, 0),
        (2, march_timestamp(29), None, 0),
    ]
    assert (
        sorted(
            collect_tuples(
                follow_feed_arrival(lake, info_feed.stream, financials_feed.stream)
            )
        )
        == expected_unmatched
    )
    financials_feed.deliver(
        row(1, march_timestamp(3)),
        row("1.0", march_timestamp(3)),
        row(1, march_timestamp(2)),
    )
    expected_matched = [
        (1, march_timestamp(2), march_timestamp(2), 2),
        (2, march_timestamp(29), None, 0),
    ]
    assert (
        sorted(
            collect_tuples(
                follow_feed_arrival(lake, info_feed.stream, financials_feed.stream)
            )
        )
        == expected_matched
    )
