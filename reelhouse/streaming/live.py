"""Incremental updates of the live tables from a lakehouse's Bronze tables between daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.bronze.tables import QUOTES, Bronze
from reelhouse.sources.files import Location
from reelhouse.sources.lakehouse import Lakehouse
from reelhouse.streaming import monitors, reviews, upserts
from reelhouse.streaming.runner import get_stream_checkpoint_location

_STREAMING_TABLES = (
    reviews.NEW_REVIEWS,
    reviews.REVIEW_SCORES,
    upserts.CURRENT_ENGAGEMENT,
    upserts.CURRENT_FINANCIALS,
    monitors.READING_QUALITY,
    monitors.FEED_LOADS,
)


def refresh_live_tables(lake: Lakehouse) -> None:
    """Update every streaming table with the Bronze rows it has not processed yet, then stop."""
    bronze = Bronze.stream(lake)
    reviews.follow_reviews(lake, bronze["movies_reviews"])
    reviews.follow_review_scores(lake, bronze["movies_reviews"])
    upserts.follow_engagement(lake, bronze["movies_metrics"])
    upserts.follow_financials(lake, bronze["movies_financials"])
    monitors.follow_reading_quality(
        lake, monitors.ALERT_SHARE, bronze["movies_metrics"]
    )
    monitors.follow_feed_arrival(
        lake, bronze["movies_info"], bronze["movies_financials"]
    )


def read_live_tables(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the streaming tables by name. Titles and the exchange rate are joined on read to keep them current."""
    bronze = Bronze.of(lake)
    return {
        "reviews": reviews.streamed_reviews(lake),
        "review_scores": reviews.join_catalogue_films(
            reviews.score_table(lake).read(), bronze
        ),
        "engagement": upserts.engagement_table(lake).read().drop("delivered"),
        "financials": upserts.convert_at_latest_rate(
            upserts.dollar_table(lake).read(), bronze[QUOTES]
        ),
        "reading_quality": lake.read_or_empty(monitors.READING_QUALITY),
        "feed_arrivals": monitors.feed_arrivals(monitors.feed_load_table(lake).read()),
    }


def compact_live_tables(lake: Lakehouse) -> None:
    """Compact the merge-on-read tables, removing rows superseded by upserts."""
    for get_table in (
        reviews.score_table,
        upserts.engagement_table,
        upserts.dollar_table,
        monitors.feed_load_table,
    ):
        get_table(lake).compact()


def reset_live_tables(lake: Lakehouse, archive: Location) -> None:
    """Move the streaming tables and checkpoints to a new archive folder, so the next refresh starts from scratch."""
    for table in _STREAMING_TABLES:
        for subfolder, folder in {
            "progress": get_stream_checkpoint_location(lake, table),
            "rows": lake.folder(table),
        }.items():
            if folder.exists():
                folder.move_to((archive / table.full_name).make_folder() / subfolder)
