"""Jobs that run the streaming and daily-run paths over the landing tables.

Each job streams the table's file from ``data_dir`` to completion
(``availableNow``), with its checkpoint and outputs in a fresh folder under
the session's shared folder, and returns the table the stream maintains.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quoteledger.plans.daily_run import run_daily
from quoteledger.plans.store import HistoryStore, run_dir
from quoteledger.schemas import FEED_BODIES, QUOTES
from quoteledger.sources.tables import read_feed_bodies, read_history, table_path
from quoteledger.streaming import history_streams as HS
from quoteledger.streaming import quote_streams as QS
from quoteledger.streaming.sources import stream_table

# Merge time of the daily run on the newest page.
DAILY_MERGE_TIME = _dt.datetime(2025, 4, 1, 0, 5, 0)


def _quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "quotes"), QUOTES)


def _pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "feed_bodies"), FEED_BODIES)


def quotes_stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history kept current from the quotes stream, snapshots merged on arrival."""
    root = run_dir(spark, "quotes_stream_history")
    store = HistoryStore(spark, f"{root}/history")
    HS.start_quotes_history(spark, _quotes_stream(spark, data_dir), store, f"{root}/seen", f"{root}/checkpoint").awaitTermination()
    return store.read()


def feed_stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history built from landed pages read as a stream, each page one batch."""
    root = run_dir(spark, "feed_stream_history")
    store = HistoryStore(spark, f"{root}/history")
    HS.start_feed_history(
        spark, _pages_stream(spark, data_dir), store, f"{root}/checkpoint", f"{root}/quarantine"
    ).awaitTermination()
    return store.read()


def stream_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's latest enriched quote by arrival, upserted per micro-batch."""
    stream, table = QS.start_current_view(spark, _quotes_stream(spark, data_dir), run_dir(spark, "stream_current_view"))
    stream.awaitTermination()
    return table.read().select(*QS.CURRENT_VIEW_COLUMNS)


def stream_hourly_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and distinct assets per poll hour and trend, maintained from the stream."""
    stream, table = QS.start_hourly_trend_counts(spark, _quotes_stream(spark, data_dir), run_dir(spark, "stream_hourly_trend_counts"))
    stream.awaitTermination()
    return table.read()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert table of rows that landed more than an hour after their poll."""
    stream, alerts = QS.start_late_arrivals(spark, _quotes_stream(spark, data_dir), run_dir(spark, "stream_late_arrivals"))
    stream.awaitTermination()
    return QS.late_report(alerts.rows())


def stream_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of rejected pages, written as the landing table streams in."""
    stream, quarantine = QS.start_page_quarantine(spark, _pages_stream(spark, data_dir), run_dir(spark, "stream_page_quarantine"))
    stream.awaitTermination()
    return quarantine.rows()


def feed_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run on the newest landed page against the stored history."""
    root = run_dir(spark, "feed_page_load")
    store = HistoryStore(spark, f"{root}/history")
    store.publish(read_history(spark, data_dir), "seed")
    return run_daily(spark, store, read_feed_bodies(spark, data_dir), DAILY_MERGE_TIME, f"{root}/audit")
