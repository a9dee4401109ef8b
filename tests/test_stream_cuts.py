"""A stream's result depends neither on how its input is cut into files and micro-batches nor on their order."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quoteledger.jobs import streams as jobs
from quoteledger.plans.store import HistoryStore, run_dir
from quoteledger.schemas import FEED_BODIES, QUOTES
from quoteledger.sources.tables import read_feed_bodies, read_quotes
from quoteledger.streaming import history_streams, quote_streams
from quoteledger.streaming.sources import stream_table


def bag(df):
    return collections.Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())


@pytest.fixture(scope="module")
def cut(spark, tiny, small):
    """The tables as folders of four files each; a snapshot's rows, and repeats of a row, lie in several of them."""
    folder = run_dir(spark, "test_cuts")
    for name, rows in (("quotes", read_quotes(spark, tiny)), ("feed_bodies", read_feed_bodies(spark, small))):
        for i in range(4):
            mine = rows.filter(F.pmod(F.xxhash64("*"), F.lit(4)) == (3 - i)).union(rows.filter(F.pmod(F.xxhash64("*"), F.lit(40)) == i))
            mine.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["quotes_stream_history", "stream_current_view", "stream_hourly_trend_counts", "stream_late_arrivals", "stream_page_quarantine", "feed_stream_history"])
def test_one_file_and_a_folder_of_parts_give_the_same(spark, tiny, small, cut, job):
    run = getattr(jobs, job)
    whole = bag(run(spark, small if job in ("stream_page_quarantine", "feed_stream_history") else tiny))
    assert whole and bag(run(spark, cut)) == whole


def test_micro_batches_of_one_file_give_the_same(spark, tiny, small, cut):
    quotes = lambda: stream_table(spark, f"{cut}/quotes.parquet", QUOTES, max_files=1)
    root = run_dir(spark, "test_cut_streams")
    store = HistoryStore(spark, f"{root}/history")
    history_streams.start_quotes_history(spark, quotes(), store, f"{root}/seen", f"{root}/ck").awaitTermination()
    assert len(store.versions()) == 5 and bag(store.read()) == bag(jobs.quotes_stream_history(spark, tiny))

    stream, view = quote_streams.start_current_view(spark, quotes(), f"{root}/view")
    stream.awaitTermination()
    assert bag(view.read().select(*quote_streams.CURRENT_VIEW_COLUMNS)) == bag(jobs.stream_current_view(spark, tiny))

    stream, counts = quote_streams.start_hourly_trend_counts(spark, quotes(), f"{root}/counts")
    stream.awaitTermination()
    assert bag(counts.read()) == bag(jobs.stream_hourly_trend_counts(spark, tiny))

    stream, alerts = quote_streams.start_late_arrivals(spark, quotes(), f"{root}/late")
    stream.awaitTermination()
    assert bag(quote_streams.late_report(alerts.rows())) == bag(jobs.stream_late_arrivals(spark, tiny))

    pages = stream_table(spark, f"{cut}/feed_bodies.parquet", FEED_BODIES, max_files=1)
    stream, quarantine = quote_streams.start_page_quarantine(spark, pages, f"{root}/pages")
    stream.awaitTermination()
    assert bag(quarantine.rows()) == bag(jobs.stream_page_quarantine(spark, small))

    pages = stream_table(spark, f"{cut}/feed_bodies.parquet", FEED_BODIES, max_files=1)
    store = HistoryStore(spark, f"{root}/page_history")
    history_streams.start_feed_history(spark, pages, store, f"{root}/page_ck", f"{root}/rejects").awaitTermination()
    assert len(store.versions()) == 5 and bag(store.read()) == bag(jobs.feed_stream_history(spark, small))


def made_up_page(minute, price, symbol):
    """A page of one asset, made up for the test."""
    at = dt.datetime(2025, 1, 1, 0, minute)
    record = {"id": "a", "symbol": symbol, "name": "A", "current_price": price, "market_cap": 1, "last_updated": None, "price_change_percentage_24h": 1}
    return (minute, at, 1, 10, at, 200, f"p{minute}", json.dumps([record]))


def test_late_pages_settle_anew_which_batches_are_rejected(spark):
    """A page that comes last makes one rejection void, another page breaks the limit instead, and repeats change nothing."""
    long = "S" * 21
    pages = [made_up_page(1, 1.0, "s"), made_up_page(3, 2.0, long), made_up_page(4, 1.0, long), made_up_page(5, 3.0, "s"), made_up_page(1, 1.0, "s"), made_up_page(2, 2.0, "s")]
    results = []
    for cuts in ([pages], [pages[:5], pages[4:]]):
        root = run_dir(spark, "test_late_pages")
        store, seen = HistoryStore(spark, f"{root}/history"), history_streams.seen_pages(spark, f"{root}/pages")
        for epoch, some in enumerate(cuts):
            history_streams.merge_pages_micro_batch(spark, store, seen, spark.createDataFrame(some, FEED_BODIES), epoch, f"{root}/rejects")
        results.append((bag(store.read()), bag(history_streams.quarantined_pages(spark, f"{root}/rejects"))))
    assert results[0] == results[1]
    history, rejects = results[0]
    assert len(history) == 3 and [r[4] for r in rejects] == ["length_limit"]
