"""Versioned history store, the daily run, and the streaming jobs against their batch forms."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quoteledger.functions.enrich import enrich
from quoteledger.jobs import streams as SJ
from quoteledger.operators.scd2 import LengthLimitError
from quoteledger.plans.daily_run import run_daily
from quoteledger.plans.ordered_apply import apply_rejecting
from quoteledger.plans.store import HistoryStore, run_dir
from quoteledger.schemas import FEED_BODIES, HISTORY, HISTORY_COLUMNS
from quoteledger.sources import landing as L
from quoteledger.sources.tables import read_history, read_quotes
from quoteledger.streaming import history_streams as HS
from quoteledger.streaming.quote_streams import seen_by_poll
from quoteledger.streaming.seen import SeenRows

import sequential_model as model


def _bag(df):
    return collections.Counter(tuple(r[c] for c in HISTORY_COLUMNS) for r in df.collect())


def test_quotes_stream_restart_neither_skips_nor_repeats(spark, tiny):
    root = run_dir(spark, "test_restart")
    store = HistoryStore(spark, f"{root}/history")
    start = lambda: HS.start_quotes_history(spark, SJ._quotes_stream(spark, tiny), store, f"{root}/seen", f"{root}/ck")
    start().awaitTermination()
    first = _bag(store.read())
    HS.merge_quotes_micro_batch(spark, store, seen_by_poll(spark, f"{root}/seen"), read_quotes(spark, tiny), 0)
    start().awaitTermination()
    assert _bag(store.read()) == first


def test_rows_kept_by_a_stream_lie_in_one_file_a_part(spark):
    """However many tasks hold rows of a part; with a file for each, a long stream would drown in small files."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.range(1000).select("id")
    seen = SeenRows(spark, f"{run_dir(spark, 'test_seen')}/seen", rows.schema, F.col("id") % 5)
    spark.conf.set(setting, "false")
    try:
        fresh, parts = seen.add(rows, 0)
    finally:
        spark.conf.unset(setting)
    assert fresh.count() == 1000 and sorted(parts) == [0, 1, 2, 3, 4]
    assert len(seen.rows().inputFiles()) == 5


def _page(body, page, minute, status=200):
    at = dt.datetime(2025, 1, 1, 0, minute)
    return (1, at, page, 10, at, status, f"p{page}", body)


def test_feed_stream_rejects_pages_and_long_inserts_like_one_merge_at_a_time(spark):
    """Pages invented for the test.

    Page 2 would insert a too-long symbol (new id c), so it changes nothing; page 3 carries a
    too-long symbol only on an unchanged row (b), so it applies and opens a new version of a.
    """
    import json

    def rec(i, price, symbol="S"):
        return {"id": i, "symbol": symbol, "name": "N", "current_price": price, "market_cap": 1,
                "last_updated": "2025-01-01T00:00:00Z", "price_change_percentage_24h": 1.0}

    pages = [
        _page(json.dumps([rec("a", 1.0), rec("b", 1.0)]), 1, 1),
        _page(json.dumps([rec("a", 2.0), rec("c", 1.0, symbol="X" * 21)]), 2, 2),
        _page(json.dumps([rec("a", 2.0), rec("b", 1.0, symbol="Y" * 21)]), 3, 3),
        _page("[]", 4, 4),
        _page(json.dumps([rec("a", 3.0)]), 5, 5, status=500),
        _page(json.dumps([rec("a", 2.0)]), 6, 6),
    ]
    root = run_dir(spark, "test_feed_stream")
    folder = f"{root}/landing"
    spark.createDataFrame(pages, FEED_BODIES).coalesce(1).write.parquet(folder)
    store = HistoryStore(spark, f"{root}/history")
    stream = spark.readStream.schema(FEED_BODIES).parquet(folder)
    HS.start_feed_history(spark, stream, store, f"{root}/ck", f"{root}/q").awaitTermination()
    got = store.read().collect()
    current = sorted((r.id, r.current_price) for r in got if r.is_current)
    assert current == [("a", 2.0), ("b", 1.0)]
    starts = sorted((r.id, r.eff_start_date.minute) for r in got)
    assert starts == [("a", 1), ("a", 3), ("b", 1)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/q").collect())
    assert reasons == ["empty", "http_status", "length_limit"]


def test_daily_run_rejected_page_leaves_history(spark, tiny):
    root = run_dir(spark, "test_daily")
    store = HistoryStore(spark, f"{root}/history")
    base = read_history(spark, tiny)
    store.publish(base, "seed")
    pages = spark.createDataFrame([_page("<html>", 1, 1, status=429)], FEED_BODIES)
    out = run_daily(spark, store, pages, dt.datetime(2025, 4, 1, 0, 5), f"{root}/audit")
    assert _bag(out) == _bag(base)
    audit = spark.read.parquet(f"{root}/audit").collect()
    assert [(a.accepted, a.processed) for a in audit] == [(False, 0)]


def test_daily_run_twice_on_same_page_adds_nothing(spark, tiny):
    import json

    root = run_dir(spark, "test_daily_twice")
    store = HistoryStore(spark, f"{root}/history")
    store.publish(spark.createDataFrame([], HISTORY), "seed")
    body = json.dumps([{"id": "a", "symbol": "a", "name": "A", "current_price": 1, "market_cap": 1,
                        "last_updated": "2025-01-01T00:00:00Z", "price_change_percentage_24h": 1}])
    pages = spark.createDataFrame([_page(body, 1, 1)], FEED_BODIES)
    first = _bag(run_daily(spark, store, pages, dt.datetime(2025, 4, 1), f"{root}/audit"))
    second = _bag(run_daily(spark, store, pages, dt.datetime(2025, 4, 2), f"{root}/audit"))
    assert first == second and sum(first.values()) == 1


def test_merge_writes_only_open_rows_and_new_closed_rows(spark, tiny):
    from quoteledger.plans.merge_run import merge_staged
    from quoteledger.sources.tables import read_staged

    root = run_dir(spark, "test_open_rows")
    store = HistoryStore(spark, f"{root}/history")
    base = read_history(spark, tiny)
    v1 = store.publish(base, "seed")
    merged = merge_staged(spark, store, read_staged(spark, tiny), dt.datetime(2025, 4, 1, 0, 5), "test_open_rows")
    v2 = store.latest_version()
    written = store.written(v2, HISTORY)
    closed_before = base.filter(~F.col("is_current")).count()
    assert written.filter(~F.col("is_current")).count() == merged.filter(~F.col("is_current")).count() - closed_before
    assert written.filter(F.col("is_current")).count() == merged.filter(F.col("is_current")).count()
    assert _bag(store.read(v1)) == _bag(base)


def test_compaction_keeps_the_history(spark, tiny):
    from quoteledger.plans.merge_run import merge_staged
    from quoteledger.sources.tables import read_staged

    root = run_dir(spark, "test_compact")
    store = HistoryStore(spark, f"{root}/history")
    store.publish(read_history(spark, tiny), "seed")
    merge_staged(spark, store, read_staged(spark, tiny), dt.datetime(2025, 4, 1, 0, 5), "test_compact")
    before = _bag(store.read())
    store.compact()
    assert store.bases() == [store.latest_version()]
    assert _bag(store.read()) == before
    merged = merge_staged(spark, store, read_staged(spark, tiny), dt.datetime(2025, 4, 2, 0, 5), "test_compact")
    assert sum(_bag(merged).values()) >= sum(before.values())
    assert _bag(store.read()) == _bag(merged)


def test_daily_run_rejects_page_whose_insert_is_too_long(spark, tiny):
    """The page is invented for the test: a new asset with a 21-character symbol."""
    import json

    root = run_dir(spark, "test_daily_long")
    store = HistoryStore(spark, f"{root}/history")
    base = read_history(spark, tiny)
    store.publish(base, "seed")
    body = json.dumps([{"id": "brand-new", "symbol": "z" * 21, "name": "Z", "current_price": 1, "market_cap": 1,
                        "last_updated": "2025-01-01T00:00:00Z", "price_change_percentage_24h": 1}])
    pages = spark.createDataFrame([_page(body, 1, 1)], FEED_BODIES)
    out = run_daily(spark, store, pages, dt.datetime(2025, 4, 1, 0, 5), f"{root}/audit")
    assert _bag(out) == _bag(base)
    audit = spark.read.parquet(f"{root}/audit").collect()
    assert [(a.accepted, a.reason, a.extracted) for a in audit] == [(False, "length_limit", 1)]


def test_compact_every_folds_after_enough_versions(spark, tiny):
    root = run_dir(spark, "test_compact_every")
    store = HistoryStore(spark, f"{root}/history")
    base = read_history(spark, tiny)
    for _ in range(3):
        store.publish(base.filter(F.col("is_current")), "open only")
    store.publish(base, "all")
    assert store.compact_every(every=10) is None
    assert store.compact_every(every=4) == 4
    assert store.bases() == [4]
    assert _bag(store.read()) == _bag(base.filter(F.col("is_current")).unionByName(base.filter(~F.col("is_current"))))


def test_pages_of_a_stream_are_decoded_once(spark, small, monkeypatch):
    """The merge reads typed rows; decoding the JSON again in each of its steps took most of the time."""
    plans, apply = [], HS.apply_rejecting

    def watched(history, batches, *args):
        plans.append(batches._jdf.queryExecution().executedPlan().toString())
        return apply(history, batches, *args)

    monkeypatch.setattr(HS, "apply_rejecting", watched)
    assert SJ.feed_stream_history(spark, small).count() > 0
    assert plans and not any("variant" in plan or "FileScan" in plan for plan in plans)


def test_length_limits_concern_only_pages_with_long_texts(spark):
    """Pages invented for the test; a symbol grows when it is written in capitals."""
    record = {"id": "a", "symbol": "aa", "name": "A", "current_price": 1.0, "market_cap": 1, "last_updated": None, "price_change_percentage_24h": 1.0}
    changes = [{}, {"id": "i" * 51}, {"symbol": "ß" * 11}, {"name": "n" * 101}, {"symbol": "s" * 20, "name": "n" * 100, "id": None}, {"current_price": "1"}]
    at = dt.datetime(2025, 1, 1)
    rows = [(1, at, i, 10, at, 200, "", json.dumps([record | {"current_price": float(i)}, record | {"current_price": float(i)} | change])) for i, change in enumerate(changes)]
    checked = L.with_typed_records(L.validate_pages(spark.createDataFrame(rows, FEED_BODIES))).withColumn("suspect", L.has_long_text())
    assert {r.page for r in checked.filter("suspect").collect()} == {1, 2, 3}
    staged = enrich(L.accepted_records(checked, keep=("suspect",)), checked.fetched_at, keep=(*L.PAGE_KEY, "suspect"))
    order = ["fetched_at", "snapshot_id", "page"]
    start = spark.createDataFrame([], HISTORY)
    bag = lambda df: sorted(map(str, df.collect()))
    history, rejected = apply_rejecting(start, staged, "fetched_at", order, suspect="suspect")
    whole, all_rejected = apply_rejecting(start, staged.drop("suspect"), "fetched_at", order)
    assert bag(history) == bag(whole) and bag(rejected) == bag(all_rejected) and rejected.count() == 3
