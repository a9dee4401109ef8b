"""Fetching with retries, whole polls merged into a history, backlogs and repairs; all answers and rows are made up."""

import datetime as dt
import http.client
import json
import urllib.request

from pyspark.sql import functions as F

from quoteledger.operators.history import left_out_versions, rank_versions, repaired_versions
from quoteledger.plans import ordered_apply
from quoteledger.plans.backlog import merge_backlog
from quoteledger.plans.poll_run import load_polls
from quoteledger.plans.store import HistoryStore, run_dir
from quoteledger.schemas import BACKLOG, HISTORY
from quoteledger.sources.feed import PageRequest, fetch_pages, http_endpoint

DAY = dt.datetime(2025, 1, 10)
REQUESTS = "snapshot_id long, snapshot_ts timestamp_ntz, page int, per_page int"
LONG = "S" * 21


def coin(name, price, symbol="t"):
    return {"id": name, "symbol": symbol, "name": name, "current_price": price, "market_cap": 2, "last_updated": "2025-01-10T00:00:00Z", "price_change_percentage_24h": 0}


def scripted(answers):
    """An endpoint that gives the listed (status, body) pairs of each (poll, page), then nothing."""

    def ask(request, attempt):
        given = answers.get((request.snapshot_id, request.page), [])
        if attempt > len(given):
            return None
        status, body = given[attempt - 1]
        return {"snapshot_ts": request.snapshot_ts, "per_page": 50, "fetched_at": request.snapshot_ts + dt.timedelta(seconds=attempt), "http_status": status, "source_file": "made-up", "body": body}

    return ask


def test_a_page_is_asked_for_until_it_answers(spark):
    answers = {(1, 1): [(429, "wait"), (500, ""), (200, "[cut of")], (1, 2): [(200, "[]"), (200, "never asked for")], (1, 3): [(404, "a"), (404, "b"), (404, "c"), (404, "d")]}
    requests = spark.createDataFrame([(1, DAY, page, 50) for page in (1, 2, 3, 4)], REQUESTS)
    landed = fetch_pages(requests, scripted(answers), attempts=3, wait=0).collect()
    assert sorted((r.page, r.attempt, r.http_status, r.body) for r in landed) == [
        (1, 1, 429, "wait"), (1, 2, 500, ""), (1, 3, 200, "[cut of"), (2, 1, 200, "[]"), (3, 1, 404, "a"), (3, 2, 404, "b"), (3, 3, 404, "c"),
    ]


def test_a_broken_connection_is_an_answer(monkeypatch):
    class CutOff:
        status = 200
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None

        def read(self):
            raise http.client.IncompleteRead(b"[")

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: CutOff())
    answer = http_endpoint("https://feed.invalid/?page={page}&n={per_page}")(PageRequest(1, DAY, 2, 50), 1)
    assert answer["http_status"] == 0 and answer["body"].startswith("IncompleteRead")


def test_polls_are_merged_in_order_and_failed_ones_change_nothing(spark):
    hour = dt.timedelta(hours=1)
    answers = {
        (1, 1): [(500, ""), (200, json.dumps([coin("tin", 1.0)]))],
        (1, 2): [(200, json.dumps([coin("zinc", 5.0)]))],
        (2, 1): [(200, json.dumps([coin("tin", 2.0)]))],
        (2, 2): [(500, "")],  # the poll fails as a whole
        (3, 1): [(200, json.dumps([coin("tin", 3.0)]))],
        (4, 1): [(200, json.dumps([coin("tin", 4.0), coin("iron", 1.0, LONG)]))],
    }
    requests = spark.createDataFrame([(poll, DAY + poll * hour, page, 50) for poll, page in answers], REQUESTS)
    folder = run_dir(spark, "test_polls")
    found = load_polls(spark, HistoryStore(spark, f"{folder}/history"), requests, scripted(answers), f"{folder}/run", wait=0)
    assert sorted((r.id, r.current_price, r.eff_start_date, r.is_current) for r in found.collect()) == [
        ("tin", 1.0, DAY + hour, False), ("tin", 3.0, DAY + 3 * hour, True), ("zinc", 5.0, DAY + hour, True),
    ]
    runs = spark.read.parquet(f"{folder}/run/runs").orderBy("snapshot_id").collect()
    assert [(r.reason, r.answers, r.merged) for r in runs] == [(None, 3, 2), ("http_status", 2, 0), (None, 1, 1), ("length_limit", 1, 0)]


def staged(day, name, price, symbol="T"):
    at = DAY + dt.timedelta(days=day)
    return (at, name, symbol, name, price, 1.0, None, 0.0, False, "Neutral", at.isoformat())


def test_hundreds_of_rejected_batches_take_a_few_rounds(spark, monkeypatch):
    rounds = []
    replay = ordered_apply.replay
    monkeypatch.setattr(ordered_apply, "replay", lambda *args, **options: rounds.append(1) or replay(*args, **options))
    rows = [staged(0, "tin", 0.0)]
    for day in range(1, 301):  # tin's symbol is too long on all days but the last, and its price is that of day 0 every third day
        rows += [staged(day, "tin", float(day % 3), LONG), staged(day, "zinc", float(day))]
    rows.append(staged(301, "tin", 7.0))
    history, rejected = ordered_apply.apply_rejecting(spark.createDataFrame([], HISTORY), spark.createDataFrame(rows, BACKLOG), "merge_ts", ["merge_ts"])
    assert sorted((r.merge_ts - DAY).days for r in rejected.collect()) == [d for d in range(1, 301) if d % 3]
    assert sorted((r.id, r.current_price) for r in history.collect()) == [("tin", 0.0), ("tin", 7.0)] + [("zinc", float(d)) for d in range(3, 301, 3)]
    assert len(rounds) <= 6


def test_a_backlog_is_merged_once(spark):
    folder = run_dir(spark, "test_backlog")
    store = HistoryStore(spark, f"{folder}/history")
    backlog = spark.createDataFrame([staged(0, "tin", 1.0), staged(1, None, 2.0), staged(1, "tin", 2.0)], BACKLOG)
    prices = lambda df: sorted(r.current_price for r in df.collect())
    assert prices(merge_backlog(spark, store, backlog.filter(F.col("merge_ts") == DAY), f"{folder}/rejected")) == [1.0]
    assert prices(merge_backlog(spark, store, backlog, f"{folder}/rejected")) == [1.0, 2.0, 2.0]
    assert prices(merge_backlog(spark, store, backlog, f"{folder}/rejected")) == [1.0, 2.0, 2.0]


def test_repair_leaves_one_chain_per_asset_and_keeps_the_rest_aside(spark):
    day = dt.timedelta(days=1)
    version = lambda name, start, loaded, price: (name, "T", "Tin", price, 1, None, None, False, "Neutral", DAY + loaded * day, DAY + start * day, DAY + 9 * day, False)
    rows = [version("tin", 0, 0, 1.0), version("tin", 0, 1, 2.0), version("tin", 3, 3, 3.0), version("tin", 3, 3, 3.0), version(None, 0, 0, 4.0)]
    ranked = rank_versions(spark.createDataFrame(rows, HISTORY))
    fixed = repaired_versions(ranked)
    assert sorted((r.current_price, r.eff_end_date, r.is_current) for r in fixed.collect()) == [(2.0, DAY + 3 * day, False), (3.0, dt.datetime(9999, 12, 31, 23, 59, 59), True)]
    assert sorted((r.current_price, r.copies) for r in left_out_versions(ranked).collect()) == [(1.0, 1), (3.0, 1), (4.0, 1)]
    assert sorted(map(tuple, repaired_versions(rank_versions(fixed)).collect()), key=str) == sorted(map(tuple, fixed.collect()), key=str)
