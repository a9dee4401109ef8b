"""Reports and page checks on single cases, with the results worked out by hand; all rows are made up."""

import datetime as dt
import json

from quoteledger.jobs.feed import page_validation
from quoteledger.operators.history import daily_history_panel, history_compaction
from quoteledger.operators.quotes import market_dominance_daily, market_listing_pages, trend_signal_backtest
from quoteledger.operators.sequences import high_value_crossings, stale_record_report
from quoteledger.plans.store import run_dir
from quoteledger.schemas import FEED_BODIES, HISTORY, QUOTES
from quoteledger.sources.landing import snapshot_ingest

DAY = dt.datetime(2025, 1, 10)
HOUR = dt.timedelta(hours=1)


def record(**changes):
    own = {"id": "tin", "symbol": "t", "name": "Tin", "current_price": 1.5, "market_cap": 2, "last_updated": "2025-01-10T00:00:00Z", "price_change_percentage_24h": 0}
    return json.dumps(own | changes)


def pages(spark, bodies):
    return spark.createDataFrame([(i, DAY, 1, 50, DAY, 200, f"f{i}", b) for i, b in enumerate(bodies)], FEED_BODIES)


def test_only_whole_json_arrays_with_iso_times_are_accepted(spark):
    good = record()
    cases = {
        f"[{good}]": None,
        f" [{good}] \n": None,
        f"[{good}] oops": "not_array",
        f"[{good}][{good}]": "not_array",
        f"[{good}],[{good}]": "not_array",
        f"[{good}]]": "not_array",
        good: "not_array",
        f"[{good}": "not_array",
        "": "not_array",
        "[{'id': 'tin'}]": "not_array",
        "[]": "empty",
        f'[{good[:-1]}, "name": "again"}}]': None,
        f"[{record(last_updated='20250110T000000Z')}]": None,
        f"[{record(last_updated='2025-1-1')}]": "bad_timestamp",
        f"[{record(last_updated='2025-01-10 00:00:00 Europe/Paris')}]": "bad_timestamp",
        f"[{record(last_updated='2025-02-30T00:00:00Z')}]": "bad_timestamp",
    }
    folder = run_dir(spark, "test_pages")
    pages(spark, cases).write.parquet(f"{folder}/feed_bodies.parquet")
    found = page_validation(spark, folder)
    assert dict(found.dtypes)["accepted"] == "boolean"
    assert [(r["reason"], r["accepted"]) for r in found.orderBy("snapshot_id").collect()] == [(reason, reason is None) for reason in cases.values()]


def test_nested_nan_stays_a_number(spark):
    (row,) = snapshot_ingest(pages(spark, ['[{"id": "NaN", "roi": {"times": NaN, "all": [1, -Infinity]}}]'])).collect()
    assert row["record"].replace(" ", "") == '{"id":"NaN","roi":{"all":[1,-Infinity],"times":NaN}}'


def test_rows_of_one_poll_are_not_stale_to_each_other(spark):
    quote = lambda poll, at, updated: (poll, at, at, 1, "tin", "t", "Tin", 1.0, 1.0, 1, 1.0, 1.0, updated, 0.0)
    rows = [
        quote(1, DAY, "2025-01-10T05:00:00Z"),
        quote(1, DAY + HOUR, "2025-01-10T04:00:00Z"),  # the same poll, with another time
        quote(2, DAY + 2 * HOUR, "2025-01-10T04:59:58Z"),
    ]
    found = stale_record_report(spark.createDataFrame(rows, QUOTES)).collect()
    assert [(r["snapshot_id"], r["lag_seconds"]) for r in found] == [(2, 2)]


def version(start, end, price=1.0, trend="Neutral", **changes):
    own = {"id": "tin", "symbol": "T", "name": "Tin", "current_price": price, "trend": trend, "is_high_value": False, "load_timestamp": start, "eff_start_date": start, "eff_end_date": end, "is_current": False}
    return tuple((own | changes).get(f.name) for f in HISTORY)


def test_a_version_counts_on_days_whose_last_second_it_covers(spark):
    last = DAY + dt.timedelta(hours=23, minutes=59, seconds=59)
    half = dt.timedelta(milliseconds=500)
    rows = [version(last, last + half, 1.0), version(last + half, DAY + 30 * HOUR, 2.0), version(DAY, last, 3.0), version(last + half, DAY + 60 * HOUR, 4.0)]
    found = daily_history_panel(spark.createDataFrame(rows, HISTORY), DAY.date(), DAY.date() + dt.timedelta(days=5)).collect()
    assert sorted((r["current_price"], r["day"].day) for r in found) == [(1.0, 10), (4.0, 11)]


def test_tied_versions_join_their_own_run(spark):
    rows = [version(DAY, DAY + HOUR, 1.0)] + [version(DAY + HOUR, DAY + 2 * HOUR, 2.0, name=f"copy {i}") for i in range(6)] + [version(DAY + 2 * HOUR, DAY + 3 * HOUR, 2.0)]
    found = history_compaction(spark.createDataFrame(rows, HISTORY).repartition(4)).collect()
    assert sorted((r["current_price"], r["eff_start_date"], r["eff_end_date"]) for r in found) == [(1.0, DAY, DAY + HOUR), (2.0, DAY + HOUR, DAY + 3 * HOUR)]


def quotes(spark, *rows):
    """Quotes from (poll, time, position, id, price, cap, change)."""
    return spark.createDataFrame([(s, at, at, n, i, "s", "Name", p, c, 1, 1.0, 1.0, None, change) for s, at, n, i, p, c, change in rows], QUOTES)


def test_listing_is_cut_into_pages(spark):
    rows = [(1, DAY, 1, "a", 1.0, 5.0, 0.0), (1, DAY, 2, None, 1.0, 9.0, 0.0), (1, DAY, 3, "c", 1.0, float("nan"), 0.0), (1, DAY, 4, "b", 1.0, None, 0.0), (1, DAY, 5, "a", 2.0, 5.0, 0.0), (2, DAY, 1, "z", 1.0, 1.0, 0.0)]
    table = quotes(spark, *rows, rows[0])
    found = sorted((r["snapshot_id"], r["page"], r["place"], r["id"], r["current_price"]) for r in market_listing_pages(table, per_page=2).collect())
    assert found == [(1, 1, 1, None, 1.0), (1, 1, 2, "a", 1.0), (1, 2, 1, "a", 2.0), (1, 2, 2, "b", 1.0), (1, 3, 1, "c", 1.0), (2, 1, 1, "z", 1.0)]
    assert [r["id"] for r in market_listing_pages(table, per_page=2, page=3).collect()] == ["c"]


def test_caps_are_carried_over_days_without_quotes(spark):
    big = 3e11
    rows = [(1, DAY, 1, "a", 1.0, big, 0.0), (2, DAY + HOUR, 1, "a", 1.0, 1e11, 0.0), (3, DAY + 50 * HOUR, 1, "b", 1.0, big, 0.0), (4, DAY + 51 * HOUR, 1, "c", 1.0, float("nan"), 0.0)]
    found = sorted(tuple(r)[1:] for r in market_dominance_daily(quotes(spark, *rows)).collect())
    assert found == [(1, 1e11, 0.0, "a", 1.0), (1, 1e11, 0.0, "a", 1.0), (2, 4e11, 0.75, "b", 0.75)]
    assert market_dominance_daily(quotes(spark, *rows).limit(0)).count() == 0


def test_moves_follow_the_label_of_the_day_before(spark):
    day = 24 * HOUR
    rows = [(1, DAY, 1, "a", 10.0, 1.0, 6.0), (2, DAY + day, 1, "a", 11.0, 1.0, 0.0), (3, DAY + 2 * day, 1, "a", 11.0, 1.0, 0.0), (4, DAY, 1, "b", 10.0, 1.0, 7.0), (5, DAY + day, 1, "b", 8.0, 1.0, 1.0), (6, DAY + 3 * day, 1, "b", 9.0, 1.0, 1.0)]
    found = {r["trend"]: tuple(r)[1:] for r in trend_signal_backtest(quotes(spark, *rows)).collect()}
    assert found == {"Strong Bullish": (2, 1, 1, -5.0), "Neutral": (1, 0, 0, 0.0)}


def test_order_of_quotes_that_share_poll_and_position(spark):
    """A missing price goes before a known one, then the other columns decide."""
    rows = [(1, DAY, 1, "a", 1.0, 2e11, 0.0), (1, DAY, 1, "a", float("nan"), 1.0, 0.0), (1, DAY, 1, "a", 1.0, 3.0, 0.0)]
    assert [r["is_high_value"] for r in high_value_crossings(quotes(spark, *rows)).collect()] == [True]
