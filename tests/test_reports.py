"""Queries without expected-result SQL: export round trip, approximate bounds, chunked scans."""

import bisect
import collections
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from quoteledger.jobs import history as HJ
from quoteledger.jobs import quotes as QJ
from quoteledger.operators.quotes import distinct_quotes
from quoteledger.operators.scan import scan
from quoteledger.functions.enrich import trend_label
from quoteledger.schemas import HISTORY_COLUMNS
from quoteledger.sources.tables import read_history, read_quotes


def _ts(text):
    return dt.datetime.fromisoformat(text)


def test_json_export_round_trips(spark, tiny):
    rows = {tuple(r[c] for c in HISTORY_COLUMNS) for r in read_history(spark, tiny).collect()}
    lines = [json.loads(r.json) for r in HJ.history_export_json(spark, tiny).collect()]
    assert all(set(d) == set(HISTORY_COLUMNS) for d in lines)
    back = set()
    for d in lines:
        vals = []
        for c in HISTORY_COLUMNS:
            v = d[c]
            if c in ("last_updated", "load_timestamp", "eff_start_date", "eff_end_date") and v is not None:
                v = _ts(v)
            if c in ("current_price", "price_change_percentage_24h") and v is not None:
                v = float(v)
            vals.append(v)
        back.add(tuple(vals))
    assert back == rows


def test_approx_distinct_within_five_percent(spark, small):
    q = read_quotes(spark, small)
    exact = {r.day: r.n for r in q.groupBy(F.to_date("snapshot_ts").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.day: r.assets for r in QJ.approx_distinct_assets_daily(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_within_one_percent(spark, small):
    q = distinct_quotes(read_quotes(spark, small)).filter(F.col("current_price").isNotNull() & ~F.isnan("current_price"))
    groups = collections.defaultdict(list)
    for r in q.select(F.to_date("snapshot_ts").alias("d"), trend_label("price_change_percentage_24h").alias("t"), "current_price").collect():
        groups[(r.d, r.t)].append(r.current_price)
    for r in QJ.approx_price_quantiles_daily(spark, small).collect():
        prices = sorted(groups[(r.day, r.trend)])
        n = len(prices)
        assert r.quotes == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(prices, got) + 1, bisect.bisect_right(prices, got)
            assert got in prices
            assert lo - 0.01 * n - 1 <= qv * n <= hi + 0.01 * n + 1


def test_frequent_assets_bounds(spark, small):
    q = read_quotes(spark, small).filter(F.col("id").isNotNull())
    counts = {r.id: r["count"] for r in q.groupBy("id").count().collect()}
    n = sum(counts.values())
    got = {r.id: r.rows for r in QJ.approx_frequent_assets(spark, small).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.005 * n and abs(got[i] - counts[i]) <= 0.005 * n for i in got)


def test_chunked_scan_equals_single_window(spark):
    rng = random.Random(3)
    rows = []
    for k in ("hot", "a", "b"):
        for i in range(300 if k == "hot" else 30):
            v = rng.choice([None, rng.randint(0, 9)])
            rows.append((k, i, i // 7, v))
    df = spark.createDataFrame(rows, "k string, o long, c long, v long")
    specs = dict(
        last_before={"lb": F.col("v")},
        first_after={"fa": F.col("v")},
        sum_before={"sb": F.coalesce(F.col("v"), F.lit(0))},
        max_before={"mb": F.col("v")},
    )
    plain = {(r.k, r.o): (r.lb, r.fa, r.sb, r.mb) for r in scan(df, "k", ["o"], **specs).collect()}
    chunked = {(r.k, r.o): (r.lb, r.fa, r.sb, r.mb) for r in scan(df, "k", ["o"], chunk="c", **specs).collect()}
    assert plain == chunked
    seq = sorted((r for r in rows if r[0] == "hot"), key=lambda r: r[1])
    for i, r in enumerate(seq):
        earlier = [x[3] for x in seq[:i] if x[3] is not None]
        later = [x[3] for x in seq[i + 1 :] if x[3] is not None]
        assert plain[("hot", r[1])] == (
            earlier[-1] if earlier else None,
            later[0] if later else None,
            sum(earlier),
            max(earlier) if earlier else None,
        )
