"""One staged merge: the twelve merge cases, untracked columns, arrival order, length limits."""

import datetime as dt

import pytest

from quoteledger.operators import scd2
from quoteledger.schemas import HISTORY, OPEN_END

T0 = dt.datetime(2025, 1, 1)
M = dt.datetime(2025, 1, 2)
STAGED = "id string, symbol string, name string, current_price double, market_cap double, last_updated string, price_change_percentage_24h double, is_high_value boolean, trend string, load_timestamp string"


def _open(id_, price, trend, cap=5):
    return (id_, "S", "N", price, cap, T0, 0.0, False, trend, T0, T0, OPEN_END, True)


def _staged(id_, price, trend, cap=5.0, updated="2025-01-01T00:00:00Z"):
    return (id_, "S", "N", price, cap, updated, 0.0, False, trend, "2025-01-02T00:00:00Z")


CASES = [
    ("M1 new key", [], [("a", 1.0, "Bullish")], 0, 1),
    ("M2 unchanged", [("a", 1.0, "Bullish")], [("a", 1.0, "Bullish")], 0, 0),
    ("M3 price moves", [("a", 1.0, "Bullish")], [("a", 2.0, "Bullish")], 1, 1),
    ("M4 trend moves", [("a", 1.0, "Bullish")], [("a", 1.0, "Bearish")], 1, 1),
    ("M5 key leaves", [("a", 1.0, "Bullish")], [("b", 1.0, "Bullish")], 0, 1),
    ("M6 price to NULL", [("a", 1.0, "Bullish")], [("a", None, "Bullish")], 0, 0),
    ("M7 price from NULL", [("a", None, "Bullish")], [("a", 1.0, "Bullish")], 0, 0),
    ("M8 NULL price, trend moves", [("a", 1.0, "Bullish")], [("a", None, "Bearish")], 1, 1),
    ("M9 duplicate staged key", [("a", 1.0, "Bullish")], [("a", 1.0, "Bullish"), ("a", 2.0, "Bullish")], 1, 2),
    ("M10 one of two open survives", [("a", 1.0, "Bullish"), ("a", 2.0, "Bullish")], [("a", 2.0, "Bullish")], 1, 0),
    ("M11 NULL key", [(None, 1.0, "Bullish")], [(None, 1.0, "Bullish")], 0, 1),
    ("M12 empty batch", [("a", 1.0, "Bullish")], [], 0, 0),
]


@pytest.mark.parametrize("name,open_rows,batch,expired,inserted", CASES, ids=[c[0] for c in CASES])
def test_merge_cases(spark, name, open_rows, batch, expired, inserted):
    h = spark.createDataFrame([_open(*r) for r in open_rows], HISTORY)
    b = spark.createDataFrame([_staged(*r) for r in batch], STAGED)
    new, ins = scd2.merge(h, b, M)
    rows = new.collect()
    assert sum(1 for r in rows if not r.is_current and r.eff_end_date == M) == expired
    assert sum(1 for r in rows if r.eff_start_date == M) == inserted
    assert len(rows) == len(open_rows) + inserted
    for r in rows:
        if r.eff_start_date == M:
            assert r.eff_end_date == OPEN_END and r.is_current


def test_untracked_change_is_dropped(spark):
    h = spark.createDataFrame([_open("a", 1.0, "Bullish", cap=5)], HISTORY)
    b = spark.createDataFrame([_staged("a", 1.0, "Bullish", cap=9.0)], STAGED)
    (row,) = scd2.merge(h, b, M)[0].collect()
    assert row.market_cap == 5 and row.is_current


def test_older_update_still_wins(spark):
    h = spark.createDataFrame([_open("a", 1.0, "Bullish")], HISTORY)
    b = spark.createDataFrame([_staged("a", 2.0, "Bullish", updated="2020-01-01T00:00:00Z")], STAGED)
    rows = scd2.merge(h, b, M)[0].collect()
    assert [r.current_price for r in rows if r.is_current] == [2.0]


def test_long_symbol_fails_only_when_inserted(spark):
    h = spark.createDataFrame([_open("a", 1.0, "Bullish")], HISTORY)
    long_unchanged = [("a", "S" * 21, "N", 1.0, 5.0, "2025-01-01T00:00:00Z", 0.0, False, "Bullish", "2025-01-02T00:00:00Z")]
    _, ins = scd2.merge(h, spark.createDataFrame(long_unchanged, STAGED), M)
    scd2.check_lengths(ins)
    long_new = [("b", "S" * 21, "N", 1.0, 5.0, "2025-01-01T00:00:00Z", 0.0, False, "Bullish", "2025-01-02T00:00:00Z")]
    _, ins = scd2.merge(h, spark.createDataFrame(long_new, STAGED), M)
    with pytest.raises(scd2.LengthLimitError):
        scd2.check_lengths(ins)


def test_rerun_is_noop(spark):
    h = spark.createDataFrame([], HISTORY)
    b = spark.createDataFrame([_staged("a", 1.0, "Bullish"), _staged("b", 2.0, "Bearish")], STAGED)
    once = scd2.merge(h, b, M)[0]
    twice = scd2.merge(once, b, dt.datetime(2025, 1, 3))[0]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
