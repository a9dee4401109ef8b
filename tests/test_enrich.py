"""Enrichment and typing rules, each on records made up for its case."""

import datetime as dt

import pytest
from quoteledger.functions.enrich import enrich, high_value_flag, normalize_timestamp, trend_label
from quoteledger.sources.export import to_json_lines

NAN = float("nan")


def column_of(spark, kind, rule, *values):
    """What ``rule`` makes of each value, in order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, v {kind}")
    return [r[1] for r in df.select("n", rule("v")).orderBy("n").collect()]


@pytest.mark.parametrize(
    ("label", "changes"),
    [
        ("Strong Bullish", (5.0000001, 310.0, float("inf"))),
        ("Bullish", (5.0, 0.01)),
        ("Neutral", (0.0, -0.0, None, NAN)),
        ("Bearish", (-0.01, -5.0)),
        ("Strong Bearish", (-5.0000001, -99.9)),
    ],
)
def test_each_band_takes_its_own_limits(spark, label, changes):
    assert {*column_of(spark, "double", trend_label, *changes)} == {label}


def test_only_caps_above_a_hundred_billion_are_high(spark):
    assert column_of(spark, "double", high_value_flag, 99_999_999_999.5, 100_000_000_000.0, 100_000_000_000.5, NAN, None) == [False, False, True, False, False]


def test_feed_times_lose_fraction_and_offset(spark):
    times = ["2031-12-31T23:59:59.999999-05:00", "2031-02-03T04:05:06Z", "20310203T040506+0200", None]
    assert column_of(spark, "string", normalize_timestamp, *times) == ["2031-12-31T23:59:59Z", "2031-02-03T04:05:06Z", "2031-02-03T04:05:06Z", None]


def test_times_that_the_session_zone_skips_or_repeats_stay(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = ["2025-03-09T02:30:00.25Z", "2025-11-02T01:30:00-05:00"]
        assert column_of(spark, "string", normalize_timestamp, *times) == ["2025-03-09T02:30:00Z", "2025-11-02T01:30:00Z"]
        row = spark.sql("select timestamp_ntz'2025-03-09 02:30:00.25' a, timestamp_ntz'2025-03-09 02:30:00' b, cast(null as timestamp_ntz) c")
        assert to_json_lines(row).first()["json"] == '{"a":"2025-03-09T02:30:00.25","b":"2025-03-09T02:30:00","c":null}'
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_record_keeps_its_identity_and_gains_the_clock(spark):
    quotes = spark.createDataFrame(
        [("tin-coin", "tiñ", " Tin ", NAN, 7.0, None, NAN, 12), (None, None, None, None, None, None, None, 13)],
        "id string, symbol string, name string, current_price double, market_cap double, last_updated string, price_change_percentage_24h double, snapshot_id long",
    )
    clock = dt.datetime(2031, 5, 6, 7, 8, 9)
    first, second = enrich(quotes, clock, keep=["snapshot_id"]).orderBy("snapshot_id").collect()
    assert tuple(first) == (12, "tin-coin", "TIÑ", " Tin ", None, 7.0, None, None, False, "Neutral", clock)
    assert tuple(second) == (13, *[None] * 7, False, "Neutral", clock)
