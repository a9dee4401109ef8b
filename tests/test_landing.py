"""Landed pages: validation reasons, element splitting, record typing."""

import datetime as dt
import json
import math
import re

import pytest

from quoteledger.jobs.feed import batch_counts
from quoteledger.schemas import FEED_BODIES
from quoteledger.sources import landing as L
from quoteledger.sources.tables import read_feed_bodies
from quoteledger.streaming.quote_streams import rejected_pages

FETCHED = dt.datetime(2025, 1, 1, 0, 0, 0)
GOOD = {"id": "a", "symbol": "aa", "name": "A", "current_price": 1.5, "market_cap": 2, "last_updated": "2025-01-01T00:00:00Z", "price_change_percentage_24h": 0.5}


def _pages(spark, bodies):
    """Pages invented for the test: (status, body) each on its own page number."""
    rows = [(1, FETCHED, i + 1, 10, FETCHED, status, f"p{i}", body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_BODIES)


def _reasons(spark, bodies):
    out = {r.page: (r.reason, r.records) for r in L.page_validation(_pages(spark, bodies)).collect()}
    return [out[i + 1] for i in range(len(bodies))]


def test_reasons_in_order(spark):
    no_name = [{k: v for k, v in GOOD.items() if k != "name"}]
    bodies = [
        (500, json.dumps([GOOD])),
        (200, "<html>rate limited</html>"),
        (200, '[{"id": "a", "symbol": "aa", "current_price": 1'),
        (200, ""),
        (200, "[]"),
        (200, json.dumps([GOOD, {"id": "b", "symbol": "bb"}])),
        (200, json.dumps([GOOD, 3])),
        (200, json.dumps(no_name)),
        (200, json.dumps([{**GOOD, "current_price": "1.5"}])),
        (200, json.dumps([{**GOOD, "last_updated": "yesterday"}])),
        (200, json.dumps([{**GOOD, "current_price": None}])),
        (200, json.dumps([GOOD]).replace("1.5", "NaN")),
        (200, json.dumps({"error": "x"})),
        (200, json.dumps([GOOD]) + ',"total":1'),
        (200, json.dumps([GOOD]) + "," + json.dumps([GOOD])),
    ]
    assert _reasons(spark, bodies) == [
        ("http_status", 1),
        ("not_array", None),
        ("not_array", None),
        ("not_array", None),
        ("empty", 0),
        ("missing_required_keys", 2),
        ("missing_required_keys", 2),
        ("missing_column", 1),
        ("bad_type", 1),
        ("bad_timestamp", 1),
        (None, 1),
        (None, 1),
        ("not_array", None),
        ("not_array", None),
        ("not_array", None),
    ]


def test_records_keep_types_nan_and_extras(spark):
    rec = {**GOOD, "current_price": 1.0, "market_cap": 2.5, "roi": {"x": 1}, "image": "u", "gone": None, "id": "a"}
    body = json.dumps([rec, {"id": 5, "symbol": "x", "current_price": "7"}, "text"]).replace("1.0", "NaN")
    rows = {r.position: r for r in L.records_to_table(_pages(spark, [(200, body)])).collect()}
    assert math.isnan(rows[1].current_price) and rows[1].market_cap == 2.5
    assert rows[1].has_required is True
    assert json.loads(rows[1].extras["roi"]) == {"x": 1}
    assert rows[1].extras["image"] == '"u"' and rows[1].extras["gone"] is None
    assert rows[2].id is None and rows[2].current_price is None and rows[2].symbol == "x"
    assert rows[3].has_required is False and rows[3].id is None


def test_ingest_record_text_round_trips(spark):
    body = json.dumps([GOOD, {**GOOD, "id": "b", "current_price": 2.0}]).replace("2.0", "NaN")
    rows = sorted(L.snapshot_ingest(_pages(spark, [(200, body)])).collect(), key=lambda r: r.position)
    assert json.loads(rows[0].record) == GOOD
    assert math.isnan(json.loads(rows[1].record)["current_price"])


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$")


def _python_reason(status, body):
    if status != 200:
        return "http_status"
    try:
        arr = json.loads(body)
    except ValueError:
        return "not_array"
    if not isinstance(arr, list):
        return "not_array"
    if not arr:
        return "empty"
    if not all(isinstance(e, dict) and all(k in e for k in ("id", "symbol", "current_price")) for e in arr):
        return "missing_required_keys"
    for k in ("name", "market_cap", "last_updated", "price_change_percentage_24h"):
        if not any(k in e for e in arr):
            return "missing_column"
    for e in arr:
        for k in ("id", "symbol", "name", "last_updated"):
            if e.get(k) is not None and not isinstance(e[k], str):
                return "bad_type"
        for k in ("current_price", "market_cap", "price_change_percentage_24h"):
            if e.get(k) is not None and (isinstance(e[k], bool) or not isinstance(e[k], (int, float))):
                return "bad_type"
    if any(e.get("last_updated") is not None and not ISO.match(e["last_updated"]) for e in arr):
        return "bad_timestamp"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_matches_python_json(spark, data_root, folder):
    pages = read_feed_bodies(spark, f"{data_root}/{folder}")
    got = {(r.snapshot_id, r.page, r.fetched_at): r.reason for r in L.page_validation(pages).collect()}
    rows = pages.dropDuplicates(list(L.PAGE_KEY)).collect()
    assert len(got) == len(rows)
    for r in rows:
        assert got[(r.snapshot_id, r.page, r.fetched_at)] == _python_reason(r.http_status, r.body)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_counts_match_python_json(spark, data_root, folder):
    pages = read_feed_bodies(spark, f"{data_root}/{folder}")
    want = {}
    for r in pages.collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            body = None
        extracted = len(body) if isinstance(body, list) else 0
        accepted = _python_reason(r.http_status, r.body or "") is None
        want[r.snapshot_id, r.page, r.fetched_at] = (extracted, accepted, *[extracted if accepted else 0] * 3)
    got = batch_counts(spark, f"{data_root}/{folder}").collect()
    assert {(r.snapshot_id, r.page, r.fetched_at): (r.extracted, r.accepted, r.validated, r.transformed, r.processed) for r in got} == want
    assert len(got) == len(want)


def test_typed_records_of_accepted_pages_stand_in_for_decoded_json(spark):
    """Stored JSON values carry the names of all keys, many times the page's own size."""
    bodies = [(200, json.dumps([GOOD, GOOD | {"id": None, "current_price": None}])), (200, "[]"), (500, json.dumps([GOOD]))]
    checked = L.validate_pages(_pages(spark, bodies))
    kept = L.with_typed_records(checked)
    assert "variant" not in kept.schema.simpleString()
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    want = L.page_records(checked, only=checked.accepted)
    assert L.accepted_records(kept).columns == want.columns and rows(L.accepted_records(kept)) == rows(want) and want.count() == 2


def test_field_types(spark):
    """Any JSON number counts as one, null and absent values pass, other types do not."""
    numbers = ["1", "-7.25", "1e300", "12345678901234567890123", "NaN", "null"]
    others = ["true", '"1"', "[1]", "{}"]
    body = json.dumps([GOOD])
    found = _reasons(spark, [(200, body.replace("1.5", v)) for v in numbers + others])
    assert [reason for reason, _ in found] == [None] * len(numbers) + ["bad_type"] * len(others)
    no_cap = {k: v for k, v in GOOD.items() if k != "market_cap"}
    assert _reasons(spark, [(200, json.dumps([GOOD, no_cap, {**GOOD, "last_updated": None}]))]) == [(None, 3)]


def test_filter_on_verdict_parses_each_body_once(spark):
    """The filter is moved to the scan, where it must not hold a parse of the body for every check."""
    plan = rejected_pages(_pages(spark, [(200, json.dumps([GOOD]))]))._jdf.queryExecution().optimizedPlan()
    filters = [line for line in plan.toString().splitlines() if line.strip(" +-:").startswith("Filter")]
    assert filters and all(line.count("from_json(") <= 1 for line in filters)
