"""The daily run on the newest landed page: validate, enrich, stage, merge, publish.

Steps, in order, with nothing written before validation passes:

1. pick the most recently landed page (greatest fetched_at, then
   snapshot_id, then page) and validate it;
2. a rejected page leaves the history as it is (the empty history is
   created if none exists);
3. an accepted page's records are enriched with the fetch time as the run
   clock, staged as a table, merged, and the result published as one new
   history version; the stage is dropped afterwards;
4. record counts per stage are appended to an audit table.

A run is keyed by its page: the published version records the page it
applied, so a run resumed after a stop does not apply the same page twice.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.functions.enrich import enrich
from quoteledger.operators.scd2 import LengthLimitError
from quoteledger.plans.merge_run import merge_staged
from quoteledger.plans.store import HistoryStore
from quoteledger.sources import landing as L


def newest_page(pages: DataFrame) -> DataFrame:
    """The most recently landed page as a one-row frame (a top-1, not a sample)."""
    order = [F.col("fetched_at").desc(), F.col("snapshot_id").desc(), F.col("page").desc()]
    return pages.orderBy(*order).limit(1)


def _audit(spark: SparkSession, audit_dir: str, key: dict, extracted: int, accepted: bool, reason) -> None:
    n = extracted if accepted else 0
    row = [(key["snapshot_id"], key["page"], key["fetched_at"], extracted, accepted, reason, n, n, n)]
    cols = "snapshot_id long, page int, fetched_at timestamp_ntz, extracted long, accepted boolean, reason string, validated long, transformed long, processed long"
    spark.createDataFrame(row, cols).write.mode("append").parquet(audit_dir)


def run_daily(
    spark: SparkSession,
    store: HistoryStore,
    pages: DataFrame,
    merge_time: _dt.datetime,
    audit_dir: str,
    job: str = "daily_run",
) -> DataFrame:
    """Apply the newest landed page to the store's history; returns the resulting history."""
    checked = L.validate_pages(newest_page(pages))
    page = checked.select(*L.PAGE_KEY, "accepted", "reason", "records").collect()
    history = store.ensure()
    if not page:
        return history
    info = page[0].asDict()
    key = {k: info[k] for k in L.PAGE_KEY}
    note = json.dumps({k: str(v) for k, v in key.items()})
    latest = store.latest_version()
    if store.note(latest) == note:
        return history
    extracted = info["records"] or 0
    if not info["accepted"]:
        _audit(spark, audit_dir, key, extracted, False, info["reason"])
        return history
    rows = L.page_records(checked, only=F.col("accepted"))
    batch = enrich(rows, F.col("fetched_at"))
    try:
        result = merge_staged(spark, store, batch, merge_time, job, note=note)
    except LengthLimitError:
        _audit(spark, audit_dir, key, extracted, False, "length_limit")
        return history
    _audit(spark, audit_dir, key, extracted, True, None)
    store.compact_every()
    return result
