"""Keep the version history current from streams of quotes or landed pages.

Each micro-batch is merged into the newest published history in one pass
(:func:`quoteledger.operators.replay.replay`), in arrival order, and
published as one new version whose note is the micro-batch's epoch.  A
retried epoch finds its note already published and is skipped, so a restart
from the checkpoint neither skips nor repeats input.

Every 64 published versions the closed parts are compacted into one base,
so reading the history does not slow down as epochs accumulate.

A quotes snapshot is one batch whose merge time is its arrival (its
greatest ``landed_at``).  Nothing tells when a snapshot is complete, so all rows
are kept: when more rows of a merged snapshot land, or a snapshot that arrived
before one already merged, the versions of the assets concerned are worked out
anew and the history is restated.

A page is one batch, merged at its fetch.  Pages are kept too; one that comes late takes the history back
to its fetch, from where all pages are merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteledger.functions.enrich import enrich
from quoteledger.operators.quotes import distinct_quotes
from quoteledger.operators.replay import replay
from quoteledger.operators.scd2 import rewind
from quoteledger.plans.ordered_apply import apply_rejecting
from quoteledger.plans.publish import publish_history, require_lengths
from quoteledger.plans.store import HistoryStore
from quoteledger.schemas import FEED_BODIES, HISTORY_COLUMNS
from quoteledger.sources import landing as L
from quoteledger.streaming.quote_streams import seen_by_poll, snapshot_arrivals
from quoteledger.streaming.seen import SeenRows


def _already_applied(store: HistoryStore, epoch: int) -> bool:
    note = store.note(store.latest_version())
    return bool(note) and note.startswith("epoch=") and int(note[6:]) >= epoch


def quote_snapshot_batches(quotes: DataFrame) -> DataFrame:
    """Distinct quotes as merge batches: one per snapshot, merged at its arrival time."""
    q = distinct_quotes(quotes).withColumn(
        "arrival", F.max("landed_at").over(Window.partitionBy("snapshot_id"))
    )
    return enrich(q, F.col("arrival"), keep=("snapshot_id", "arrival"))


def _corrected(seen: SeenRows, touched: DataFrame, history: DataFrame, epoch: int) -> DataFrame:
    """The whole history with the assets of ``touched`` rows replayed from all rows seen."""
    rows = seen.rows(epoch)
    ids = touched.select(F.col("id").alias("_id")).distinct()
    arrivals = rows.groupBy("snapshot_id").agg(F.max("landed_at").alias("arrival"))
    own = rows.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi").join(arrivals, "snapshot_id")
    again = replay(enrich(own, F.col("arrival"), keep=("snapshot_id", "arrival")), "arrival", ["arrival", "snapshot_id"])
    others = history.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti").withColumn("length_ok", F.lit(True))
    return again.select(*HISTORY_COLUMNS, "length_ok").unionByName(others.select(*HISTORY_COLUMNS, "length_ok"))


def merge_quotes_micro_batch(spark: SparkSession, store: HistoryStore, seen: SeenRows, batch: DataFrame, epoch: int) -> None:
    if _already_applied(store, epoch):
        return
    fresh, parts = seen.add(batch, epoch)
    arrivals = snapshot_arrivals(seen, fresh, parts, epoch).checkpoint(eager=True)
    touched = seen.rows(epoch, parts).join(arrivals, "snapshot_id")
    last = F.max(F.struct("landed_at", "snapshot_id"))
    merged = seen.rows(epoch - 1).agg(last.alias("last")).first()["last"]
    first = arrivals.agg(F.min(F.struct("arrival", "snapshot_id")).alias("first")).first()["first"]
    known = arrivals.join(seen.rows(epoch - 1, parts).select("snapshot_id").distinct(), "snapshot_id", "left_semi")
    store.ensure()
    note = f"epoch={epoch}"
    if merged and first and (tuple(first) < tuple(merged) or not known.isEmpty()):
        corrected = _corrected(seen, touched, store.read(), epoch).checkpoint(eager=True)
        require_lengths(corrected)
        store.restate(corrected.select(*HISTORY_COLUMNS), note)
    else:
        staged = enrich(touched, F.col("arrival"), keep=("snapshot_id", "arrival"))
        publish_history(spark, replay(staged, "arrival", ["arrival", "snapshot_id"], seed=store.read_open()), "quotes_stream", store=store, note=note)
    store.compact_every()


def start_quotes_history(
    spark: SparkSession, quotes_stream: DataFrame, store: HistoryStore, seen_dir: str, checkpoint: str, available_now: bool = True
):
    """Start the stream that merges every arriving snapshot into ``store``; rows are kept in ``seen_dir``."""
    seen = seen_by_poll(spark, seen_dir)
    writer = quotes_stream.writeStream.foreachBatch(
        lambda df, epoch: merge_quotes_micro_batch(spark, store, seen, df, epoch)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def seen_pages(spark: SparkSession, root: str) -> SeenRows:
    """Landed pages that a stream has delivered, by the day of their fetch."""
    return SeenRows(spark, root, FEED_BODIES, F.datediff(F.to_date("fetched_at"), F.lit("1970-01-01").cast("date")))


def quarantined_pages(spark: SparkSession, quarantine_dir: str, until: int | None = None) -> DataFrame:
    """Rejected pages with their reason, as last decided.

    Each micro-batch adds its decisions; one without a reason takes back an earlier rejection.  ``until`` names
    the last micro-batch to regard.
    """
    last = F.max(F.struct("epoch", "http_status", "reason", "body")).alias("last")
    decisions = spark.read.parquet(quarantine_dir)
    if until is not None:
        decisions = decisions.filter(F.col("epoch") <= until)
    decided = decisions.groupBy(*L.PAGE_KEY).agg(last)
    return decided.filter(F.col("last.reason").isNotNull()).select(*L.PAGE_KEY, "last.http_status", "last.reason", "last.body")


def merge_pages_micro_batch(
    spark: SparkSession, store: HistoryStore, seen: SeenRows, batch: DataFrame, epoch: int, quarantine_dir: str
) -> None:
    """Validate, quarantine and merge the pages of one micro-batch, in landing order.

    Pages seen before are left out.  When a page comes after later ones were merged, the history goes back to
    the time before its fetch and all pages since then are merged again, which may also change which of them
    break a length limit.
    """
    if _already_applied(store, epoch):
        return
    order = ["fetched_at", "snapshot_id", "page"]
    fresh, _ = seen.add(batch, epoch)
    checked = L.with_typed_records(L.validate_pages(fresh)).checkpoint(eager=True)
    decided = checked.filter(~F.col("accepted")).select(*L.PAGE_KEY, "http_status", "reason", "body")
    first = checked.filter("accepted").agg(F.min(F.struct(*order)).alias("page")).first()["page"]
    merged = seen.rows(epoch - 1).agg(F.max(F.struct(*order)).alias("page")).first()["page"]
    store.ensure()
    late = first is not None and merged is not None and tuple(first) < tuple(merged)
    start = store.read_open()
    if late:
        start = rewind(store.read(), first["fetched_at"])
        since = seen.rows(epoch).filter(F.col("fetched_at") >= F.lit(first["fetched_at"]).cast("timestamp_ntz"))
        checked = L.with_typed_records(L.validate_pages(since)).checkpoint(eager=True)
    checked = checked.withColumn("suspect", L.has_long_text())
    staged = enrich(L.accepted_records(checked, keep=("suspect",)), F.col("fetched_at"), keep=(*L.PAGE_KEY, "suspect"))
    history, too_long = apply_rejecting(start, staged, "fetched_at", order, "suspect")
    # Only suspect pages can be among the rejected ones; the bodies of all others stay where they are.
    accepted = checked.filter("accepted AND suspect").select(*L.PAGE_KEY, "http_status", "body")
    limited = accepted.join(too_long, list(L.PAGE_KEY), "left_semi")
    decided = decided.unionByName(limited.withColumn("reason", F.lit("length_limit")))
    if late:
        before = quarantined_pages(spark, quarantine_dir, until=epoch - 1)
        freed = accepted.join(before.filter("reason = 'length_limit'"), list(L.PAGE_KEY), "left_semi").join(too_long, list(L.PAGE_KEY), "left_anti")
        decided = decided.unionByName(freed.withColumn("reason", F.lit(None).cast("string")))
    decided.write.mode("overwrite").parquet(f"{quarantine_dir}/epoch={epoch}")
    note = f"epoch={epoch}"
    if late:
        store.restate(history.checkpoint(eager=True), note)
    else:
        publish_history(spark, history.withColumn("length_ok", F.lit(True)), "feed_stream", store=store, note=note)
    store.compact_every()


def start_feed_history(
    spark: SparkSession,
    pages_stream: DataFrame,
    store: HistoryStore,
    checkpoint: str,
    quarantine_dir: str,
    available_now: bool = True,
    pages_dir: str | None = None,
):
    """Start the stream that merges every landed page into ``store``, quarantining rejects.

    The pages are kept in ``pages_dir`` (by default beside the checkpoint), so that repeats count once and late
    pages find their place.  :func:`quarantined_pages` reads the rejects.
    """
    seen = seen_pages(spark, pages_dir or f"{checkpoint.rstrip('/')}-pages")
    writer = pages_stream.writeStream.foreachBatch(
        lambda df, epoch: merge_pages_micro_batch(spark, store, seen, df, epoch, quarantine_dir)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
