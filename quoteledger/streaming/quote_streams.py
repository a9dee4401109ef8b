"""Continuous views over the quotes stream: latest quote per asset, hourly counts, late rows, rejected pages.

Rows may land in any order and be delivered twice, hours apart.  Each view keeps
the distinct rows it needs (:class:`quoteledger.streaming.seen.SeenRows`) and
recomputes what a micro-batch touches from them, so its result depends neither on
how the stream is cut into micro-batches nor on how late a row is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.functions.enrich import enrich, trend_label
from quoteledger.operators.quotes import seconds_between
from quoteledger.plans.store import HistoryStore
from quoteledger.schemas import FEED_BODIES, QUOTES
from quoteledger.sources import landing as L
from quoteledger.streaming.seen import SeenRows

POLLS_PER_PART = 4096  # some ten thousand rows a folder
HOURLY_COUNTS = (
    T.StructType().add("window_start", T.TimestampNTZType()).add("window_end", T.TimestampNTZType()).add("trend", T.StringType()).add("quotes", T.LongType()).add("assets", T.LongType())
)
QUARANTINE = T.StructType([*[FEED_BODIES[c] for c in (*L.PAGE_KEY, "http_status")], T.StructField("reason", T.StringType()), FEED_BODIES["body"]])

CURRENT_VIEW_COLUMNS = (
    "snapshot_id",
    "snapshot_ts",
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "last_updated",
    "price_change_percentage_24h",
    "is_high_value",
    "trend",
    "load_timestamp",
)


_VIEW_TYPES = {"is_high_value": T.BooleanType(), "trend": T.StringType(), "load_timestamp": T.TimestampNTZType()}
CURRENT_VIEW = T.StructType([T.StructField(c, _VIEW_TYPES.get(c) or QUOTES[c].dataType) for c in CURRENT_VIEW_COLUMNS])
CURRENT_VIEW = CURRENT_VIEW.add("_position", QUOTES["position"].dataType).add("_price", T.DoubleType())


def _day_number(ts: str):
    return F.datediff(F.to_date(ts), F.lit("1970-01-01"))


def seen_by_poll(spark: SparkSession, root: str) -> SeenRows:
    """Quotes kept so that the rows of one poll lie together."""
    return SeenRows(spark, root, QUOTES, F.floor(F.col("snapshot_id") / POLLS_PER_PART))


def snapshot_arrivals(seen: SeenRows, fresh: DataFrame, parts: list[int], epoch: int) -> DataFrame:
    """``arrival``, the last landing so far, of each snapshot that ``fresh`` belongs to."""
    arrivals = seen.rows(epoch, parts).groupBy("snapshot_id").agg(F.max("landed_at").alias("arrival"))
    return arrivals.join(fresh.select("snapshot_id").distinct(), "snapshot_id", "left_semi")


def whole_snapshots(seen: SeenRows, fresh: DataFrame, parts: list[int], epoch: int) -> DataFrame:
    """All rows so far of the snapshots that ``fresh`` belongs to, with ``arrival``, the snapshot's last landing."""
    return seen.rows(epoch, parts).join(snapshot_arrivals(seen, fresh, parts, epoch), "snapshot_id")


def _applied(store: HistoryStore, epoch: int) -> bool:
    note = store.note(store.latest_version())
    return bool(note) and int(note.removeprefix("epoch=")) >= epoch


def run_stream(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]):
    """Start a stream that hands every waiting micro-batch to ``apply`` and then ends."""
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _ranked_latest(df: DataFrame) -> DataFrame:
    """Per id, the row with greatest arrival, snapshot_id, smallest position, greatest price."""
    key = F.struct(
        F.col("load_timestamp").alias("_k0"),
        F.col("snapshot_id").alias("_k1"),
        (-F.col("_position")).alias("_k2"),
        F.col("_price").alias("_k3"),
        *[F.col(c) for c in (*CURRENT_VIEW_COLUMNS, "_position", "_price") if c != "id"],
    )
    g = df.groupBy("id").agg(F.max(key).alias("_b"))
    return g.select("id", *[F.col(f"_b.{c}").alias(c) for c in (*CURRENT_VIEW_COLUMNS, "_position", "_price") if c != "id"])


def upsert_current_view(store: HistoryStore, seen: SeenRows, batch: DataFrame, epoch: int) -> None:
    """Fold one micro-batch into the per-asset latest-quote table (a new published version).

    When more rows of an earlier snapshot land, its arrival moves on; arrivals only grow, so the whole
    snapshot's rows replace what the table had of it.
    """
    if _applied(store, epoch):
        return
    fresh, parts = seen.add(batch, epoch)
    q = whole_snapshots(seen, fresh, parts, epoch).filter(F.col("id").isNotNull())
    q = q.withColumns({"_position": F.col("position"), "_price": F.col("current_price")})
    rows = enrich(q, F.col("arrival"), keep=("snapshot_id", "snapshot_ts", "_position", "_price")).select(*CURRENT_VIEW.names)
    store.publish(_ranked_latest(rows.unionByName(store.read())).select(*CURRENT_VIEW.names), f"epoch={epoch}")


def start_current_view(spark: SparkSession, quotes_stream: DataFrame, root: str):
    """Start the upserting stream; returns it and the table it maintains (``read()``)."""
    store = HistoryStore(spark, f"{root}/table", split_current=False, schema=CURRENT_VIEW)
    seen = seen_by_poll(spark, f"{root}/seen")
    return run_stream(quotes_stream, f"{root}/checkpoint", lambda df, epoch: upsert_current_view(store, seen, df, epoch)), store


def hourly_trend_counts(quotes: DataFrame) -> DataFrame:
    """Rows and distinct assets per poll hour and trend band of distinct quotes."""
    g = quotes.groupBy(F.window("snapshot_ts", "1 hour").alias("w"), trend_label("price_change_percentage_24h").alias("trend"))
    counts = g.agg(F.count(F.lit(1)).alias("quotes"), F.count_distinct("id").alias("assets"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trend", "quotes", "assets")


def update_hourly_counts(store: HistoryStore, seen: SeenRows, batch: DataFrame, epoch: int) -> None:
    """Count the poll days of one micro-batch anew from all their rows; other days keep their counts."""
    if _applied(store, epoch):
        return
    _, days = seen.add(batch, epoch)
    others = store.read().filter(~_day_number("window_start").isin(days))
    store.publish(hourly_trend_counts(seen.rows(epoch, days)).unionByName(others), f"epoch={epoch}")


def start_hourly_trend_counts(spark: SparkSession, quotes_stream: DataFrame, root: str):
    """Start the counting stream; returns it and the table it maintains (``read()``)."""
    store = HistoryStore(spark, f"{root}/table", split_current=False, schema=HOURLY_COUNTS)
    seen = SeenRows(spark, f"{root}/seen", QUOTES, _day_number("snapshot_ts"))
    return run_stream(quotes_stream, f"{root}/checkpoint", lambda df, epoch: update_hourly_counts(store, seen, df, epoch)), store


def late(quotes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Rows that landed more than ``max_delay_seconds`` after their poll."""
    us = F.timestamp_diff("MICROSECOND", F.col("snapshot_ts"), F.col("landed_at"))
    return quotes.filter(us > max_delay_seconds * 1_000_000)


def start_late_arrivals(spark: SparkSession, quotes_stream: DataFrame, root: str):
    """Start the stream that appends late rows to an alert table; returns it and that table (``rows()``)."""
    alerts = SeenRows(spark, f"{root}/alerts", QUOTES, _day_number("snapshot_ts"))
    return run_stream(quotes_stream, f"{root}/checkpoint", lambda df, epoch: alerts.add(late(df), epoch)), alerts


def late_report(alerts: DataFrame) -> DataFrame:
    delay = seconds_between(F.col("snapshot_ts"), F.col("landed_at")).alias("delay_seconds")
    return alerts.select("snapshot_id", "position", "id", "snapshot_ts", "landed_at", delay)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that validation rejects, with the reason."""
    return L.validate_pages(pages).filter(~F.col("accepted")).select(*QUARANTINE.names)


def quarantine_micro_batch(quarantine: SeenRows, pages: DataFrame, epoch: int) -> None:
    """Add the rejected pages of one micro-batch to the quarantine table.

    They are stored first, as the table reads its new rows more than once and the pages are costly to decode.
    """
    quarantine.add(rejected_pages(pages).checkpoint(eager=True), epoch)


def start_page_quarantine(spark: SparkSession, pages_stream: DataFrame, root: str):
    """Start the stream that quarantines rejected pages; returns it and the quarantine table (``rows()``)."""
    quarantine = SeenRows(spark, f"{root}/quarantine", QUARANTINE, _day_number("fetched_at"))
    return run_stream(pages_stream, f"{root}/checkpoint", lambda df, epoch: quarantine_micro_batch(quarantine, df, epoch)), quarantine
