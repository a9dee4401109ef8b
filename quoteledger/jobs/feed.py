"""Jobs over the landed feed pages: ingest, validation, audits and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.functions.enrich import enrich
from quoteledger.operators.quotes import daily_ohlc
from quoteledger.plans.store import run_dir
from quoteledger.sources import landing as L
from quoteledger.sources.tables import read_feed_bodies, read_quotes


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every landed page, with its JSON text and place in the page."""
    return L.snapshot_ingest(read_feed_bodies(spark, data_dir))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records as typed rows of the seven feed fields plus the other keys as JSON text."""
    return L.records_to_table(read_feed_bodies(spark, data_dir))


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every landed page, in one pass that also fills the quarantine.

    Results of all pages are written once, partitioned by ``accepted``; the
    ``accepted=false`` partition is the quarantine table and keeps the body
    and status of each rejected page with its reason.
    """
    v = L.validate_pages(read_feed_bodies(spark, data_dir))
    checks = v.select(
        *L.PAGE_KEY,
        "reason",
        F.col("records").cast("int").alias("records"),
        "http_status",
        F.when(~F.col("accepted"), F.col("body")).alias("body"),
        "accepted",
    )
    folder = f"{run_dir(spark, 'page_validation')}/checks"
    checks.write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(checks.schema).parquet(folder).select(*L.PAGE_KEY, "accepted", "reason", "records")


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of status-200 pages that break the required-key rule, with the keys they lack."""
    return L.record_quarantine(read_feed_bodies(spark, data_dir))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-page stage counts, appended to an audit table and returned."""
    counts = L.batch_counts(read_feed_bodies(spark, data_dir))
    folder = f"{run_dir(spark, 'batch_counts')}/audit"
    counts.write.mode("append").parquet(folder)
    return spark.read.schema(counts.schema).parquet(folder)


def feed_page_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest fetch of every page of every poll."""
    return L.feed_page_dedupe(read_feed_bodies(spark, data_dir))


def feed_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of the landed records: records, JSON nulls and pages per key."""
    return L.feed_key_catalog(read_feed_bodies(spark, data_dir))


def snapshot_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: pages landed, retries, accepted pages and the records they hold."""
    return L.snapshot_page_completeness(read_feed_bodies(spark, data_dir))


def feed_records_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transform stage over every accepted page, stamped with the page's fetch time."""
    v = L.validate_pages(read_feed_bodies(spark, data_dir))
    rows = L.page_records(v, only=F.col("accepted"))
    return enrich(rows, F.col("fetched_at"), keep=(*L.PAGE_KEY, "position"))


def feed_quotes_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of the landed pages beside those of the quotes table, with what either side lacks."""
    feed = L.feed_closes(read_feed_bodies(spark, data_dir))
    quotes = daily_ohlc(read_quotes(spark, data_dir)).select("id", "day", F.col("close").alias("quotes_close"))
    status = F.when(F.col("quotes_close").isNull(), "feed_only").when(F.col("feed_close").isNull(), "quotes_only").otherwise("both")
    gap = (F.col("feed_close") - F.col("quotes_close")) / F.nullif("quotes_close", F.lit(0.0)) * 100
    return feed.join(quotes, ["id", "day"], "full").select(
        "id", "day", status.alias("status"), "feed_close", "quotes_close", gap.alias("difference_pct")
    )


# Expected-result SQL (DuckDB) for the jobs whose result SQL states exactly; the tests compare them.
FEED_PAGE_DEDUPE_SQL = """
SELECT snapshot_id, snapshot_ts, page, per_page, fetched_at, http_status, source_file, body FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, page ORDER BY fetched_at DESC) AS rn FROM feed_bodies)
WHERE rn = 1
"""
