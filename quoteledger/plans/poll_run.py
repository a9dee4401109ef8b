"""The whole job for any number of polls: fetch, land, validate, enrich, merge.

Each poll is one run with its own merge time.  Runs apply in order of time; one that fails validation or breaks a
length limit changes nothing, and the next goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.functions.enrich import enrich
from quoteledger.plans.merge_run import drop_stage, stage
from quoteledger.plans.ordered_apply import apply_rejecting
from quoteledger.plans.publish import publish_history
from quoteledger.plans.store import HistoryStore
from quoteledger.sources import landing as L
from quoteledger.sources.feed import Endpoint, fetch_pages, land_pages


def load_polls(
    spark: SparkSession, store: HistoryStore, requests: DataFrame, endpoint: Endpoint, folder: str, attempts: int | None = 3, wait: float = 1.0
) -> DataFrame:
    """Fetch ``requests`` and merge each poll into the store's history at its ``snapshot_ts``; returns the history.

    ``folder`` (new for each call) takes the landing table ``landing`` and the table ``runs``: for each poll its
    outcome (``reason`` is null if it was merged) and its answers, pages and records.
    """
    landed = land_pages(fetch_pages(requests, endpoint, attempts, wait), f"{folder}/landing")
    # Status 200 ends a page's requests, so these are last answers, one a page.
    checked = L.with_typed_records(L.check_pages(landed.filter("http_status = 200"))).drop("body").checkpoint(eager=True)
    unanswered = requests.join(checked.select("snapshot_id", "page"), ["snapshot_id", "page"], "left_anti")
    faults = checked.filter(~F.col("accepted")).select("snapshot_id", "page", "reason").unionByName(
        unanswered.select("snapshot_id", "page", F.lit("http_status").alias("reason"))
    )
    runs = requests.groupBy("snapshot_id").agg(F.min("snapshot_ts").alias("run_ts"))
    runs = runs.join(faults.groupBy("snapshot_id").agg(F.min_by("reason", "page").alias("reason")), "snapshot_id", "left")

    records = L.accepted_records(checked).join(runs.filter("reason IS NULL"), "snapshot_id")
    batches = stage(spark, enrich(records, F.col("run_ts"), keep=("run_ts", "snapshot_id")), f"{folder}/stage")
    store.ensure()
    history, too_long = apply_rejecting(store.read_open(), batches, "run_ts", ["run_ts", "snapshot_id"])
    _record_runs(runs, too_long, landed, checked, f"{folder}/runs")
    result = publish_history(spark, history.withColumn("length_ok", F.lit(True)), "polls", store=store)
    drop_stage(spark, f"{folder}/stage")
    return result


def _record_runs(runs: DataFrame, too_long: DataFrame, landed: DataFrame, checked: DataFrame, folder: str) -> None:
    """Write each run's outcome with its counts per stage."""
    answers = landed.groupBy("snapshot_id").agg(F.count("*").alias("answers"), F.count_distinct("page").alias("pages"))
    records = checked.groupBy("snapshot_id").agg(F.sum("records").alias("records"))
    broken = too_long.select("snapshot_id", F.lit("length_limit").alias("_broken"))
    table = runs.join(answers, "snapshot_id", "left").join(records, "snapshot_id", "left").join(broken, "snapshot_id", "left")
    reason = F.coalesce("reason", "_broken")
    merged = F.when(reason.isNull(), F.col("records")).otherwise(0)
    table.select("snapshot_id", "run_ts", reason.alias("reason"), "answers", "pages", "records", merged.alias("merged")).write.parquet(folder)
