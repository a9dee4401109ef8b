"""Working off staged batches whose merges have not run yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.plans.ordered_apply import apply_rejecting
from quoteledger.plans.publish import publish_history
from quoteledger.plans.store import HistoryStore

_NOTE = "merged up to "


def merge_backlog(spark: SparkSession, store: HistoryStore, backlog: DataFrame, rejected_dir: str) -> DataFrame:
    """Merge the batches of ``backlog``, one per ``merge_ts``, in order of time; returns the history.

    A batch that would insert a value too long for the history changes nothing and is listed in ``rejected_dir``.
    All merges are published as one version, noted with the last merge time: a run that was stopped starts
    again from the version before, and one that was finished leaves nothing to do.
    """
    note = store.note(store.latest_version()) or ""
    if note.startswith(_NOTE):
        backlog = backlog.filter(F.col("merge_ts") > F.lit(note.removeprefix(_NOTE)).cast("timestamp_ntz"))
    last = backlog.agg(F.max("merge_ts").cast("string")).first()[0]
    if last is None:
        return store.read()
    history, rejected = apply_rejecting(store.read_open(), backlog, "merge_ts", ["merge_ts"])
    folder = f"{rejected_dir}/up_to={last.translate(str.maketrans(' :', '__'))}"
    rejected.withColumn("reason", F.lit("length_limit")).write.mode("overwrite").parquet(folder)
    return publish_history(spark, history.withColumn("length_ok", F.lit(True)), "backlog", store=store, note=_NOTE + last)
