"""Per-asset sequence reports over quotes: streaks, flips, stale updates, top-ten turnover.

Per-asset orders are scanned in day chunks (:mod:`quoteledger.operators.scan`),
so an asset quoted in every poll is spread over one task per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteledger.functions.enrich import high_value_flag, nan_to_null, trend_label, whole_seconds
from quoteledger.operators.quotes import QUOTE_COLUMNS, distinct_quotes, seconds_between, top_by_market_cap
from quoteledger.operators.scan import day_chunk, scan
from quoteledger.schemas import TREND_LABELS


# Order of an asset's quotes: poll time, poll id, position, price (NULL and NaN first), then all other columns.
_FIRST = ["snapshot_ts", "snapshot_id", "position"]
QUOTE_ORDER = [*_FIRST, "_price", *[c for c in QUOTE_COLUMNS if c not in (*_FIRST, "id", "current_price")]]


def _keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Distinct quotes of non-null ids, chunked by poll day for the per-asset scans."""
    keyed = distinct_quotes(quotes).filter(F.col("id").isNotNull())
    return keyed.withColumns({"_chunk": day_chunk("snapshot_ts"), "_price": nan_to_null("current_price")})


def trend_streaks(quotes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive quotes of an asset with the same trend label.

    Gaps and islands: inside a run, the count of earlier quotes and the count
    of earlier quotes with the run's label grow together, so their difference
    names the run.  Both counts are chunked running sums, and runs are then
    an ordinary (partially aggregated) group-by.
    """
    q = _keyed_quotes(quotes).withColumn("trend", trend_label("price_change_percentage_24h"))
    sums = {"_n_all": F.lit(1).cast("long")}
    sums.update({f"_n_{i}": (F.col("trend") == label).cast("long") for i, label in enumerate(TREND_LABELS)})
    q = scan(q, "id", QUOTE_ORDER, sum_before=sums, chunk="_chunk")
    same_label = F.lit(None).cast("long")
    for i, label in enumerate(TREND_LABELS):
        same_label = F.when(F.col("trend") == label, F.col(f"_n_{i}")).otherwise(same_label)
    q = q.withColumn("_grp", F.col("_n_all") - same_label)
    return q.groupBy("id", "trend", "_grp").agg(
        F.min("snapshot_ts").alias("streak_start"),
        F.max("snapshot_ts").alias("streak_end"),
        F.count(F.lit(1)).alias("quotes"),
    ).drop("_grp")


def high_value_crossings(quotes: DataFrame) -> DataFrame:
    """Quotes whose high-value flag differs from the asset's previous quote."""
    q = _keyed_quotes(quotes).withColumn("is_high_value", high_value_flag("market_cap"))
    q = scan(q, "id", QUOTE_ORDER, last_before={"_prev": F.struct("is_high_value")}, chunk="_chunk")
    return q.filter(F.col("_prev.is_high_value") != F.col("is_high_value")).select(
        "snapshot_id", "snapshot_ts", "position", "id", "is_high_value"
    )


def stale_record_report(quotes: DataFrame) -> DataFrame:
    """Quotes whose feed time is older than one seen for the asset in an earlier poll.

    A poll whose rows carry several times counts at the earliest, as one poll.
    """
    q = _keyed_quotes(quotes).filter(F.col("last_updated").isNotNull()).withColumn(
        "last_updated", whole_seconds("last_updated")
    )
    per_snap = q.groupBy("id", "snapshot_id").agg(F.min("snapshot_ts").alias("snapshot_ts"), F.max("last_updated").alias("_m"))
    per_snap = per_snap.withColumn("_chunk", day_chunk("snapshot_ts"))
    prev = scan(
        per_snap, "id", ["snapshot_ts", "snapshot_id"], max_before={"previous_max": F.col("_m")}, chunk="_chunk"
    )
    j = q.join(prev.select("id", "snapshot_id", "previous_max"), ["id", "snapshot_id"])
    return j.filter(F.col("last_updated") < F.col("previous_max")).select(
        "snapshot_id",
        "position",
        "id",
        "last_updated",
        "previous_max",
        seconds_between(F.col("last_updated"), F.col("previous_max")).alias("lag_seconds"),
    )


def reported_change_audit(quotes: DataFrame) -> DataFrame:
    """How far each asset's reported 24 h change lies from the change its own quotes show.

    A quote is compared with the asset's last quote polled 24 to 48 hours before it.  Each quote enters an
    asset's sequence twice, at its poll time as a base and a day earlier as a question, so one scan answers all.
    """
    price = F.col("current_price")
    usable = distinct_quotes(quotes).filter(F.col("id").isNotNull() & (price > 0) & (price < float("inf")))
    columns = ["id", "snapshot_ts", "snapshot_id", (-F.col("position")).alias("_place"), "current_price", F.col("price_change_percentage_24h").alias("reported")]
    bases = usable.select(*columns, F.lit(False).alias("_asks"), F.col("snapshot_ts").alias("_at"))
    asks = usable.filter(F.abs("price_change_percentage_24h") < float("inf")).select(
        *columns, F.lit(True).alias("_asks"), (F.col("snapshot_ts") + F.expr("INTERVAL '-24' HOUR")).alias("_at")
    )
    events = bases.unionByName(asks).withColumn("_chunk", day_chunk("_at"))
    base = F.when(~F.col("_asks"), F.struct(F.col("snapshot_ts").alias("at"), price.alias("price")))
    order = ["_at", "_asks", "snapshot_id", "_place", "current_price"]
    found = scan(events, "id", order, last_before={"_base": base}, chunk="_chunk")
    checked = found.filter(F.col("_asks") & (F.col("_base.at") > F.col("snapshot_ts") + F.expr("INTERVAL '-48' HOUR")))
    shown = (price - F.col("_base.price")) / F.col("_base.price") * 100
    return checked.withColumn("_shown", shown).groupBy("id").agg(
        F.count("*").alias("checked"),
        F.count_if(F.signum("reported") * F.signum("_shown") < 0).alias("wrong_direction"),
        F.avg(F.abs(F.col("reported") - F.col("_shown"))).alias("mean_gap"),
    )


def top10_turnover(quotes: DataFrame, n: int = 10) -> DataFrame:
    """Ids entering and leaving each snapshot's top ``n`` relative to the previous snapshot.

    The previous snapshot is found per calendar day, and the last snapshot of
    the previous day with data is carried over by a small per-day table, so no
    step puts every snapshot in one task.
    """
    top = top_by_market_cap(quotes, n, keep_rows=True)
    polls = quotes.groupBy("snapshot_id").agg(F.min("snapshot_ts").alias("snapshot_ts"))
    sets = top.groupBy("snapshot_id").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    snaps = sets.join(polls, "snapshot_id").withColumn("_day", F.to_date("snapshot_ts"))
    wd = Window.partitionBy("_day").orderBy("snapshot_ts", "snapshot_id")
    snaps = snaps.withColumns({"_prev_ids": F.lag("ids").over(wd), "_n": F.row_number().over(wd)})
    day_last = snaps.groupBy("_day").agg(F.max_by("ids", F.struct("snapshot_ts", "snapshot_id")).alias("_last"))
    wdays = Window.orderBy("_day")
    carry = day_last.select(F.col("_day").alias("_d"), F.lag("_last").over(wdays).alias("_carry"))
    j = snaps.join(carry, F.col("_day") == F.col("_d"), "left")
    prev = F.when(F.col("_n") == 1, F.col("_carry")).otherwise(F.col("_prev_ids"))
    j = j.withColumn("_p", prev).filter(F.col("_p").isNotNull())
    return j.select(
        "snapshot_id",
        "snapshot_ts",
        F.array_sort(F.array_except("ids", "_p")).alias("entered"),
        F.array_sort(F.array_except("_p", "ids")).alias("left"),
    )
