"""Apply many batches in order where a batch that breaks a length limit is rejected alone.

A rejected batch changes nothing, so whether a batch is rejected depends on which
earlier ones were.  All decisions are made together and repeated until they stand:
replay the batches not rejected so far, then ask of every batch whether it would
insert a too-long row into the history as it then stood.  The first batch is decided
rightly at once, and each round settles at least the next one that was wrong.  In
practice a few rounds settle hundreds, because most rejections do not touch each other.

Only assets that own a too-long row matter for this (and too-long rows without an id,
which always insert), so the rounds run on those assets' rows alone.  All batches are
then replayed once without the rejected ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteledger.functions.conform import conform
from quoteledger.operators.replay import replay
from quoteledger.operators.scan import day_chunk, scan
from quoteledger.plans.store import shared_dir
from quoteledger.schemas import HISTORY_COLUMNS, LENGTH_LIMITS, STAGED_COLUMNS, TRACKED_COLUMNS

_BEFORE_ALL = "0001-01-01 00:00:00"


def _turns(batches: DataFrame, order_cols: list[str]) -> DataFrame:
    """Each batch's key with ``_turn``, a time of its own that follows the order of batches.

    Several batches may share a merge time.  The turn is the day plus the batch's place in it, in microseconds.
    """
    day = F.to_date(order_cols[0])
    place = F.row_number().over(Window.partitionBy(day).orderBy(*order_cols))
    keys = batches.select(*order_cols).distinct()
    return keys.withColumn("_turn", F.timestamp_add("MICROSECOND", place, day.cast("timestamp_ntz")))


def _version_facts() -> Column:
    end = F.when(~F.col("is_current"), F.col("eff_end_date"))
    return F.struct(F.col("current_price").alias("p"), F.col("trend").alias("t"), end.alias("end"))


def _would_insert(versions: DataFrame, probes: DataFrame) -> DataFrame:
    """Turns of the rejected batches in ``probes`` that would insert rows into the history ``versions``.

    The versions of an asset that are open at any time were all opened together, so the last ones opened before
    the batch tell: it inserts if none of them is still open and unchanged by its rows.
    """
    opened = versions.groupBy("id", F.coalesce("_batch._turn", F.lit(_BEFORE_ALL).cast("timestamp_ntz")).alias("_turn")).agg(
        F.collect_list(_version_facts()).alias("_opened")
    )
    events = opened.unionByName(probes, allowMissingColumns=True).withColumn("_chunk", day_chunk("_turn"))
    found = scan(events, "id", ["_turn"], last_before={"_last": F.col("_opened")}, chunk="_chunk").filter(F.col("_staged").isNotNull())
    changed = lambda v: F.exists("_staged", lambda s: F.coalesce((s["p"] != v["p"]) | (s["t"] != v["t"]), F.lit(False)))
    stays = lambda v: (v["end"].isNull() | (v["end"] > F.col("_turn"))) & ~changed(v)
    return found.filter(~F.coalesce(F.exists("_last", stays), F.lit(False))).select("_turn")


def _rejected(history: DataFrame, batches: DataFrame, order_cols: list[str]) -> DataFrame | None:
    """Keys of the batches that break a limit, or None if no row is too long."""
    # What a batch would insert depends on these columns only; the others stay empty.
    needed = {*LENGTH_LIMITS, *TRACKED_COLUMNS}
    empty = {c: F.lit(None).cast(batches.schema[c].dataType) for c in STAGED_COLUMNS if c not in needed and c not in order_cols}
    rows = batches.withColumns(empty).select(*order_cols, *[c for c in STAGED_COLUMNS if c not in order_cols])
    typed = conform(rows.withColumn("_id", F.col("id")))  # ids as staged, which batches match on
    too_long = typed.filter(~F.col("length_ok")).select(*order_cols, F.col("_id").alias("id")).checkpoint(eager=True)
    if too_long.isEmpty():
        return None
    always = too_long.filter(F.col("id").isNull()).select(*order_cols).distinct()
    owners = too_long.filter(F.col("id").isNotNull()).select("id").distinct()
    owned = rows.join(owners, "id", "left_semi").join(always, order_cols, "left_anti").checkpoint(eager=True)
    turns = _turns(owned, order_cols).checkpoint(eager=True)
    pending = owned.join(turns, order_cols).select("_turn", *STAGED_COLUMNS).checkpoint(eager=True)
    current = history.join(owners, "id", "left_semi").select(*HISTORY_COLUMNS).checkpoint(eager=True)
    breaking = too_long.join(turns, order_cols).select("_turn", "id").distinct()
    staged = F.collect_list(F.struct(F.col("current_price").alias("p"), F.col("trend").alias("t"))).alias("_staged")
    probes = pending.join(breaking, ["_turn", "id"], "left_semi").groupBy("id", "_turn").agg(staged).checkpoint(eager=True)

    rejected = turns.select("_turn").limit(0)
    while True:
        versions = replay(pending.join(rejected, "_turn", "left_anti"), "_turn", ["_turn"], seed=current).checkpoint(eager=True)
        inserted = versions.filter(~F.col("length_ok")).select("_batch._turn")
        again = _would_insert(versions, probes.join(rejected, "_turn", "left_semi"))
        found = inserted.unionByName(again).distinct().checkpoint(eager=True)
        settled = found.unionByName(rejected).groupBy("_turn").count().filter("count = 1").isEmpty()
        rejected = found
        if settled:
            return turns.join(rejected, "_turn", "left_semi").select(*order_cols).unionByName(always)


def apply_rejecting(
    history: DataFrame, batches: DataFrame, merge_col: str, order_cols: list[str], suspect: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the new history and the keys (``order_cols``) of the rejected batches; ``history`` is the starting table.

    ``suspect`` may name a column of ``batches`` that is true on all rows of a batch if any of them may be too long,
    and false on all others.  Only suspect batches are then looked up among the rejected ones.
    """
    shared_dir(batches.sparkSession)
    rejected = _rejected(history, batches, order_cols)
    if rejected is None:
        return replay(batches, merge_col, order_cols, seed=history).select(*HISTORY_COLUMNS), batches.select(*order_cols).limit(0)
    rejected = rejected.checkpoint(eager=True)
    if suspect:
        kept = batches.filter(suspect).join(rejected, order_cols, "left_anti").unionByName(batches.filter(~F.col(suspect)))
    else:
        kept = batches.join(rejected, order_cols, "left_anti")
    return replay(kept, merge_col, order_cols, seed=history).select(*HISTORY_COLUMNS), rejected
