"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteledger.llm.common import stored

BITS, LEVELS = 12, 3  # each level splits a bucket into 4,096; after three, a bucket holds single documents


def source_key(source: Column) -> Column:
    """A source as a join key; null is a source too."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))


def place(doc_id: Column) -> Column:
    """A document's fixed place among 2**36, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - BITS * LEVELS)


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``key`` and ``weight``: ``weights`` in turn over ``sources`` by code point, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(source_key(F.col("source")).alias("key"), F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def source_targets(totals: DataFrame, share: float, repeats: float) -> DataFrame:
    """Adds ``target`` to ``key``, ``weight`` and ``source_size``: weighted shares of ``share`` of all sizes.

    No target exceeds ``repeats`` times its source; the excess goes to the others by weight until none does.
    That ends where every target is the lesser of its cap and one common level times its weight.  With the
    sources in the order in which they reach their caps, the level is the greatest of the levels reached when
    all before a source are capped.  One row per source passes here, no documents.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    before, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = F.coalesce(F.sum(repeats * F.col("source_size")).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    reached = totals.withColumn("level", (share * F.sum("source_size").over(everyone) - capped) / open_weight)
    level = F.max("level").over(everyone)
    return reached.withColumn("target", F.least(repeats * F.col("source_size"), level * F.col("weight"))).drop("level")


def mix_plan(docs: DataFrame, weights: DataFrame, share: float, repeats: float) -> DataFrame:
    """How to mix each source: ``key``, ``source_size``, ``target``, ``copies`` of every document, and ``cut``.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Whole copies fill a target as far as they go.  For the
    rest, sizes are summed by source and hash bucket; the bucket in which the sum passes the rest is split
    again, with the budget left before it, until single documents remain.  Documents placed below ``cut`` are
    taken once more.  Documents are never sorted, and a large source is summed before it is shuffled.
    """
    rows = stored(docs.select(source_key(F.col("source")).alias("key"), place(F.col("doc_id")).alias("place"), F.col("size").cast("long").alias("size")), "mix-rows")
    totals = rows.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights, "key")
    targets = source_targets(totals, share, repeats)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")
    plan = stored(targets.withColumn("copies", copies).withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))), "mix-targets")
    level = plan.select("key", "rest", F.lit(0).cast("long").alias("prefix"))
    for i in range(1, LEVELS + 1):
        bucket = F.shiftright("place", BITS * (LEVELS - i))
        inside = rows.withColumn("bucket", bucket).join(level.where("rest > 0").select("key", "rest", "prefix"), "key").where(F.shiftright("bucket", BITS) == F.col("prefix"))
        sums = inside.groupBy("key", "rest", "bucket").agg(F.sum("size").alias("size"))
        filled = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        passed = sums.withColumn("filled", filled).where(F.col("filled") >= F.col("rest"))
        level = stored(passed.groupBy("key").agg(F.min_by(F.struct((F.col("rest") - F.col("filled") + F.col("size")).alias("rest"), F.col("bucket").alias("prefix"), "size"), "bucket").alias("at")).select("key", "at.*"), "mix-level")
    nearer = F.when(2 * F.col("rest") >= F.col("size"), 1).otherwise(0)
    cuts = level.select("key", (F.col("prefix") + nearer).alias("cut"))
    whole = plan.join(cuts, "key", "left").select("key", "source_size", "target", "copies", F.coalesce("cut", F.lit(0).cast("long")).alias("cut"))
    return stored(whole, "mix-plan")  # its size is then known, so Spark need not shuffle documents to join it


def times_taken(doc_id: Column, copies: Column, cut: Column) -> Column:
    return copies + F.when(place(doc_id) < cut, 1).otherwise(0)


def mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs``, each row as often as ``plan`` takes it."""
    own = plan.select(F.col("key").alias("_mix_key"), F.struct("copies", "cut").alias("_mix_plan"))
    joined = docs.join(own, source_key(F.col("source")) == F.col("_mix_key"))
    times = times_taken(F.col("doc_id"), F.col("_mix_plan")["copies"], F.col("_mix_plan")["cut"])
    return joined.withColumn("_mix_time", F.explode(F.array_repeat(F.lit(0), times))).select(*[docs[f"`{c}`"] for c in docs.columns])
