"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteledger.llm.common import stored


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row, shards contiguous by ``doc_id``.

    ``rows`` has ``doc_id``, ``size`` (bytes) and ``text_crc32``.  Rows are ordered by range partition, each
    task notes the bytes and rows before each row in its own range, and the totals per range, one row each,
    give every range its base.  A row belongs to the shard in whose equal share of all bytes its middle
    falls, so shards differ from the target by less than one document; ``slot`` counts from 0 without gaps.
    Rows with a null id come first; rows that share an id are ordered by checksum and size.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size, count = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            ends = size + np.cumsum(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes), pa.array(count + np.arange(len(sizes)))],
                [*batch.schema.names, "part", "before", "row"],
            )
            size, count = int(ends[-1]) if len(ends) else size, count + len(sizes)

    narrow = rows.select("doc_id", "size", "text_crc32")
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_crc32", "size")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema)
    placed = stored(ordered.mapInArrow(place, f"{types}, part int, before long, row long"), "shard-places")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    bases = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_base"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_base"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes")
    )
    # Integers are exact: twice a row's middle, times the shards, over twice all bytes.
    shard = F.expr(f"((bytes_base + before) * 2 + size) * {int(shards)} div (2 * greatest(all_bytes, 1))")
    cut = placed.join(bases, "part").select("doc_id", "size", "text_crc32", (F.col("rows_base") + F.col("row")).alias("number"), F.least(shard, F.lit(shards - 1)).cast("int").alias("shard"))
    first = cut.groupBy("shard").agg(F.min("number").alias("first"))
    return cut.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and an 8-byte length; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def with_shard(docs: DataFrame, shards: int, name: str = "shard") -> DataFrame:
    """``docs`` with their shard in column ``name``, replacing one of that name; texts are not shuffled.

    The first id of each shard, one row per shard, decides; rows that share an id stay together.
    """
    rows = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.lit(0).alias("text_crc32"))
    starts = balanced_shards(rows, shards).groupBy("shard").agg(F.min("doc_id").alias("start")).where("start is not null").orderBy("shard").collect()
    shard = F.lit(0)
    for row in starts:
        shard = F.when(F.col("doc_id") >= row["start"], F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn(name, shard)
