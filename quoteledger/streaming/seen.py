"""Rows that a stream has delivered, kept in the shared folder so that repeats count once however late they come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.plans.store import folder_exists


class SeenRows:
    """Distinct rows by micro-batch, in folders ``epoch=N/part=P``.

    ``part`` (a long) says where a row belongs; equal rows share it, so a
    micro-batch is compared only with the parts it touches.  A retried
    micro-batch replaces what it wrote before.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column):
        self.spark, self.root, self.schema, self.part = spark, root.rstrip("/"), schema, part.cast("long")

    def rows(self, until: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """Rows of the micro-batches up to ``until``, of the given parts or all."""
        if not folder_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        layout = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType()), T.StructField("part", T.LongType())])
        found = self.spark.read.schema(layout).parquet(self.root)
        if until is not None:
            found = found.filter(F.col("epoch") <= until)
        if parts is not None:
            found = found.filter(F.col("part").isin(parts))
        return found.select(*self.schema.names)

    def add(self, batch: DataFrame, epoch: int) -> tuple[DataFrame, list[int]]:
        """Store the rows of ``batch`` not seen in earlier epochs; returns them and the parts they touch."""
        parts = [r[0] for r in batch.select(self.part.alias("part")).distinct().collect()]
        folder = f"{self.root}/epoch={epoch}"
        fresh = batch.select(*self.schema.names).distinct()
        if folder_exists(self.spark, self.root):
            fresh = fresh.subtract(self.rows(epoch - 1, parts))
        # A part's rows are brought together first; else every task would write a file of its own into every part.
        fresh.withColumn("part", self.part).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder), parts
