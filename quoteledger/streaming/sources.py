"""Streaming reads of the landing tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteledger.plans.store import folder_exists


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a table (parquet): a folder of part files, or a lone file.

    Spark streams folders only, so a lone file is read through the folder that holds it.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folder_exists(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
