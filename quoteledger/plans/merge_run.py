"""One staged merge run: stage the batch, merge, check, publish, drop the stage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from quoteledger.operators.scd2 import check_lengths, merge
from quoteledger.plans.store import HistoryStore, _FS, run_dir
from quoteledger.schemas import STAGED_COLUMNS


def stage(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Write the batch once as a staging table and read it back.

    Every branch of the merge then reads the same rows, even if the source
    is a live feed that would answer differently on a second read.
    """
    batch.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(batch.schema).parquet(folder)


def drop_stage(spark: SparkSession, folder: str) -> None:
    _FS(spark, folder).delete_self()


def merge_staged(
    spark: SparkSession,
    store: HistoryStore,
    batch: DataFrame,
    merge_time: _dt.datetime,
    job: str,
    note: str = "",
) -> DataFrame:
    """Merge ``batch`` into the store's newest history and publish the result.

    Raises :class:`quoteledger.operators.scd2.LengthLimitError` before any
    history is written if an inserted row breaks a length limit.
    """
    folder = f"{run_dir(spark, job)}/stage"
    staged = stage(spark, batch.select(*STAGED_COLUMNS), folder)
    try:
        store.ensure()
        # Only open versions take part in a merge; closed ones stay where they are.
        new_history, inserted = merge(store.read_open(), staged, merge_time)
        check_lengths(inserted)
        version = store.publish(new_history, note)
    finally:
        drop_stage(spark, folder)
    return store.read(version)
