"""Read the input tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteledger.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema.

    An explicit schema keeps the scan from sampling files and makes a drifted
    file fail loudly instead of changing column types downstream.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


def read_feed_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_bodies")


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_history")


def read_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stg_prices")
