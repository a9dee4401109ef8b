"""From raw documents to shards for training: judge, de-duplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before it kept and returns those that go on, with their columns as
they came; the last adds each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.llm.common import space_words, stored
from quoteledger.llm.decontaminate import without_benchmark
from quoteledger.llm.jobs import MIX_REPEATS, MIX_SHARE, SHARDS, SOURCE_WEIGHTS, held_out
from quoteledger.llm.mixing import cyclic_weights, mix_plan, mixed
from quoteledger.llm.quality_model import good_documents, train_quality
from quoteledger.llm.shards import with_shard
from quoteledger.llm.simhash import one_of_each


def judge_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, holds to be of low quality."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return good_documents(docs, train_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight; documents of sources short of it come twice."""
    rows = docs.select("doc_id", "source", F.size(space_words(F.col("text"))).alias("size"))
    return mixed(docs, mix_plan(rows, cyclic_weights(rows, SOURCE_WEIGHTS), MIX_SHARE, MIX_REPEATS))


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard``: contiguous ranges of ids with nearly equal bytes."""
    return with_shard(docs, SHARDS)


STAGES = [
    ("quality", judge_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each result written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
