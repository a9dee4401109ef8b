"""Corpus jobs: each reads whole tables of a data folder and returns a row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteledger.llm.common import space_words, stored
from quoteledger.llm.decontaminate import benchmark_overlap
from quoteledger.llm.license_scan import license_summary, scan_licenses
from quoteledger.llm.line_cleaning import line_quality
from quoteledger.llm.mixing import cyclic_weights, mix_plan, source_key, times_taken
from quoteledger.llm.paragraph_hash import edited_fingerprints
from quoteledger.llm.personal_data import KINDS, find_personal_data, fit_spans
from quoteledger.llm.quality_model import score_quality, train_quality
from quoteledger.llm.shards import balanced_shards, text_crc32, text_size
from quoteledger.llm.simhash import near_duplicates
from quoteledger.llm.spelling import count_words, drop_some_letters, spelling_groups
from quoteledger.llm.token_alignment import aligned_tokens, with_support
from quoteledger.llm.token_files import ids_crc32, token_documents, write_token_files
from quoteledger.llm.url_filter import filter_urls
from quoteledger.plans.store import run_dir

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 24
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5  # words in the mix, as a share of all words
MIX_REPEATS = 2  # times that a document may be taken
MISSPELT = 31  # one in so many words of a document loses a letter


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels no model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files, read the files back and describe each document's ids."""
    folder = run_dir(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_documents(spark, folder, ids_crc32, "ids_crc32")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL; the labels of documents mark the pages of the same number."""
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return filter_urls(_table(spark, data_dir, "pages"), labels, URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 contiguous shards of nearly equal size."""
    rows = _table(spark, data_dir, "documents").select("doc_id", text_size(F.col("text")).alias("size"), text_crc32(F.col("text")).alias("text_crc32"))
    placed = balanced_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document mentions or grants."""
    return license_summary(scan_licenses(_table(spark, data_dir, "documents")))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-by-line quality counts of every document and whether it stays."""
    return line_quality(_table(spark, data_dir, "documents")).drop("clean_text")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", F.size(space_words(F.col("text"))).cast("long").alias("size"))
    plan = mix_plan(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MIX_REPEATS)
    taken = F.col("size") * times_taken(F.col("doc_id"), F.col("copies"), F.col("cut"))
    return docs.withColumn("key", source_key(F.col("source"))).join(plan, "key").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model that never sees the labels of a held-out third."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    fixed = F.filter("spans", lambda s: s["fixed"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(line(fixed), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the form each is a variant of; a set share of words is misspelt on purpose."""
    return spelling_groups(count_words(_table(spark, data_dir, "documents"), drop_some_letters(MISSPELT)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form that ends like the next one, and how alike they are."""
    return edited_fingerprints(_table(spark, data_dir, "documents")).withColumnRenamed("edited", "edited_sha256")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, PIECES)]
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = aligned_tokens(_table(spark, data_dir, "documents"), *files).withColumn("groups_sha256", digest).drop("groups")
    return with_support(stored(found, "aligned-tokens")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
