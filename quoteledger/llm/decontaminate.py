"""Finding benchmark passages in documents: a prefix-filtered join of word shingles with exact verification.

An item's windows are its runs of ``WINDOW`` words (a shorter item is one window).  A document holds a window
only if it holds the window's rarest shingle, so that shingle alone is joined; its place in the window gives the
only start at which the window can stand, which must lie inside the document; there every word is compared.

Windows, their shingles and the documents' candidates stay in tables.  Tasks hold only a bit set of at most
``MAX_BITS`` bits for each shingle size, which keeps most other shingles of the documents out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.llm.common import Words, let, map_arrow, slices, stored, words_of

WINDOW = 10
SHINGLE = 3
MAX_BITS = 1 << 27  # 16 MB; more shingles than it can tell apart only let more candidates into the join
BATCH = 50_000  # candidates that a task hands over at once
_STEP = np.uint64(0xD6E8FEB86659FD93)
_ROW = ["row", "copy"]  # what tells documents apart: hashes of id and text, and of the text


def item_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and characters beyond ASCII, as ``words_of`` cuts them."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct pairs of ``item`` (its id as a string) and ``text``, the words of one of its windows."""
    cut = lambda w: F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - WINDOW + 1, F.lit(1))), lambda i: F.array_join(F.slice(w, i, WINDOW), " ")))
    return benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(let(item_words(F.col("text")), cut)).alias("text")).distinct()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` word hashes."""
    h = words[: max(0, len(words) - size + 1)].copy()
    for j in range(1, size):
        h = h * _STEP + words[j : j + len(h)]
    return h


def window_shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of every window: ``text``, ``length`` in words, ``size``, ``shingle`` and its ``offset``."""

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(part.column("text"))
        hashes, length = words.hashes(), np.diff(words.first)
        owner, size, shingle, offset = [], [], [], []
        for n in range(1, SHINGLE + 1):
            own = np.flatnonzero(np.minimum(length, SHINGLE) == n)
            count = length[own] - n + 1
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            owner.append(np.repeat(own, count))
            offset.append(place)
            size.append(np.full(len(place), n))
            shingle.append(shingle_hashes(hashes, n)[words.first[owner[-1]] + place])
        owner = np.concatenate(owner)
        columns = [length[owner], np.concatenate(size), np.concatenate(shingle).view(np.int64), np.concatenate(offset)]
        return pa.RecordBatch.from_arrays([part.column("text").take(pa.array(owner)), *(pa.array(c, pa.int64()) for c in columns)], ["text", "length", "size", "shingle", "offset"])

    return map_arrow(windows.select("text"), cut, "text string, length long, size long, shingle long, offset long")


@dataclass
class Sieve:
    """For each shingle size a set of bits, one for each value of a hash's last digits."""

    bits: dict[int, np.ndarray]

    @staticmethod
    def of(shingles: DataFrame) -> Sieve:
        """The bits of all shingles, joined in Spark; what comes to the driver is bounded by ``MAX_BITS``."""
        n = min(MAX_BITS, 1 << max(16, (16 * shingles.count()).bit_length()))
        slots = shingles.select("size", F.col("shingle").bitwiseAND(n - 1).alias("slot"))
        sums = slots.groupBy("size", F.expr("slot div 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
        size, place, bits = (sums.column(c).to_numpy() for c in ("size", "place", "bits"))
        tables = {int(s): np.zeros(n // 64, "<i8") for s in np.unique(size)}
        for s, table in tables.items():
            table[place[size == s]] = bits[size == s]
        return Sieve({s: t.view(np.uint8) for s, t in tables.items()})

    def passed(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, first words and hashes of the texts' shingles that may be in the set."""
        hashes, end = words.hashes(), np.repeat(words.first[1:], np.diff(words.first))
        for size, bits in self.bits.items():
            h = shingle_hashes(hashes, size)
            slot = h & np.uint64(8 * len(bits) - 1)
            at = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            at = at[at + size <= end[at]]
            yield size, at, h[at].view(np.int64)


def rarest_shingles(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Of each window the shingle that stands least often in ``docs``; none if one of them never does."""
    sent = docs.sparkSession.sparkContext.broadcast(Sieve.of(shingles))

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [(size, *np.unique(h, return_counts=True)) for size, _, h in sent.value.passed(words_of(part.column("text")))]
        columns = [np.repeat([f[0] for f in found], [len(f[1]) for f in found]), *(np.concatenate([f[i] for f in found] or [[]]) for i in (1, 2))]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["size", "shingle", "n"])

    counts = map_arrow(docs.select("text"), count, "size long, shingle long, n long").groupBy("size", "shingle").agg(F.sum("n").alias("n"))
    ranked = shingles.join(counts, ["size", "shingle"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = F.min_by(F.struct("length", "size", "shingle", "offset", "n"), F.struct("n", "offset"))
    return ranked.groupBy("text").agg(rarest.alias("r")).where("r.n > 0").select("text", "r.length", "r.size", "r.shingle", "r.offset")


def _scan(docs: DataFrame, rarest: DataFrame) -> DataFrame:
    """A row with ``n_words`` for each document, and one for each place of a shingle that may be a window's rarest.

    The latter hold the words around the shingle, as far as a window can reach, and the number of the first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Sieve.of(rarest))
    key = docs.schema["doc_id"]
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    schema = T.StructType([T.StructField("doc_id", key.dataType), *long(*_ROW, "n_words", "size", "shingle", "at", "first"), T.StructField("words", T.StringType())])

    def rows(part: pa.RecordBatch, text: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
        own = {n: part.column(n).take(pa.array(text)) for n in ("doc_id", *_ROW)}
        empty = lambda n: pa.nulls(len(text), pa.string() if n == "words" else pa.int64())
        return pa.RecordBatch.from_arrays([own[n] if n in own else columns.get(n, empty(n)) for n in schema.names], schema.names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 4 << 20)):
            words = words_of(part.column("text"))
            yield rows(part, np.arange(part.num_rows), n_words=pa.array(np.diff(words.first), pa.int64()))
            for size, all_at, all_h in sent.value.passed(words):
                reach = WINDOW - size if size == SHINGLE else 0  # a shorter shingle is a whole window
                for i in range(0, len(all_at), BATCH):
                    at, h = all_at[i : i + BATCH], all_h[i : i + BATCH]
                    text = np.searchsorted(words.first, at, "right") - 1
                    a, b = np.maximum(at - reach, words.first[text]), np.minimum(at + size + reach, words.first[text + 1])
                    around = [b" ".join(map(words.word, range(x, y))).decode("utf-8", "replace") for x, y in zip(a.tolist(), b.tolist(), strict=True)]
                    start = words.first[text]
                    yield rows(part, text, size=pa.array(np.full(len(at), size)), shingle=pa.array(h), at=pa.array(at - start), first=pa.array(a - start), words=pa.array(around, pa.string()))

    text = F.col("text")
    return docs.select("doc_id", "text", F.xxhash64("doc_id", text).alias("row"), F.xxhash64(text).alias("copy")).mapInArrow(find, schema)


def _find(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents with their word counts, and every place (``start`` to ``end``) of a window ``text`` in them."""
    shingles = stored(window_shingles(windows.select("text").distinct()), "benchmark-shingles")
    rarest = stored(rarest_shingles(docs, shingles), "benchmark-rarest")
    scanned = stored(_scan(docs, rarest), "benchmark-candidates")
    start = F.col("at") - F.col("offset")
    there = F.slice(F.split("words", " "), (start - F.col("first") + 1).cast("int"), F.col("length").cast("int"))
    same = F.when(start >= F.col("first"), F.array_join(there, " ") == F.col("text")).otherwise(False)
    places = scanned.where("n_words IS NULL").join(rarest, ["size", "shingle"]).where(same)
    return scanned.where("n_words IS NOT NULL").select("doc_id", *_ROW, "n_words"), places.select(*_ROW, "text", start.alias("start"), (start + F.col("length")).alias("end"))


def _covered(spans: Column) -> Column:
    """How many words the spans cover together."""
    grown = lambda sum_, s: F.struct(
        (sum_["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], sum_["end"]))).alias("n"), F.greatest(sum_["end"], s["end"]).alias("end")
    )
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), grown, lambda sum_: sum_["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items``.

    ``items`` are the ids, as strings in order, of items with a window in the document.  Documents and items
    without words (null, empty) match nothing; items without an id count for ``n_hit`` but are not listed; items
    that share an id count as one.  Repeated documents each keep their row.  Empty tables give no hits.
    """
    windows = stored(item_windows(benchmark), "benchmark-windows")
    rows, places = _find(docs, windows)
    places = stored(places, "benchmark-places")
    hits = places.groupBy(*_ROW).agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"))
    items = places.select(*_ROW, "text").distinct().join(windows.where("item IS NOT NULL"), "text").groupBy(*_ROW).agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = stored(hits.join(items, _ROW, "left"), "benchmark-hits")
    none = F.array().cast("array<string>")
    return rows.join(found, _ROW, "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, without documents that hold a benchmark window.

    Documents without words (null, empty) stay, and so do all if the benchmark is empty.  Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    _, places = _find(docs, stored(item_windows(benchmark), "benchmark-windows"))
    found = stored(places.select(*_ROW).distinct(), "benchmark-hits")
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == found["row"]) & (F.xxhash64(docs["text"]) == found["copy"])
    return docs.join(found, same, "left_anti")
