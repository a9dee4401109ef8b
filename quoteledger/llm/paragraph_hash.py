"""Document fingerprints that add up: a wide vector hashed from each paragraph, summed modulo powers of two.

The sum does not depend on the order of paragraphs, and a paragraph is inserted or deleted by adding or
subtracting its vector.  Equal sums mean equal multisets of paragraphs, but for chance below 2**-256.  Part of
each vector counts the paragraph's runs of three words under hashed places and signs, so two fingerprints also
show how much of their texts agree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.llm.common import slices, words_of

EXACT = 8  # numbers of 64 bits that tell paragraphs apart
RUNS = 256  # numbers of 32 bits that count runs of words
WIDTH = 2 * EXACT + RUNS  # of a fingerprint, in numbers of 32 bits
RUN_WORDS = 3
RANGE_ROWS = 5_000
MAX_RANGES = 100_000  # first ids of ranges pass through the driver

FOUND = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``WIDTH`` 32-bit numbers for each text, the sum of its paragraphs' vectors.

    Paragraphs are what line feeds part, blank ones included; a text of none has one blank paragraph.
    """
    paragraphs, owner = [], []
    for i, text in enumerate(texts):
        own = text.encode().split(b"\n")
        paragraphs += own
        owner += [i] * len(own)
    first = np.searchsorted(owner, np.arange(len(texts)))
    hashed = np.frombuffer(b"".join([blake2b(p).digest() for p in paragraphs]), "<u8").reshape(-1, EXACT)
    exact = np.add.reduceat(hashed, first, axis=0) if len(texts) else hashed
    return np.concatenate([exact.view("<u4"), _run_counts(paragraphs, np.array(owner, np.int64), len(texts))], axis=1)


def _run_counts(paragraphs: list[bytes], owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the signed counts of its paragraphs' runs of three words (a shorter paragraph is one run)."""
    words = words_of(pa.array(paragraphs, pa.binary()))
    sizes = np.diff(words.first)
    paragraph = np.repeat(np.arange(len(sizes)), sizes)
    left = words.first[1:][paragraph] - np.arange(len(paragraph))  # words from here to the paragraph's end
    hashes, runs = words.hashes(), np.zeros(len(paragraph), np.uint64)
    for i in range(RUN_WORDS):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs[: len(runs) - i] += np.where(left > i, hashes, 0)[: len(runs) - i] if i == 0 else np.where(left[: len(runs) - i] > i, hashes[i:], 0)
        runs ^= runs >> np.uint64(29)
    starts = (left >= RUN_WORDS) | (left == sizes[paragraph])
    mixed = (runs * np.uint64(0xD6E8FEB86659FD93))[starts]
    place = owner[paragraph[starts]] * RUNS + (mixed >> np.uint64(56)).astype(np.int64)
    sign = (mixed >> np.uint64(55) & np.uint64(1)).astype(np.int64) * 2 - 1
    return np.bincount(place, sign, texts * RUNS).astype(np.int64).astype("<u4").reshape(texts, RUNS)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How much the texts behind two fingerprints agree, 0 to 1, row by row: the cosine of their counts of runs."""
    a, b = (x[:, 2 * EXACT :].view("<i4").astype(float) for x in (np.ascontiguousarray(one), np.ascontiguousarray(other)))
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    near = np.clip((a * b).sum(1) / np.maximum(size, 1), 0, 1)
    return np.where((one == other).all(1), 1.0, near)


def shown(prints: np.ndarray) -> list[str]:
    """Fingerprints as text."""
    return [base64.b64encode(row.tobytes()).decode() for row in prints]


def replace_end(text: str, following: str) -> tuple[str, str, str]:
    """``text`` with its last quarter replaced by as much of ``following``, as three parts.

    The paragraphs that stay, with the line feed after them, the end that goes, and the end that comes.
    """
    size = len(text) // 4
    kept = text[: len(text) - size]
    at = kept.rfind("\n") + 1
    return text[:at], text[at:], kept[at:] + following[:size]


def _edited(texts: list[str], following: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Fingerprints of texts and of their edited forms, and the edited forms.

    Only paragraphs that the edit touches are hashed twice: they are subtracted and their new forms added.
    """
    parts = [replace_end(t, f) for t, f in zip(texts, following, strict=True)]
    own = fingerprints(texts)
    gone, come = fingerprints([old for _, old, _ in parts]), fingerprints([new for _, _, new in parts])
    exact = own[:, : 2 * EXACT].copy().view("<u8") - gone[:, : 2 * EXACT].copy().view("<u8") + come[:, : 2 * EXACT].copy().view("<u8")
    runs = own[:, 2 * EXACT :] - gone[:, 2 * EXACT :] + come[:, 2 * EXACT :]
    return own, np.concatenate([exact.view("<u4"), runs], axis=1), [kept + new for kept, _, new in parts]


def in_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``range`` and ``own`` of all documents in ascending order within ranges of ids.

    After the documents of its own, each range holds a copy of the next one's first (the last range, of the
    very first), marked by ``own`` false, so every document meets the one that follows it in a single shuffle.
    Null ids come first, as the smallest number; rows that share an id stand side by side, by text.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    ranges = min(rows.count() // RANGE_ROWS + 1, MAX_RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = np.array(rows.agg(F.percentile_approx("doc_id", shares, ranges * 10)).first()[0] or [] if shares else [], np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    firsts = rows.select("doc_id", range_of("doc_id").alias("range")).groupBy("range").agg(F.min("doc_id").alias("first")).orderBy("range").collect()
    before = [(row["first"], firsts[i - 1]["range"]) for i, row in enumerate(firsts)]
    copies = F.broadcast(docs.sparkSession.createDataFrame(before, "doc_id long, before int"))
    placed = rows.withColumn("range", range_of("doc_id")).join(copies, "doc_id", "left")
    place = lambda where, own: F.struct(where.alias("range"), F.lit(own).alias("own"))
    places = F.when(F.col("before").isNull(), F.array(place(F.col("range"), True))).otherwise(F.array(place(F.col("range"), True), place(F.col("before"), False)))
    dealt = placed.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.range", "place.own")
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", F.desc("own"), "doc_id", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and that of its edited text, and how like it is to that and to the next document.

    The edited text ends with the beginning of the next document, by ascending ``doc_id``, instead of its own
    last quarter; ``edited`` is its SHA-256.  A null text is an empty one.  The next of the last document is the
    first, which may be the document itself; of rows that share an id, the next is the next by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document, until the next one is known
        for batch in (part for batch in batches for part in slices(batch, 4 << 20)):
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "own")), strict=True)
            pairs = []
            for doc_id, text, where, own in rows:
                if held is not None and held[2] == where:
                    pairs.append((held[0], held[1], text or ""))
                held = (doc_id, text or "", where) if own else None
            if pairs:
                yield _found(*map(list, zip(*pairs, strict=True)))

    return in_ranges(docs).mapInArrow(run, FOUND)


def _found(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
    own, changed, edited = _edited(texts, following)
    after = np.concatenate([own[1:], fingerprints(following[-1:])])
    if any(a != b for a, b in zip(texts[1:], following, strict=False)):  # a range ended in between
        after = fingerprints(following)
    columns = [
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(shown(own)), pa.array(shown(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FOUND.split(", ")])
