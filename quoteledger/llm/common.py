"""What the corpus operators share: stored intermediate tables, bounded samples and word tables of text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.plans.store import run_dir

#: White space that parts words where words are runs of anything else.
SPACE = r"[\x20\x09-\x0D]+"

#: Bytes that a word may hold once A-Z are lower case: digits, a-z and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[ord("0") : ord("9") + 1] = WORD_BYTES[ord("a") : ord("z") + 1] = WORD_BYTES[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the entries of a byte-level vocabulary."""
    spare = iter(range(256, 512))
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(b if b in plain else next(spare)) for b in range(256)}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so lost executors cost no recomputation."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def space_words(text: Column) -> Column:
    """The words of ``text`` between white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def sampled_keys(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct values of ``key``, chosen by hash: the same on every run and in any order."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(rows)


def map_arrow(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, max_bytes: int = 4 << 20) -> DataFrame:
    """``fn`` over slices of the rows that hold about ``max_bytes`` each (a longer single row stands alone)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes):
                yield fn(part)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose ``text`` holds about ``max_bytes``."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of several texts laid end to end; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes at every place."""
        n = len(self.data)
        power = np.full(n + 1, _BASE, np.uint64)
        inverse = np.full(n + 1, _INVERSE, np.uint64)
        power[0] = inverse[0] = 1
        np.multiply.accumulate(power, out=power)
        np.multiply.accumulate(inverse, out=inverse)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
        h = (sums[self.end] - sums[self.start]) * inverse[self.start]
        return (h ^ (h >> np.uint64(31))) * _BASE

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def words_of(texts: pa.Array) -> Words:
    """Cut ``texts`` (null: empty) into lower-cased runs of digits, letters and characters beyond ASCII."""
    raw = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in raw], dtype=np.int64)]).astype(np.int64)
    data = LOWER[np.frombuffer(b"".join(raw), np.uint8)]
    inside = WORD_BYTES[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False  # a text's first byte follows no word
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False  # nor does its last byte precede one
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))
