"""A quality classifier: a factorisation machine over hashed words and the structure of a text.

It scores a text by a weight for each feature and the inner products of all pairs' short factor vectors.  The
sum over pairs equals half the square of the summed vectors less the summed squares, so a score takes time in
proportion to the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.llm.common import sampled_keys, slices, words_of

WORD_BUCKETS = 1 << 10
FACTORS = 4
TRAINING_ROWS = 8_000  # labelled documents that take part in training, at most

#: Kinds of characters whose share of a text is a feature, with the factor that spreads it over 0 to 1.
CHARACTERS = {"#*$%&<>": 5, "|": 5, ".,;:!?": 10, "0123456789": 1, "ABCDEFGHIJKLMNOPQRSTUVWXYZ": 1, "\n": 20, " ": 1}
_KIND = np.zeros(256, np.int64)
for _i, _chars in enumerate(CHARACTERS):
    _KIND[list(_chars.encode())] = _i + 1


def features(texts: pa.Array) -> np.ndarray:
    """A row per text (null: empty): its structure, then its words by hash bucket, scaled to length 1."""
    n = len(texts)
    raw = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    size = np.array([len(t) for t in raw], np.int64)
    kinds = np.bincount(np.repeat(np.arange(n) * 8, size) + _KIND[np.frombuffer(b"".join(raw), np.uint8)], minlength=8 * n).reshape(n, 8)[:, 1:]
    words = words_of(texts)
    hashes, count = words.hashes(), np.diff(words.first)
    text = np.repeat(np.arange(n), count)
    buckets = np.bincount(text * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS)
    again = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=n)
    some = np.maximum(count, 1)
    structure = np.column_stack(
        [
            np.log1p(size) / 12,
            np.log1p(count) / 10,
            np.minimum(size / some / 20, 1),
            again / some,
            (buckets > 0).sum(1) / np.minimum(some, WORD_BUCKETS),
            np.minimum(kinds / np.maximum(size, 1)[:, None] * [*CHARACTERS.values()], 1),
        ]
    )
    return np.hstack([structure, buckets / np.maximum(np.sqrt((buckets**2.0).sum(1)), 1)[:, None]]).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        pairs = ((x @ self.factors) ** 2 - x**2 @ self.factors**2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 250, step: float = 0.03, decay: float = 1e-4) -> FactorisationMachine:
        """Minimise the log loss by gradient steps of adapted length (Adam) over all rows."""
        if len(set(y.tolist())) < 2:  # nothing to tell apart
            return cls(np.float32(30 if not len(y) or y[0] else -30), np.zeros(x.shape[1], np.float32), np.zeros((x.shape[1], FACTORS), np.float32))
        start = np.random.default_rng(7).normal(0, 0.05, (x.shape[1], FACTORS))
        own = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), start.astype(np.float32)]
        mean, spread = [np.zeros_like(p) for p in own], [np.zeros_like(p) for p in own]
        squares = x**2
        for i in range(1, rounds + 1):
            error = ((cls(*own).score(x) - y) / len(y)).astype(np.float32)
            slopes = [error.sum(keepdims=True), x.T @ error, x.T @ (error[:, None] * (x @ own[2])) - own[2] * (squares.T @ error)[:, None]]
            for p, g, m, s in zip(own, slopes, mean, spread, strict=True):
                g = g + decay * p
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                p -= step * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.999**i)) + 1e-8)
        return cls(*own)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit to ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``max_rows`` labelled documents take part, chosen by hash, which bounds the broadcast list of their
    ids and the features that training holds.  Where a single label occurs it is everyone's score; without any,
    all score 1.  Rows with a null id or label are left out; of labels that repeat an id the greatest counts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 4 << 20)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array([r.tobytes() for r in features(part.column("text"))], pa.binary())], ["doc_id", "label", "x"])

    usable = labels.where("doc_id is not null and quality is not null")
    chosen = usable.join(F.broadcast(sampled_keys(usable, "doc_id", max_rows)), "doc_id").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("label", T.IntegerType()), T.StructField("x", T.BinaryType())])
    found = rows.select("doc_id", "text", "label").mapInArrow(read, schema).toArrow().sort_by("doc_id")
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(found.num_rows, -1 if found.num_rows else len(features(pa.array([""]))[0]))
    return FactorisationMachine.fit(x, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for label 1) of every document; null and empty texts have one too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 4 << 20)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(features(part.column("text"))), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def good_documents(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """``docs``, all columns as they are, without documents that score under ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 4 << 20)):
            yield part.filter(pa.array(model.score(features(part.column("text"))) >= least))

    return docs.mapInArrow(run, docs.schema)
