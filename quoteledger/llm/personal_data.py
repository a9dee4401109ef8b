"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The field scores whole candidate spans, up to ``MAX_WORDS`` words that hold digits or ``@``, and dynamic
programming picks the best division of each run of such words into entities and other words.  It is trained on
what the patterns find in a bounded number of runs of each kind, drawn from the whole corpus.
"""

from __future__ import annotations

import math
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from quoteledger.llm.common import slices, stored

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]\S*")

MAX_WORDS = 5  # of an entity
BLOCK = 1000  # words of a run whose spans are held at once
MAX_RUN = 12  # words of a run that takes part in training
RUNS_EACH = 300  # runs with each kind of personal data that take part in training, at most
RUNS_PLAIN = 900  # runs without any
EDGES = " \t\n.,;:!?\"'<>[]{}#$*&%|="

Span = tuple[int, int, str]


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := EMAIL.match(text, start)):
            yield start, m.end(), "email"
            end = m.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start, then kind."""
    found = [*_emails(text)]
    found += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if is_ip(m[0])]
    found += [(m.start(), m.end(), "card") for m in CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or ``@``, one space apart."""
    runs, end = [], -2
    for m in MARKED.finditer(text):
        start = m.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        if start == end + 1 and text[end] == " ":
            runs[-1].append((start, m.end()))
        else:
            runs.append([(start, m.end())])
        end = m.end()
    return runs


def features(text: str) -> list[float]:
    """What a whole span looks like."""
    digits = digits_of(text)
    n = len(digits)
    return [
        1.0,
        bool(EMAIL.fullmatch(text)),
        "@" in text,
        bool(IP.fullmatch(text)) and is_ip(text),
        text.count(".") == 3,
        12 <= n <= 19 and luhn(digits),
        12 <= n <= 19,
        text.startswith("+"),
        9 <= n <= 15,
        n < 9,
        n > 19,
        bool(re.search(r"\([0-9]{2,4}\)", text)),
        bool(re.search(r"[0-9]-[0-9]", text)),
        " " in text,
        any(c.isalpha() for c in text),
        bool(re.fullmatch(r"[0-9 ().+-]+", text)),
    ]


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in EDGES:
        start += 1
    while start < end and text[end - 1] in EDGES:
        end -= 1
    return start, end


def _candidates(text: str, run: list[tuple[int, int]], starts: range) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The spans ``(first word, words)`` of a run that begin at ``starts``, and their features."""
    spans = [(i, n) for i in starts for n in range(1, min(MAX_WORDS, len(run) - i) + 1)]
    cut = [_trim(text, run[i][0], run[i + n - 1][1]) for i, n in spans]
    return spans, np.array([features(text[a:b]) for a, b in cut], float)


def _scores(spans: list[tuple[int, int]], x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A score per span and label; label 0, no entity, covers single words only."""
    scores = x @ weights
    scores[[n > 1 for _, n in spans], 0] = -np.inf
    return scores


def best_division(text: str, run: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The entities in the highest-scoring division of ``run``; spans are scored ``BLOCK`` first words at a time."""
    best = array("d", [0.0] + [-math.inf] * len(run))
    words, labels = bytearray(len(run) + 1), bytearray(len(run) + 1)  # of the last span in the best division up to a word
    for first in range(0, len(run), BLOCK):
        spans, x = _candidates(text, run, range(first, min(first + BLOCK, len(run))))
        for (i, n), row in zip(spans, _scores(spans, x, weights), strict=True):
            label = int(row.argmax())
            if best[i] + row[label] > best[i + n]:
                best[i + n], words[i + n], labels[i + n] = best[i] + row[label], n, label
    found, end = [], len(run)
    while end:
        start = end - words[end]
        if labels[end]:
            found.append((*_trim(text, run[start][0], run[end - 1][1]), KINDS[labels[end] - 1]))
        end = start
    return found[::-1]


def train(examples: list[tuple[str, list[Span]]], rounds: int = 150, step: float = 0.3, decay: float = 1e-3) -> np.ndarray:
    """Weights (feature by label) that maximise the likelihood of the examples' divisions."""
    x_all, spans_all, gold, parts = [], [], [], [0]
    for text, entities in examples:
        for run in marked_runs(text):
            if len(run) > MAX_RUN:
                continue
            spans, x = _candidates(text, run, range(len(run)))
            truth = np.zeros((len(spans), 1 + len(KINDS)))
            covered = [False] * len(run)
            for a, b, kind in entities:
                inside = [i for i, (s, e) in enumerate(run) if s < b and e > a]
                if inside and len(inside) <= MAX_WORDS and not any(covered[i] for i in inside):
                    truth[spans.index((inside[0], len(inside))), 1 + KINDS.index(kind)] = 1
                    for i in inside:
                        covered[i] = True
            for i, done in enumerate(covered):
                if not done:
                    truth[spans.index((i, 1)), 0] = 1
            x_all.append(x)
            spans_all.append(spans)
            gold.append(truth)
            parts.append(parts[-1] + len(spans))
    weights = np.zeros((len(features("")), 1 + len(KINDS)))
    if not x_all:
        weights[0, 0] = 1.0
        return weights
    x, truth = np.concatenate(x_all), np.concatenate(gold)
    moved = np.full_like(weights, 1e-8)
    for _ in range(rounds):
        expected = np.concatenate([_chances(s, x[a:b] @ weights) for s, a, b in zip(spans_all, parts, parts[1:], strict=False)])
        slope = x.T @ (truth - expected) / len(gold) - decay * weights
        moved += slope**2
        weights += step * slope / np.sqrt(moved)
    return weights


def _chances(spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability that a span with a label is part of the division, for all spans and labels."""
    weight = np.exp(np.clip(scores, -30, 30))
    weight[[n > 1 for _, n in spans], 0] = 0
    total = weight.sum(1)
    if len(spans) == 1:
        return weight / total[0]
    words = max(i + n for i, n in spans)
    left, right = [1.0] + [0.0] * words, [0.0] * words + [1.0]
    for (i, n), w in zip(spans, total, strict=True):
        left[i + n] += left[i] * w
    for (i, n), w in zip(reversed(spans), total[::-1], strict=True):
        right[i] += w * right[i + n]
    around = np.array([left[i] * right[i + n] for i, n in spans]) / left[words]
    return weight * around[:, None]


def training_pieces(text: str) -> Iterator[str]:
    """Runs of words with digits or ``@``, longer ones in overlapping pieces of ``MAX_RUN`` words that cut no pattern span."""
    for run in marked_runs(text):
        inside = set()  # words that a span begun earlier runs into
        if len(run) > MAX_RUN:
            starts, base = [a for a, _ in run], run[0][0]
            for a, b, _ in pattern_spans(text[base : run[-1][1]]):
                inside.update(range(bisect_right(starts, base + a), bisect_left(starts, base + b)))
        for i in range(0, max(1, len(run) - MAX_WORDS + 1), MAX_RUN - MAX_WORDS + 1):
            first, end = i, min(i + MAX_RUN, len(run))
            while first < end and first in inside:
                first += 1
            while first < end and end in inside:
                end -= 1
            if first < end and run[end - 1][1] - run[first][0] < 500:
                yield text[run[first][0] : run[end - 1][1]]


def fit_spans(docs: DataFrame, runs_each: int = RUNS_EACH, runs_plain: int = RUNS_PLAIN) -> np.ndarray:
    """Train on what the patterns find around digits and ``@`` in all documents.

    Each kind gives up to ``runs_each`` runs and up to ``runs_plain`` hold none, chosen by hash, so a kind is
    learnt however rare it is.  Phone numbers are shown once more without their country code, which the patterns
    cannot find.
    """
    wanted = {**dict.fromkeys(KINDS, runs_each), "": runs_plain}

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of each kind with the lowest hashes in one partition."""
        held: dict[str, dict[str, int]] = {kind: {} for kind in wanted}
        for text in (t for batch in batches for t in batch.column("text").to_pylist()):
            for run in training_pieces(text or ""):
                for kind in {k for _, _, k in pattern_spans(run)} or {""}:
                    own = held[kind]
                    own[run] = xxh64_intdigest(run) >> 1
                    if len(own) > 2 * wanted[kind]:
                        held[kind] = dict(sorted(own.items(), key=lambda x: (x[1], x[0]))[: wanted[kind]])
        rows = [(kind, run, h) for kind, own in held.items() for run, h in sorted(own.items(), key=lambda x: (x[1], x[0]))[: wanted[kind]]]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.string()), pa.array([x[1] for x in rows], pa.string()), pa.array([x[2] for x in rows], pa.int64())], ["kind", "run", "hash"])

    found = stored(docs.select("text").mapInArrow(lowest, "kind string, run string, hash long"), "number-runs")
    drawn = [found.where(F.col("kind") == kind).select("hash", "run").distinct().orderBy("hash", "run").limit(n).select("run") for kind, n in wanted.items()]
    runs = sorted({r["run"] for r in reduce(DataFrame.unionByName, drawn).collect()})
    examples = [(r, pattern_spans(r)) for r in runs]
    for run, spans in list(examples):
        for a, b, kind in spans:
            if kind == "phone" and (m := re.match(r"\+[0-9]{1,3} (?=\()", run[a:b])):
                examples.append((run[a + m.end() : b], [(0, b - a - m.end(), "phone")]))
    return train(examples)


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: ``kind``, ``start``, ``end`` (characters) and ``fixed``.

    Spans of the fixed patterns always stay (``fixed``); the field decides on the words that they leave.  A null
    or empty text has no spans.  Whole texts are read.
    """
    span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "fixed": pa.bool_()})

    def spans_of(text: str) -> list[dict]:
        fixed = pattern_spans(text)
        found = [(*s, True) for s in fixed]
        starts, ends = [s[0] for s in fixed], [*accumulate((s[1] for s in fixed), max)]
        taken = lambda a, b: (i := bisect_left(starts, b)) > 0 and ends[i - 1] > a
        for run in marked_runs(text):
            for free, words in groupby(run, lambda w: not taken(*w)):
                if free:
                    found += [(*s, False) for s in best_division(text, [*words], weights)]
        return [{"kind": k, "start": a, "end": b, "fixed": f} for a, b, k, f in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 4 << 20)):
            found = [spans_of(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    kinds = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("fixed", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("spans", T.ArrayType(kinds))]))
