"""Licences in documents: notices and whole texts, found with generalised suffix automata over their words.

Streaming a document's words through an automaton gives matching statistics: at every word, the longest run
that ends there and stands in some known text.  Long matches of one text, in its order, are chained into spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.llm.common import slices
from quoteledger.llm.license_texts import NOTICES, PHRASES, license_bodies, license_label
from quoteledger.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MIN_MATCH, BODY_MATCH = 3, 5  # words of a match that can be part of a chain, in notices and in whole texts
MAX_GAP, BODY_GAP = 5, 100  # words between two matches of a chain, in the document and in the known text
MIN_COVERED = 0.6  # share of a known text's words that a chain must cover

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("mentions", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first", T.LongType())]))),
        T.StructField("notices", T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("covered", T.DoubleType())]))),
    ]
)


class Scanner:
    """Finds mentions of phrases, and spans of notices and of whole licence texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], bodies: dict[str, str]):
        self.labels, self.titles = [*phrases, *notices], [*bodies]
        self.n_phrases = len(phrases)
        self.notices = SuffixAutomaton([words_in(t) for t in (*phrases.values(), *notices.values())])
        self.bodies = SuffixAutomaton([words_in(t) for t in bodies.values()])
        #: Phrases that end every run of a state, those of shorter runs included, with their numbers of words.
        self.whole: list[list[tuple[int, int]]] = [[] for _ in self.notices.length]
        for s in self.notices.by_length:
            shorter = self.notices.link[s]
            own = [(n, text) for text, n in self.notices.ends(s) if text < self.n_phrases and n == self.notices.sizes[text] and self.notices.length[shorter] < n <= self.notices.length[s]]
            self.whole[s] = own + self.whole[shorter]

    def scan(self, words: list[str]) -> tuple[list[dict], list[dict]]:
        """Mentions, and spans of licences."""
        matches = [*self.notices.matches(words)]
        mentions = [{"label": self.labels[phrase], "first": i + 1 - n} for i, length, state in matches for n, phrase in self.whole[state] if n <= length]
        notices = []
        for text, c in self.notices.chains(matches, MIN_MATCH, MAX_GAP, MIN_COVERED):
            label, end = license_label(self.labels[text], words, c.first, c.last) if text >= self.n_phrases else (None, 0)
            if label:
                notices.append((2 * c.covered - (c.last + 1 - c.first), {"label": label, "first": c.first, "last": end, "covered": c.covered / self.notices.sizes[text]}))
        bodies = []
        for text, c in self.bodies.chains(self.bodies.matches(words, BODY_MATCH), BODY_MATCH, BODY_GAP, MIN_COVERED):
            size = self.bodies.sizes[text]
            agreed = c.covered / (size + c.last + 1 - c.first - c.covered)
            bodies.append((agreed, {"label": self.titles[text], "first": c.first, "last": c.last, "covered": c.covered / size}))
        return mentions, best_spans(bodies, notices)


def words_in(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


@cache
def _scanner(*texts: tuple[tuple[str, str], ...]) -> Scanner:
    """One scanner for all tasks of a Python process."""
    return Scanner(*map(dict, texts))


def best_spans(bodies: list[tuple[float, dict]], notices: list[tuple[float, dict]]) -> list[dict]:
    """Of spans that overlap, the one with the highest rank, whole texts first; in the order of the text."""
    kept: list[dict] = []
    order = lambda x: (-x[0], x[1]["first"], x[1]["label"])
    for _, span in [*sorted(bodies, key=order), *sorted(notices, key=order)]:
        i = bisect_left(kept, span["first"], key=lambda x: x["last"])
        if i == len(kept) or kept[i]["first"] > span["last"]:
            kept.insert(i, span)
    return kept


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """For every document: ``doc_id``, ``n_words``, ``mentions`` and ``notices``.

    A mention is a place (``first`` word, from 0) where all words of a phrase stand side by side.  A notice is a
    span of words that covers at least 60 % of a known notice or whole licence text, with the share in ``covered``; its label has the kind and
    version that the document states.  A null or empty
    text has neither.  The whole text is read, in one pass and in memory proportional to its words.
    """
    texts = [tuple(t.items()) for t in (phrases, notices, license_bodies())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*texts)
        for part in (p for batch in batches for p in slices(batch, 4 << 20)):
            found = []
            for words in map(words_in, part.column("text").to_pylist()):
                mentions, spans = scanner.scan(words)
                found.append({"n_words": len(words), "mentions": mentions, "notices": spans})
            columns = pa.array(found, ARROW).flatten()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *FOUND.names])

    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([docs.schema["doc_id"], *FOUND.fields]))


ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(pa.struct({"label": pa.string(), "first": pa.int64()})),
        "notices": pa.list_(pa.struct({"label": pa.string(), "first": pa.int64(), "last": pa.int64(), "covered": pa.float64()})),
    }
)


def license_summary(found: DataFrame) -> DataFrame:
    """One line per document: counts and places of mentions, labels, and ``score``, the best notice's covered share.

    A mention alone makes the score 0.5, since a text may speak of a licence without granting one.
    """
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    mentioned, granted = F.col("mentions.label"), F.col("notices.label")
    score = F.greatest(F.coalesce(F.array_max("notices.covered"), F.lit(0.0)), F.when(F.size("mentions") > 0, 0.5).otherwise(0.0))
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"), F.array_min("mentions.first").alias("first_word"), F.array_max("mentions.first").alias("last_word"),
        labels(mentioned).alias("base_labels"), labels(F.concat(mentioned, granted)).alias("labels"), score.alias("score"),
    )
