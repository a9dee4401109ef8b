"""Near-duplicate documents by 64-bit SimHash fingerprints, grouped through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quoteledger.llm.common import slices, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length; each fits the 23 bits of a codeword
PAIRED = 64  # fingerprints under one key that are compared with each other; beyond, see _near_rows

#: Generator of the binary Golay code of length 23: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str | None) -> int:
    """Bit ``i`` is set if it is set in over half the hashes of the text's runs of three words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(SHINGLE_WORDS, len(words))
    starts = [0, *ends[: len(words) - size].tolist()]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a : a + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document; a text without words has 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 16 << 20)):
            own = np.array([fingerprint(t.as_py()) for t in part.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class Golay:
    """Decodes 23-bit words: each lies within three bits of exactly one codeword."""

    def __init__(self) -> None:
        self.syndromes = np.array([self._rest(1 << i) for i in range(23)], np.int64)
        self.errors = np.zeros(1 << 11, np.int64)  # the pattern of at most three bits behind each syndrome
        bits = [0, *(1 << i for i in range(23))]
        own = [0, *self.syndromes.tolist()]
        for i in range(24):
            for j in range(i + 1):
                for k in range(j + 1):
                    if (i == 0 or i != j) and (j == 0 or j != k):
                        self.errors[own[i] ^ own[j] ^ own[k]] = bits[i] ^ bits[j] ^ bits[k]

    @staticmethod
    def _rest(word: int) -> int:
        for i in range(22, 10, -1):
            if word >> i & 1:
                word ^= GENERATOR << (i - 11)
        return word

    def keys(self, words: np.ndarray) -> np.ndarray:
        """For each word, the codeword indices of the word and of all words one bit away: one or six differ.

        Two words at most two bits apart have a word between them, at most one bit from either, so they share
        an index.
        """
        rest = np.zeros(len(words), np.int64)
        for i in range(23):
            rest ^= np.where(words >> i & 1, self.syndromes[i], 0)
        flips = np.array([0, *(1 << i for i in range(23))])
        near = rest[:, None] ^ np.array([0, *self.syndromes])
        return (words[:, None] ^ flips ^ self.errors[near]) >> 11


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and segment: the segment's exact bits with each Golay index of the next segment.

    Two bits cannot touch all three segments, so one segment agrees; the next one differs by two bits at most
    and shares an index.
    """
    golay = Golay()
    for batch in batches:
        for a in range(0, batch.num_rows, 1 << 16):
            node = batch.column("node")[a : a + (1 << 16)].to_numpy()
            own = batch.column("fingerprint")[a : a + (1 << 16)].to_numpy()
            bits = own.view(np.uint64)
            parts = [(bits >> np.uint64(start) & np.uint64((1 << length) - 1)).astype(np.int64) for start, length in SEGMENTS]
            for i, part in enumerate(parts):
                keys = np.sort(golay.keys(parts[(i + 1) % 3]), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                row, column = np.nonzero(new)
                key = (np.int64(i) << 34) | part[row] << 12 | keys[row, column]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(node[row]), pa.array(own[row])], ["key", "node", "fingerprint"])


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share a key, from rows sorted by key.

    A key with up to ``PAIRED`` fingerprints gives its pairs at most two bits apart.  For any more, each
    fingerprint names the 65 fingerprints within one bit of it: two are linked exactly if they name a common
    one.  That takes time and rows in proportion to the group, and no group is held in memory.
    """
    flips = np.array([0, *(1 << i for i in range(64))], np.uint64)

    def pairs(node: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i, j = np.triu_indices(len(node), 1)
        near = np.bitwise_count(own[i] ^ own[j]) <= MAX_BITS
        return node[i[near]], node[j[near]]

    def between(node: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        names = (own[:, None] ^ flips).view(np.int64).ravel()
        return _links(np.repeat(node, 65), np.full(len(names), -1, np.int64), names)

    held, key, large = [], None, False
    for batch in batches:
        keys, nodes, prints = (batch.column(c).to_numpy() for c in ("key", "node", "fingerprint"))
        cuts = np.flatnonzero(np.diff(keys)) + 1
        found = []
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if a == b:
                continue
            if keys[a] != key:
                found += [pairs(*held)] if held and not large and len(held[0]) > 1 else []
                held, key, large = [], keys[a], False
            node, own = nodes[a:b], prints[a:b].view(np.uint64)
            if held:
                node, own = np.concatenate([held[0], node]), np.concatenate([held[1], own])
            if large or len(node) > PAIRED:
                large, held = True, []
                for c in range(0, len(node), 4096):
                    yield between(node[c : c + 4096], own[c : c + 4096])
            else:
                held = [node, own]
        if found:
            yield _links(np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))
    if held and len(held[0]) > 1:
        yield _links(*pairs(*held))


def _links(a: np.ndarray, b: np.ndarray, between: np.ndarray | None = None) -> pa.RecordBatch:
    names = pa.nulls(len(a), pa.int64()) if between is None else pa.array(between)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), names], ["a", "b", "between"])


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (``a``, ``b``), for all linked nodes.

    Each round ties every node's larger neighbours to its smallest one, then all its smaller ones, until
    nothing changes; paths shrink by powers, so few rounds do.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).withColumn("low", F.least("a", "low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = smallest(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints at most two bits apart are linked; ``component_id`` is the smallest ``doc_id`` reachable over
    links.  Equal fingerprints, those of texts without words included, are one node from the start, so copies
    cost nothing further.  Rows that share an id are linked only through their texts.
    """
    own = stored(fingerprints(docs), "fingerprints")
    nodes = stored(own.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("rows")), "fingerprint-nodes")
    keyed = nodes.select("node", "fingerprint").mapInArrow(_key_rows, "key long, node long, fingerprint long")
    near = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_near_rows, "a long, b long, between long"), "near-fingerprints")
    named = near.where("between is not null").select("between", "a").distinct()
    stars = named.groupBy("between").agg(F.min("a").alias("b"), F.collect_list("a").alias("all")).where(F.size("all") > 1)  # 65 at most
    links = near.where("between is null").select("a", "b").unionByName(stars.select(F.explode("all").alias("a"), "b"))
    grouped = nodes.join(connected(links), "node", "left").where("rows > 1 or component is not null")
    component = grouped.select("fingerprint", F.coalesce("component", "node").alias("component"))
    return own.join(component, "fingerprint", "left").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without documents that have a near duplicate with a smaller id; a null id stays.

    Where ids repeat, each row is judged by its own text, and of near duplicates with one id a single row stays.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        surplus = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
        return docs.join(surplus, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    ordered = docs.where("doc_id is not null").orderBy("doc_id", "text").select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("doc"))
    ordered = stored(ordered, "ordered-documents")
    near = near_duplicates(ordered.select(F.col("place").alias("doc_id"), F.col("doc.text").alias("text")))
    surplus = near.where("doc_id != component_id").select(F.col("doc_id").alias("place"))
    return ordered.join(surplus, "place", "left_anti").select("doc.*").unionByName(docs.where("doc_id is null"))
