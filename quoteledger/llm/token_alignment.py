"""Two tokenizers' tokens of the same texts, aligned by the bytes that they cover."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from quoteledger.llm.common import byte_letters, slices, stored
from quoteledger.llm.token_files import OTHER, UNIT

ALIGNED = "place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
COLUMNS = [c.split()[0] for c in ALIGNED.split(", ")]
FREQUENT_PAIRS = 500_000  # pairs of ids that are looked up in memory
#: Single spaces between other characters, where both vocabularies always part tokens.
_BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

#: A unit's numbers of tokens of either kind and of groups, its groups ``a1,a2|b1;a3|b2,b3;`` and linked pairs of ids.
UNITS = pa.schema({"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.large_binary(), "links": pa.large_binary()})
JOINT_UNITS = 500  # units encoded together


def in_units(text: str) -> bool:
    """Whether ``text`` holds only characters whose units are known; a carriage return may join what stands before it."""
    return "\r" not in text and not OTHER.search(text)


def token_ends(spans: np.ndarray, cut: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token's bytes end: at the end of its span if that is a ``cut``.

    Other tokens share a character with their neighbours, or have no span, and are placed behind the last cut
    by the ``sizes`` of their decoded bytes.
    """
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(cut, np.arange(len(cut)), -1))
    return total + np.where(last < 0, 0, (spans - total)[last])


class Numbered(dict):
    """Numbers its keys from 0 as they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Aligner:
    """Aligns texts, remembering the units that it has met; ``remembered`` bounds these and, for long ones, their size.

    Units are pieces of a text that no token of either vocabulary joins: runs of Latin letters and what stands
    between them, or in texts with other characters, what stands between single spaces.
    """

    def __init__(self, byte_file: str, piece_file: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_file)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        size = max(self.a.get_vocab().values()) + 1
        entries = [self.a.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode() for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        self.a_whole, self.b_whole = (np.array([_whole(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        before = self.a.pre_tokenizer
        parted = isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex and self.a.normalizer is None
        self.by_word = parted and not any("▁" in p.lstrip("▁") for p in pieces)
        self.by_unit = self.by_word and not any(in_units(p) and len(UNIT.findall(p)) > 1 for p in (p.replace("▁", " ") for p in pieces))
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.known, self.aligned = Numbered(), UNITS.empty_table()  # units, and a row for each in their order
        self.characters = 0  # of all known units

    def units(self, text: str) -> list[str]:
        """``text`` and the space that both tokenizers see before it, cut into units."""
        if not text:
            return []
        if self.by_unit and in_units(text):
            return UNIT.findall(f" {text}")
        return [f" {word}" for word in (_BETWEEN_WORDS.split(text) if self.by_word else [text])]

    def align(self, units: list[str]) -> pa.Table:
        """The tokens of each unit; none where either tokenizer's bytes differ from the unit's.

        Units are encoded together, as one text, in which a word goes before those that only follow one; if its
        bytes are not kept, each half is tried again.  Tokens of whole characters cover just their own bytes; a
        tokenizer that gives others is asked for its tokens' spans.
        """
        placed, own = [], []
        for unit in units:
            if unit[0] != " " or unit == " ":
                placed.append(" a")
            own.append(len(placed))
            placed.append(unit)
        text = "".join(placed)
        whole = text.encode()
        encoded = self.a.encode(text, add_special_tokens=False)
        sides = (self.a_bytes, encoded.ids), (self.b_bytes, self.b.encode(text[1:]))
        if any(b"".join(map(table.__getitem__, ids)) != whole for table, ids in sides):
            half = len(units) // 2
            if not half:
                return pa.Table.from_pylist([{"n_a": 0, "n_b": 0, "n_groups": 0, "groups": b"", "links": b""}], UNITS)
            return pa.concat_tables([self.align(units[:half]), self.align(units[half:])])
        a_ids, b_ids = (np.array(ids) for _, ids in sides)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        # Tokens of one character end alike: the last of the first tokenizer's, the first of the second's stand at a cut.
        if not self.a_whole[a_ids].all():
            starts = np.flatnonzero(np.frombuffer(whole, np.uint8) & 0xC0 != 0x80)
            spans = np.append(starts, len(whole))[[end for _, end in encoded.offsets]]
            a_ends = token_ends(spans, np.append(spans[1:] != spans[:-1], True), self.a_sizes[a_ids])
        if not self.b_whole[b_ids].all():
            spans = np.array([p.end + 1 for p in self.b.encode(text[1:], return_type="proto").pieces])
            b_ends = token_ends(spans, np.append(False, spans[1:] != spans[:-1]), self.b_sizes[b_ids])
        found = _linked(a_ids, a_ends, b_ids, b_ends, np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in placed]))
        return found if len(own) == len(placed) else found.take(own)

    def words(self, texts: list[str]) -> pa.RecordBatch:
        """For each text, the tokens of the units that make it up: the columns of ``ALIGNED`` from ``n_a`` on."""
        if max(len(self.known), self.characters / 20, self.aligned.nbytes / 200) > self.remembered:
            self.forget()
        parts = [np.fromiter(map(self.known.__getitem__, self.units(t)), np.int64) for t in texts]
        self.learn([*islice(self.known, len(self.aligned), None)])
        lost = self.aligned["n_a"].to_numpy() == 0
        if lost.any():
            parts = [own[:0] if lost[own].any() else own for own in parts]
        ends = np.cumsum([0, *map(len, parts)])
        found = self.aligned.take(np.concatenate([*parts, np.empty(0, np.int64)])).combine_chunks()
        numbers = [np.diff(np.append(0, np.cumsum(found[c].to_numpy()))[ends]) for c in ("n_a", "n_b", "n_groups")]
        group_ends, groups = _laid_out(found["groups"])
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(group_ends[ends]), groups)
        link_ends, links = _laid_out(found["links"])
        link_ends = link_ends[ends] // 8
        links = np.frombuffer(links, np.int64, link_ends[-1])
        pairs, times = zip(*(np.unique(links[a:b], return_counts=True) for a, b in zip(link_ends, link_ends[1:], strict=False)), strict=True)
        pair_ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        lists = [pa.ListArray.from_arrays(pair_ends, pa.array(np.concatenate(x), kind)) for x, kind in ((pairs, pa.int64()), (times, pa.int32()))]
        columns = [*map(pa.array, [*numbers, np.diff(link_ends)]), pc.ascii_rtrim(groups, ";").cast(pa.string()), *lists]
        return pa.RecordBatch.from_arrays(columns, COLUMNS[2:])

    def learn(self, new: list[str]) -> None:
        """Add the tokens of units that were numbered last; plain ASCII and others are encoded apart."""
        self.characters += sum(map(len, new))
        kinds: tuple[list[int], ...] = [], [], []
        for i, unit in enumerate(new):
            kinds[2 if not self.by_word or unit[-1].isspace() else not unit.isascii()].append(i)
        together = [own[a : a + size] for own, size in zip(kinds, (JOINT_UNITS, JOINT_UNITS, 1), strict=True) for a in range(0, len(own), size)]
        if together:
            found = pa.concat_tables([self.align([new[i] for i in some]) for some in together])
            self.aligned = pa.concat_tables([self.aligned, found.take(np.argsort(np.concatenate(together)))]).combine_chunks()


def _laid_out(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Buffer]:
    """Where the values of a binary column begin and end, and their bytes in a row."""
    values = column.chunk(0) if column.num_chunks else pa.array([], column.type)
    _, ends, data = values.buffers()
    return np.frombuffer(ends, np.int64, len(values) + 1) if len(values) else np.zeros(1, np.int64), data or pa.py_buffer(b"")


def _whole(token: bytes) -> bool:
    """Whether a token's bytes are whole characters."""
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def _linked(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, unit_ends: np.ndarray) -> pa.Table:
    """Groups and links of tokens that end at the given bytes, for each unit."""
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # The ids of each group in a row, the first tokenizer's before the second's, with what follows each.
    group = np.concatenate([np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)])
    last = cuts[group] == np.concatenate([a_ends, b_ends])
    order = np.argsort(group * 2 + (np.arange(len(group)) >= len(a)), kind="stable")
    after = np.where(last, np.where(np.arange(len(group)) < len(a), "|", ";"), ",")
    shown = [f"{i}{c}" for i, c in zip(np.concatenate([a, b])[order].tolist(), after[order].tolist(), strict=True)]
    # Each token of the first is linked to those of the second between its first and last byte.
    low = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
    count = np.searchsorted(b_ends, a_ends) - low + 1
    upto = np.cumsum(count)
    other = np.arange(upto[-1]) - np.repeat(upto - count - low, count)
    links = np.repeat(a << 32, count) | b[other]
    i, j, k = (np.append(0, np.searchsorted(x, unit_ends, "right")) for x in (a_ends, b_ends, cuts))
    parts = (np.cumsum([0, *map(len, shown)])[i + j], "".join(shown).encode()), (np.append(0, upto)[i] * 8, links)
    binary = [pa.Array.from_buffers(pa.large_binary(), len(unit_ends), [None, pa.py_buffer(ends), pa.py_buffer(data)]) for ends, data in parts]
    return pa.Table.from_arrays([*(pa.array(np.diff(x)) for x in (i, j, k)), *binary], schema=UNITS)


_aligners: dict[tuple, Aligner] = {}  # one for each Python worker, which serves many tasks


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Every document's tokens by a byte-level and a piece vocabulary, in groups that cover the same bytes.

    ``groups`` lists the ids of both, ``pairs`` the distinct pairs of linked ids (the first one's shifted by 32
    bits) with their ``times``; two tokens are linked if they share a byte.  Texts that are null, empty or not
    kept byte by byte have no tokens.  ``place`` numbers the rows, whose ids may repeat or be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (byte_file, piece_file)
        aligner = _aligners.get(files) or _aligners.setdefault(files, Aligner(*files))
        place = TaskContext.get().partitionId() << 40
        for batch in (part for batch in batches for part in slices(batch, 4 << 20)):
            found = aligner.words([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(place + np.arange(len(found))), batch.column("doc_id"), *found.columns], COLUMNS)
            place += len(found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def with_support(aligned: DataFrame) -> DataFrame:
    """Stored alignments with how common their links are: ``count_sum`` over links, and ``n_best`` of them.

    A link's count is how many links of all documents hold its pair of ids, and it is among the best if no pair
    with the same piece has more.  Pairs that make up a given share of all links are looked up in memory: no
    more than ``FREQUENT_PAIRS`` can.  Links of all others meet their counts in a join.
    """
    links = aligned.select("place", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("place", "link.pairs", "link.times").withColumnRenamed("pairs", "pair")
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "token-pairs")
    piece = F.col("pair").bitwiseAND(2**32 - 1)
    most = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("most"))
    rated = stored(counts.withColumn("piece", piece).join(most, "piece").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "rated-pairs")
    least = (rated.agg(F.sum("count")).first()[0] or 0) / FREQUENT_PAIRS
    frequent, rare = F.broadcast(rated.where(F.col("count") > least)), rated.where(F.col("count") <= least)

    def sums(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
        return found.groupBy("place").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    both = sums(links.join(frequent, "pair")).unionByName(sums(links.join(frequent, "pair", "left_anti").join(rare, "pair")))
    total = both.groupBy("place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    kept = [F.col(f"`{c}`") for c in aligned.columns]
    return aligned.join(total, "place", "left").select(*kept, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"))
