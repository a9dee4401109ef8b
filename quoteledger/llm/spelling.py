"""Spelling variants: words one letter apart, found in k-d trees over letter counts, and the form each stands for."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteledger.llm.common import stored

#: Latin-1 codes with A-Z in lower case and a space for all but the letters a-z and À-ÿ, of which words consist.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10  # times that a form must be more frequent than its variant
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on
SAMPLE_WORDS = 200_000  # about so many words settle where the cells of the search are cut
CELL_WORDS = 50_000  # words that a cell should hold
CELL_LETTERS = 4_000_000  # letters of indexed words that a task holds at once
LEAF_WORDS = 32
BLOCK_PAIRS = 1 << 15  # pairs compared at once, few enough for a processor's cache

WORDS = "word string, n long"
PLACES = "cell long, query boolean, word string, n long"
NEAR = "word string, near string, near_n long"


def count_words(docs: DataFrame, edit: Callable[[int | None, bytes], bytes] | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of seven letters that occur twice or more.

    ``edit(doc_id, word)``, where given, may replace or drop letters of a word (in Latin-1) before it is
    counted.  Null and empty texts have no words; repeated rows count as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found]), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                runs = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                for word, n in Counter([w for w in runs if len(w) >= MIN_LETTERS]).items():
                    found[word if edit is None else edit(key, word)] += n
                if len(found) > HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    counted = docs.select("doc_id", "text").mapInArrow(run, WORDS).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))


def drop_some_letters(every: int) -> Callable[[int | None, bytes], bytes]:
    """An edit that misspells one in ``every`` pairs of document and word: it drops the letter that their checksum names."""

    def edit(key: int | None, word: bytes) -> bytes:
        written = word if word.isascii() else word.decode("latin-1").encode()
        check = zlib.crc32(written, zlib.crc32(b":" if key is None else b"%d:" % key))
        if check % every:
            return word
        at = check % len(word)
        return word[:at] + word[at + 1 :]

    return edit


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each of 32 classes of letters stands in each word (a row of Latin-1 codes), two at most.

    One edit changes two classes by one each, or one class; counts stop at two, which only brings words closer.
    """
    counts = np.zeros((len(words), 32), np.uint8)
    rows = np.arange(len(words))
    for column in words.T:
        at = column & 31
        counts[rows, at] = np.minimum(counts[rows, at] + 1, 2)
    return counts


def unary(counts: np.ndarray) -> np.ndarray:
    """Counts as 64 bits, of which as many differ as the counts' L1 distance."""
    return np.packbits(np.concatenate([counts > 0, counts > 1], axis=1), axis=1).view(np.uint64).ravel()


class Tree:
    """A k-d tree over letter counts; each leaf is a box of the whole space, so any word belongs to one."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.leaves: list[np.ndarray] = []  # the given points in each leaf
        self.root = self._grow(counts, np.arange(len(counts)), max(1, leaf))

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf: int):
        if len(rows) > leaf:
            own = counts[rows]
            lower = np.stack([(own <= cut).sum(0) for cut in (0, 1)])  # words below either cut of each class
            cut, axis = np.unravel_index(np.argmin(np.abs(2 * lower - len(rows))), lower.shape)
            if 0 < lower[cut, axis] < len(rows):
                left = own[:, axis] <= cut
                return int(axis), int(cut), self._grow(counts, rows[left], leaf), self._grow(counts, rows[~left], leaf)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``counts`` that reach its box with ``more`` letters added and ``fewer`` taken away."""
        none = np.zeros(len(counts), np.int8)
        stack = [(self.root, np.arange(len(counts)), none, none, np.zeros(32, np.int8), np.full(32, 2, np.int8))]
        while stack:
            node, rows, added, taken, low, high = stack.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            axis, cut, left, right = node
            at = counts[rows, axis].view(np.int8)
            # Below the cut a letter of this class may have to go; above it, one may have to come.
            for child, moved, old, most, is_left in (
                (left, np.maximum(at - np.int8(cut), 0), np.maximum(at - high[axis], 0), fewer, True),
                (right, np.maximum(np.int8(cut + 1) - at, 0), np.maximum(low[axis] - at, 0), more, False),
            ):
                total = (taken if is_left else added) + moved - old
                near = np.flatnonzero(total <= most)
                if len(near):
                    box = (high if is_left else low).copy()
                    box[axis] = cut if is_left else cut + 1
                    stack.append((child, rows[near], *((added[near], total[near], low, box) if is_left else (total[near], taken[near], box, high))))


def codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_edit(longer: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each row of ``longer`` becomes that of ``words`` by one replaced or, if longer, one deleted letter."""
    size = words.shape[1]
    if longer.shape[1] == size:
        return (longer != words).sum(1) == 1
    same, moved = longer[:, :size] == words, longer[:, 1:] == words
    first = np.where(same.all(1), size, np.argmin(same, axis=1))  # letters before the first difference
    last = np.where(moved.all(1), 0, size - np.argmin(moved[:, ::-1], axis=1))  # letters up to the last one
    return last <= first


class Cell:
    """The indexed words of one length in one box, and the search among them."""

    def __init__(self, words: list[str], n: np.ndarray):
        self.words, self.n, self.codes = np.array(words, object), n, codes(words)
        counts = letter_counts(self.codes)
        self.tree, self.bits = Tree(counts, LEAF_WORDS), unary(counts)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, indexed word) one edit apart; ``words`` are of one length, this one's or one more."""
        own = codes(words)
        counts = letter_counts(own)
        bits, size = unary(counts), own.shape[1]
        found = [np.empty((2, 0), np.int64)]
        more = int(size == self.codes.shape[1])  # a replaced letter comes and goes, a deleted one goes
        for leaf, rows in self.tree.search(counts, more, 1):
            points = self.tree.leaves[leaf]
            step = BLOCK_PAIRS // len(points) + 1
            for a in range(0, len(rows), step):
                part = rows[a : a + step]
                i, j = np.nonzero(np.bitwise_count(bits[part][:, None] ^ self.bits[points]) <= more + 1)
                i, j = part[i], points[j]
                right = one_edit(own[i], self.codes[j])
                found.append(np.stack([i[right], j[right]]))
        return tuple(np.concatenate(found, axis=1))


def _cuts(words: DataFrame) -> dict[int, Tree]:
    """For each length with more words than a cell holds, a tree whose leaves are its cells, cut by a sample."""
    sizes = dict(words.groupBy(F.length("word")).count().where(F.col("count") > CELL_WORDS).collect())
    if not sizes:
        return {}
    every = max(1, words.count() // SAMPLE_WORDS)
    sample = words.where(F.length("word").isin([*sizes]) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0))
    by_length: dict[int, list[str]] = {}
    for row in sample.select("word").toLocalIterator():
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    return {size: Tree(letter_counts(codes(own)), len(own) * CELL_WORDS // sizes[size]) for size, own in by_length.items()}


def _places(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """Every word in its own cell to be found there, and as a query in each cell that may hold a near word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words])
            for size in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == size)
                counts = letter_counts(codes(words[own].tolist()))
                for indexed, more, fewer, query in ((size, 0, 0, False), (size, 1, 1, True), (size - 1, 0, 1, True)):
                    tree = trees.get(indexed)
                    for leaf, rows in tree.search(counts, more, fewer) if tree else [(0, np.arange(len(own)))]:
                        if indexed >= MIN_LETTERS:
                            at = own[rows]
                            cell = np.full(len(at), indexed << 32 | leaf)
                            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(np.full(len(at), query)), pa.array(words[at], pa.string()), pa.array(n[at])], ["cell", "query", "word", "n"])

    return words.mapInArrow(run, PLACES)


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words from places sorted by cell and part, the indexed words of each before its queries."""
    place, held, cell = None, [], None
    for batch in batches:
        keys = list(zip(batch.column("cell").to_pylist(), batch.column("part").to_pylist(), batch.column("query").to_pylist(), strict=True))
        words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if keys[a][:2] != place:
                place, held, cell = keys[a][:2], [], None
            if not keys[a][2]:
                held.append((words[a:b], n[a:b]))
                continue
            if cell is None and held:
                cell, held = Cell([w for own, _ in held for w in own], np.concatenate([own for _, own in held])), []
            if cell is None:
                continue
            by_length: dict[int, list[int]] = {}
            for i in range(a, b):
                by_length.setdefault(len(words[i]), []).append(i)
            for size, rows in by_length.items():
                at = np.array(rows)
                asked = np.array([words[i] for i in rows], object)
                i, j = cell.near(asked.tolist())
                yield _near(asked[i], cell.words[j], cell.n[j])
                if size > cell.codes.shape[1]:  # the shorter word never asks for the longer one
                    yield _near(cell.words[j], asked[i], n[at[i]])


def _near(words: np.ndarray, near: np.ndarray, near_n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(near_n)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` (distinct, with ``n``) one edit apart, in both directions.

    An edit inserts, deletes or replaces one letter, which moves the counts of letters by an L1 distance of at
    most two.  Words are indexed by length in boxes of a k-d tree; each word is sent to the boxes of its own
    length and of one letter less that lie within that distance, searched in a finer tree there, and compared
    letter by letter.  A box whose words exceed what a task may hold is dealt out in parts, each asked in turn.
    """
    places = stored(_places(words, _cuts(words)), "word-places")
    letters = F.sum(F.length("word"))
    large = places.where("not query").groupBy("cell").agg(F.ceil(letters / CELL_LETTERS).cast("int").alias("parts")).where("parts > 1")
    split = places.join(F.broadcast(large), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    split = split.select("cell", "query", "word", "n", F.explode(F.when(F.col("query"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)).alias("part"))
    tasks = places.where("not query").count() * 4 // CELL_WORDS + 1  # small in bytes, long to search
    return split.repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "query").mapInArrow(_near_rows, NEAR)


def spelling_groups(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of ``words``.

    The form of a word is its most frequent near word (of equals, the first in code-point order), if that is
    ten times as frequent; ``root`` follows forms to the last and is the word itself where it has none.  Each
    step multiplies the count by ten, so the longest count bounds the steps, which are taken in doubling strides.
    """
    words = stored(words, "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("top"))
    top = words.join(near, "word", "left").withColumn("form_n", -F.col("top.less"))
    formed = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = stored(top.select("word", F.when(formed, F.col("top.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n")), "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    steps = 1
    while FORM_RATIO**steps < most:  # roots reach ``steps`` forms far
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
