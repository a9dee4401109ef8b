"""Token files: flat unsigned integers with 64-bit document offsets, written by range of document id.

A folder holds, for each range of ids in ascending order, ``<name>.ids`` (all token ids of its documents,
two bytes each where the vocabulary allows, else four, little-endian), ``<name>.offsets`` (64-bit positions
of the documents' first tokens, and the end) and ``<name>.docs`` (their 64-bit ids), and one ``manifest`` table with a row per range:
its place, name, documents, tokens and ``start``, the number of tokens in all ranges before it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quoteledger.llm.common import byte_letters, stored

MANIFEST = "place int, name string, n_docs long, n_tokens long, width int"
#: Latin letters; a run of them, with a space before it or not, is one unit of a byte-level vocabulary.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Units that the vocabulary never joins: cuts before white space and after letters.
UNIT = re.compile(rf"\s*[{_LETTER}]+|[^\s{_LETTER}]\S*|\s+(?:[^\s{_LETTER}]\S*)?")
_PLAIN = re.compile(rf" ?[{_LETTER}]+")
#: Texts with other characters (other scripts, rare white space) are encoded as one piece.
OTHER = re.compile(rf"[^\t\n\r -~¡-©«-´¶-¹»-¿×÷{_LETTER}‐-‧‰-⁞€]")


class Encoder:
    """Encodes whole texts with a tokenizer file and remembers the ids of units it has met.

    Byte-level vocabularies cut a text into units before they merge bytes, so the ids of a text are those
    of its units in a row.  ``remembered`` bounds the units held in memory; beyond it the store starts anew.
    """

    def __init__(self, tokenizer_file: str, end_id: int, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.type).tobytes()
        self.remembered, self.known = remembered, {}
        before = self.tokenizer.pre_tokenizer
        self.by_unit = isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex and not before.add_prefix_space and self.tokenizer.normalizer is None
        self.letters: dict[int, str] = {}
        if self.by_unit:
            self.letters = byte_letters()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.type).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids and the end id, as bytes of the file's integer type."""
        if not self.by_unit or OTHER.search(text) or (self.added and self.added.search(text)):
            return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids) + self.end
        known, units = self.known, UNIT.findall(text)
        try:
            return b"".join([known[u] for u in units]) + self.end
        except KeyError:
            if len(known) > self.remembered:
                known.clear()
            for unit in {*units}:
                if unit not in known:
                    known[unit] = self.unit(unit)
            return b"".join([known[u] for u in units]) + self.end

    def unit(self, unit: str) -> bytes:
        if _PLAIN.fullmatch(unit):  # the merges alone settle it
            shown = unit.encode().decode("latin-1").translate(self.letters)
            return self.packed([t.id for t in self.tokenizer.model.tokenize(shown)])
        return self.packed(self.tokenizer.encode(unit, add_special_tokens=False).ids)


_encoders: dict[tuple, Encoder] = {}  # one for each Python worker, which serves many tasks


def _encoder(*settings) -> Encoder:
    if settings not in _encoders:
        _encoders[settings] = Encoder(*settings)
    return _encoders[settings]


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every ``text`` and write token files to ``folder`` in ascending ``doc_id`` order; return the manifest.

    A null text is an empty one and holds the end id alone; rows that share an id lie side by side, ordered
    by text; a null id comes first and is written as the smallest 64-bit integer.  Each task writes under a
    name of its own and reports it when its files are complete, so a task that is run again leaves nothing
    half-written in the manifest.  Only the manifest, a row per range, passes through one task.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, end_id)
        width = encoder.type.itemsize
        files, root = _place(folder)
        place = TaskContext.get().partitionId()
        name = f"{place:06d}-{uuid.uuid4().hex}"
        keys, sizes = [], []
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    sizes.append(len(ids) // width)
                    out.write(ids)
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype("<i8")
        for ending, values in (("offsets", offsets), ("docs", np.concatenate([*keys, np.empty(0, np.int64)]).astype("<i8"))):
            with files.open_output_stream(f"{root}/{name}.{ending}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict(
            {"place": pa.array([place], pa.int32()), "name": [name], "n_docs": [len(sizes)], "n_tokens": [int(offsets[-1])], "width": pa.array([width], pa.int32())}
        )

    files, root = _place(folder)
    files.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = stored(ordered.mapInArrow(write, MANIFEST), "token-parts")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    manifest = parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))
    manifest.write.mode("errorifexists").parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


class TokenFile:
    """One range's documents, memory-mapped where the folder is a local path."""

    def __init__(self, folder: str, name: str, width: int):
        self.files, self.path = _place(f"{folder}/{name}")
        self.ids = self.read("ids", f"<u{width}")
        self.offsets, self.docs = self.read("offsets", "<i8"), self.read("docs", "<i8")

    def read(self, ending: str, kind: str) -> np.ndarray:
        path = f"{self.path}.{ending}"
        if isinstance(self.files, fs.LocalFileSystem):
            return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
        with self.files.open_input_file(path) as f:
            return np.frombuffer(f.read(), kind)

    def __len__(self) -> int:
        return len(self.docs)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.offsets[i] : self.offsets[i + 1]]


def token_documents(spark: SparkSession, folder: str, describe: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """A row per document of the token files: id, place of its first token among all, length, ``describe(ids)``."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = TokenFile(folder, row["name"], row["width"])
            for a in range(0, len(part), 10_000):
                b = min(a + 10_000, len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.docs[a:b]), pa.array(part.offsets[a:b] + row["start"]), pa.array(np.diff(part.offsets[a : b + 1])), pa.array([describe(part[i]) for i in range(a, b)], pa.int64())],
                    ["doc_id", "start", "n_tokens", name],
                )

    ranges = max(1, manifest.count())
    return manifest.repartition(ranges).mapInArrow(read, f"doc_id long, start long, n_tokens long, {name} long")


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
