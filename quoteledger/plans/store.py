"""Where the library writes: the shared folder, and a versioned history table.

Parquet cannot be updated in place, and overwriting a path that the same plan
reads deletes the input first.  The history is therefore kept as numbered
version folders; a merge writes the next version and then drops a
``_PUBLISHED`` marker into it.  Readers take the newest published version, so
a failed or interrupted run leaves the previous version readable, and
expiries and inserts become visible together.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.schemas import HISTORY, HISTORY_COLUMNS

PUBLISHED = "_PUBLISHED"


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a private folder only in local mode.

    On a cluster the setting must name a folder every executor can reach;
    the library never falls back to a machine-local folder there.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for the tables this job writes")
        d = tempfile.mkdtemp(prefix="quoteledger-")
        spark.conf.set("spark.checkpoint.dir", d)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/quoteledger/{job}/{uuid.uuid4().hex}"


class _FS:
    """Minimal Hadoop FileSystem access, so the same code works on HDFS, S3 or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def exists(self, p=None) -> bool:
        return bool(self._fs.exists(p or self._path))

    def is_folder(self) -> bool:
        return self.exists() and bool(self._fs.getFileStatus(self._path).isDirectory())

    def list_dirs(self) -> list[str]:
        if not self.exists():
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path) if s.isDirectory()]

    def touch(self, p, text: str = "") -> None:
        out = self._fs.create(p, True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, p) -> str:
        stream = self._fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_self(self) -> None:
        self._fs.delete(self._path, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    return _FS(spark, path).is_folder()


class HistoryStore:
    """A table kept as published version folders ``v=000001``, ``v=000002``...

    For a history (``split_current=True``) each version holds two parts:
    ``is_current=false``, the rows that version closed (appended, never
    rewritten), and ``is_current=true``, every open row after the version.
    The whole history at version N is the closed parts of versions 1..N plus
    the open part of N, and a merge needs only the open part: a run reads and
    writes open rows and new closed rows, not the whole history.

    Other tables (``split_current=False``) are stored whole per version.

    One writer at a time: the next version number comes from listing the
    folder.  A writer that dies mid-write leaves an unpublished folder that
    readers ignore and the next write skips past.
    """

    def __init__(self, spark: SparkSession, root: str, split_current: bool = True, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.split_current = split_current
        self.schema = schema  # of a table that is no history

    def _fs(self, path: str | None = None) -> _FS:
        return _FS(self.spark, path or self.root)

    def versions(self) -> list[int]:
        """Published version numbers, oldest first."""
        out = []
        fs = self._fs()
        for name in fs.list_dirs():
            if name.startswith("v=") and fs.exists(fs.child(f"{name}/{PUBLISHED}")):
                out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _part(self, version: int, current: bool) -> str:
        return f"{self.path(version)}/data/is_current={'true' if current else 'false'}"

    def _existing(self, paths: list[str]) -> list[str]:
        return [p for p in paths if self._fs(p).exists()]

    def _read_parts(self, paths: list[str], current: bool) -> DataFrame:
        schema = T.StructType([f for f in HISTORY.fields if f.name != "is_current"])
        paths = self._existing(paths)
        if not paths:
            return self.spark.createDataFrame([], HISTORY)
        return self.spark.read.schema(schema).parquet(*paths).withColumn("is_current", F.lit(current)).select(
            *HISTORY_COLUMNS
        )

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table at the given or newest published version (empty if none)."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema or HISTORY)
        if not self.split_current:
            reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
            return reader.parquet(f"{self.path(version)}/data")
        base = max((b for b in self.bases() if b <= version), default=None)
        closed = [self._base(base)] if base is not None else []
        closed += [self._part(v, False) for v in self.versions() if v <= version and (base is None or v > base)]
        return self._read_parts(closed, False).unionByName(self.read_open(version))

    def _base(self, version: int) -> str:
        return f"{self.root}/base={version:06d}"

    def bases(self) -> list[int]:
        """Versions up to which the closed rows were compacted, oldest first."""
        fs = self._fs()
        return sorted(
            int(n[5:])
            for n in fs.list_dirs()
            if n.startswith("base=") and fs.exists(fs.child(f"{n}/{PUBLISHED}")) and fs.exists(fs.child(f"v={n[5:]}/{PUBLISHED}"))
        )

    def compact(self, version: int | None = None) -> int:
        """Write the closed rows of versions up to ``version`` once, as a base readers start from.

        Readers then union the base with later closed parts only, so the
        number of folders a read lists stops growing with the number of runs.
        The older parts stay in place (they may be read by a concurrent reader).
        """
        version = self.latest_version() if version is None else version
        if version is None:
            raise ValueError("nothing to compact")
        closed = self.read(version).filter(~F.col("is_current")).drop("is_current")
        target = self._base(version)
        closed.write.mode("errorifexists").parquet(target)
        fs = self._fs(target)
        fs.touch(fs.child(PUBLISHED), f"compacted up to v={version}")
        return version

    def read_open(self, version: int | None = None) -> DataFrame:
        """Only the open rows (``is_current`` true) at the given or newest version."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], HISTORY)
        return self._read_parts([self._part(version, True)], True)

    def ensure(self) -> DataFrame:
        """Create the empty history (version 1) unless one exists; return the newest."""
        if self.latest_version() is None:
            self.publish(self.spark.createDataFrame([], HISTORY))
        return self.read()

    def write(self, df: DataFrame) -> int:
        """Write the next version's files without publishing it; returns its number.

        For a history, ``df`` holds the version's new closed rows and all its
        open rows; one write splits them by ``is_current``.
        """
        fs = self._fs()
        taken = [int(n[2:]) for n in fs.list_dirs() if n.startswith("v=")]
        version = max(taken, default=0) + 1
        target = f"{self.path(version)}/data"
        if self.split_current:
            df.withColumn("is_current", F.coalesce(F.col("is_current"), F.lit(False))).write.partitionBy(
                "is_current"
            ).mode("errorifexists").parquet(target)
        else:
            df.write.mode("errorifexists").parquet(target)
        return version

    def written(self, version: int, schema: T.StructType) -> DataFrame:
        """The rows a (possibly unpublished) version wrote; ``schema`` also serves a version without rows."""
        return self.spark.read.schema(schema).parquet(f"{self.path(version)}/data")

    def restate(self, df: DataFrame, note: str = "") -> int:
        """Publish ``df`` as the whole history from the next version on, closed rows included.

        Earlier versions stay readable as they were.
        """
        version = self.write(df.filter("is_current"))
        target = self._base(version)
        df.filter(~F.coalesce("is_current", F.lit(False))).drop("is_current").write.mode("errorifexists").parquet(target)
        self._fs(target).touch(self._fs(target).child(PUBLISHED), f"restated at v={version}")
        self.mark_published(version, note)
        return version

    def mark_published(self, version: int, note: str = "") -> None:
        """Publish a written version; ``note`` records what the version applied."""
        fs = self._fs(self.path(version))
        fs.touch(fs.child(PUBLISHED), note)

    def note(self, version: int | None) -> str | None:
        """The note a published version was marked with (None without a version)."""
        if version is None:
            return None
        fs = self._fs(self.path(version))
        return fs.read_text(fs.child(PUBLISHED))

    def discard(self, version: int) -> None:
        """Remove an unpublished version this process wrote."""
        fs = self._fs(self.path(version))
        if fs.exists(fs.child(PUBLISHED)):
            raise ValueError("a published version is never removed")
        fs.delete_self()

    def compact_every(self, every: int = 64) -> int | None:
        """Compact when ``every`` versions were published since the last base; returns the new base."""
        latest = self.latest_version()
        if latest is None or not self.split_current:
            return None
        if latest - max(self.bases(), default=0) >= every:
            return self.compact(latest)
        return None

    def publish(self, df: DataFrame, note: str = "") -> int:
        """Write ``df`` as the next version and publish it."""
        version = self.write(df)
        self.mark_published(version, note)
        return version
