"""Versioned table snapshots on any Hadoop file system.

A keyed table is a folder of snapshots, `v000001`, `v000002`, ... Each write goes to a
new folder, never over the one being read, and Spark marks it complete with `_SUCCESS`
only after every file is committed. Readers take the newest complete snapshot, so a job
that stops half way leaves the previous version readable. One writer at a time is
assumed; version numbers are never reused, even for a snapshot that never completed.

A store given a key and a bucket count writes its snapshots hash-bucketed and sorted by
the key, and records that layout in `_layout.json`. Readers register such a snapshot
as an external bucketed table, so a later join or aggregation on the key reads each
bucket in place instead of shuffling the whole table again.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6,})(?:-(.+))?$")
SUCCESS_MARKER = "_SUCCESS"
LAYOUT_FILE = "_layout.json"


class _Fs:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._utils = jvm.org.apache.commons.io.IOUtils
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.root = self._path_cls(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def read_text(self, p: str) -> str | None:
        path = self.path(p)
        if not self.fs.exists(path):
            return None
        stream = self.fs.open(path)
        try:
            return bytes(self._utils.toByteArray(stream)).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, p: str, text: str, at_once: bool = False) -> None:
        """Write a new text file; with `at_once` it appears under its name only when it is whole."""
        target = f"{p}.part" if at_once else p
        out = self.fs.create(self.path(target), at_once)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if at_once and not self.fs.rename(self.path(target), self.path(p)):
            raise FileExistsError(p)

    def size(self, p: str) -> int:
        """Bytes of all files in a folder."""
        return int(self.fs.getContentSummary(self.path(p)).getLength())

    def children(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isDirectory()]

    def files(self) -> list[str]:
        if not self.fs.exists(self.root):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.root) if s.isFile()]


class SnapshotStore:
    """The snapshots of one table under `root`; bucketed by `key` when `buckets` is given."""

    def __init__(self, spark: SparkSession, root: str, key: list[str] | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key) if key else None
        self.buckets = buckets if key else None
        self._fs = _Fs(spark, self.root)

    def _versions(self) -> list[tuple[int, str, str | None]]:
        out = []
        for name in self._fs.children():
            m = _VERSION.match(name)
            if m:
                out.append((int(m.group(1)), name, m.group(2)))
        return sorted(out)

    def is_complete(self, name: str) -> bool:
        return self._fs.exists(f"{self.root}/{name}/{SUCCESS_MARKER}")

    def complete(self) -> list[tuple[int, str, str | None]]:
        """(version, folder, label) of every complete snapshot, oldest first."""
        return [v for v in self._versions() if self.is_complete(v[1])]

    def latest_path(self) -> str | None:
        """The newest complete snapshot; checks markers from the newest version down."""
        for _, name, _ in reversed(self._versions()):
            if self.is_complete(name):
                return f"{self.root}/{name}"
        return None

    def find(self, label: str) -> str | None:
        """Path of the newest complete snapshot written under `label`, if any."""
        for _, name, lab in reversed(self._versions()):
            if lab == label and self.is_complete(name):
                return f"{self.root}/{name}"
        return None

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        return read_snapshot(self.spark, path)

    def write(self, df: DataFrame, label: str | None = None, sort_by: list[str] | None = None) -> str:
        """Write `df` as the next snapshot and return its path.

        Sorting within files by the key keeps each file's row groups narrow in key range,
        so a point lookup's pushed-down filter skips most of them.
        """
        versions = self._versions()
        n = versions[-1][0] + 1 if versions else 1
        name = f"v{n:06d}" + (f"-{label}" if label else "")
        path = f"{self.root}/{name}"
        if self.buckets:
            self._write_bucketed(df, path)
        else:
            out = df.sortWithinPartitions(*sort_by) if sort_by else df
            out.write.mode("errorifexists").parquet(path)
        return path

    def _write_bucketed(self, df: DataFrame, path: str) -> None:
        table = _table_name(path)
        writer = df.write.mode("errorifexists").format("parquet").option("path", path)
        writer.bucketBy(self.buckets, *self.key).sortBy(*self.key).saveAsTable(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        layout = {"bucket_columns": self.key, "buckets": self.buckets, "columns": _ddl(df)}
        self._fs.write_text(f"{path}/{LAYOUT_FILE}", json.dumps(layout))

    def read_after_write(self, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        """Write `df` as the next snapshot and return that snapshot read back."""
        return read_snapshot(self.spark, self.write(df, sort_by=sort_by))

    def create(self, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write the first snapshot; if a complete one exists already, keep it and write nothing."""
        existing = self.latest_path()
        return existing if existing is not None else self.write(df, sort_by=sort_by)


def _table_name(path: str) -> str:
    return "tagmerge_snapshot_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """One snapshot's rows; a bucketed snapshot keeps its bucketing for the planner."""
    text = _Fs(spark, path).read_text(f"{path}/{LAYOUT_FILE}")
    if text is None:
        return spark.read.parquet(path)
    layout = json.loads(text)
    table = _table_name(path)
    cols = ", ".join(f"`{c}`" for c in layout["bucket_columns"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({layout['columns']}) USING parquet "
        f"CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {int(layout['buckets'])} BUCKETS LOCATION '{path}'"
    )
    return spark.table(table)


def save_snapshot(spark: SparkSession, df: DataFrame, root: str, sort_by: list[str] | None = None) -> DataFrame:
    """Persist `df` as a new snapshot of the table at `root` and read it back."""
    return read_snapshot(spark, SnapshotStore(spark, root).write(df, sort_by=sort_by))


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the newest complete snapshot of the table at `root`."""
    return SnapshotStore(spark, root).read()
