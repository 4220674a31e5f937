"""Tables on plain Parquet: replaced snapshots and append-only tables.

Parquet has no transactions, and Spark refuses to overwrite a path it is
reading. So a table is a folder of immutable data folders plus a commit log:

    <root>/data/chunk=<id>/   Parquet written by one Spark job
    <root>/commits/           one small Parquet row per finished write
    <root>/compacted/         (append tables) committed chunks folded into one

A write first writes its data folder; only when that job has succeeded does
it append its id to the commit log. Readers look only at committed ids, so a
job that dies half-way leaves nothing visible and a rerun starts clean.

A snapshot table's current version is its greatest committed id. An
append-only table is the union of all committed ids, plus optional base
paths that hold rows written before (read, never modified).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("rows", T.LongType())]
)


def _new_id(label: str = "") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    tail = f"-{label}" if label else ""
    return f"{stamp}-{uuid.uuid4().hex[:8]}{tail}"


class _Folder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit ids seen by this object; one writer per table is assumed,
        # so the log is read once and then extended by our own commits.
        self._ids: list[str] | None = None

    def _data(self, id_: str) -> str:
        return f"{self.root}/data/chunk={id_}"

    def _commit(self, id_: str, rows: int) -> None:
        # Literals on a range: a row from Python would start a Python worker.
        row = self.spark.range(1, numPartitions=1).select(F.lit(id_).alias("id"), F.lit(rows).cast("long").alias("rows"))
        row.write.mode("append").parquet(f"{self.root}/commits")
        if self._ids is not None:
            self._ids = sorted(set(self._ids) | {id_})

    def committed(self) -> list[str]:
        """Committed ids in commit order (ids sort by time)."""
        if self._ids is None:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/commits")
                self._ids = sorted(r["id"] for r in log.select("id").distinct().collect())
            except Exception as err:
                # A table without any commit has no log folder yet.
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._ids = []
        return list(self._ids)

    def _write(self, df: DataFrame, label: str, partition_by: list[str] | None = None,
               check: Callable[[DataFrame], None] | None = None) -> str:
        """Write, check and only then commit: rows that fail the check (it
        raises) never become visible."""
        id_ = _new_id(label)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._data(id_))
        written = self.spark.read.schema(df.schema).parquet(self._data(id_))
        if check:
            check(written)
        self._commit(id_, written.count())
        return id_


class SnapshotTable(_Folder):
    """A table replaced as a whole; readers see the last committed snapshot."""

    def replace(self, df: DataFrame, label: str = "", check: Callable[[DataFrame], None] | None = None) -> str:
        return self._write(df, label, check=check)

    def current_path(self) -> str | None:
        ids = self.committed()
        return self._data(ids[-1]) if ids else None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {self.root} has no snapshot yet")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        return reader.parquet(path)


class AppendTable(_Folder):
    """An append-only table: base paths plus every committed chunk.

    compact() folds the chunks committed since the last compaction into one
    snapshot and lists the chunks it covers; reads then use the snapshots plus
    all other chunks. Earlier snapshots that cover no more chunks than the new
    one are folded in with them, so that a read lists few folders however many
    small appends (for example streaming micro-batches) the table has taken,
    while old rows are seldom written again.
    Chunk folders are never deleted, so ids stay readable by read_ids.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: list[str] | None = None,
                 partition_by: list[str] | None = None):
        super().__init__(spark, root)
        self.schema = schema
        self.base = list(base or [])
        self.partition_by = list(partition_by or [])
        self._compacted = SnapshotTable(spark, f"{self.root}/compacted")
        self._covers: dict[str, set[str]] = {}

    def append(self, df: DataFrame, label: str = "") -> str:
        return self._write(df.select(*[f.name for f in self.schema.fields]), label, self.partition_by or None)

    def append_once(self, df: DataFrame, id_: str) -> bool:
        """Append under a fixed id unless that id is already committed.

        A streaming micro-batch replayed after a failure has the same id and
        the same input, so its earlier committed output stands and nothing is
        written (or computed) twice. Returns whether it wrote.
        """
        if id_ in set(self.committed()):
            return False
        writer = df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._data(id_))
        self._commit(id_, self.spark.read.schema(self.schema).parquet(self._data(id_)).count())
        return True

    def read_ids(self, ids: list[str]) -> DataFrame:
        """The rows of the given committed chunks. Chunks share one base
        folder, so chunks written with partition folders read as one table
        and filters on partition columns prune folders."""
        names = [f.name for f in self.schema.fields]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*[self._data(i) for i in ids]).select(*names)

    def _snapshots(self) -> list[tuple[str, set[str]]]:
        """Path and covered chunk ids of each snapshot in use, oldest first. One
        whose chunks a later snapshot covers as well is no longer in use."""
        used: list[tuple[str, set[str]]] = []
        covered: set[str] = set()
        for id_ in reversed(self._compacted.committed()):
            if id_ not in self._covers:
                listed = self.spark.read.schema("id string").parquet(f"{self._compacted.root}/covers/{id_.rsplit('-', 1)[1]}")
                self._covers[id_] = {r["id"] for r in listed.collect()}
            if not self._covers[id_] & covered:
                used.append((self._compacted._data(id_), self._covers[id_]))
                covered |= self._covers[id_]
        return used[::-1]

    def uncompacted(self) -> list[str]:
        covered = {i for _, ids in self._snapshots() for i in ids}
        return [i for i in self.committed() if i not in covered]

    def _stored(self, snapshots: list[str], chunks: list[str]) -> DataFrame | None:
        names = [f.name for f in self.schema.fields]
        parts = [self.spark.read.schema(self.schema).parquet(path).select(*names) for path in snapshots]
        if chunks:
            parts.append(self.read_ids(chunks))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def compact(self) -> None:
        """Fold new chunks, and snapshots no larger than them, into one
        snapshot (base paths stay apart: they are read, never rewritten)."""
        newer, snapshots = self.uncompacted(), self._snapshots()
        if not newer:
            return
        covers, paths = set(newer), []
        while snapshots and len(snapshots[-1][1]) <= len(covers):
            path, ids = snapshots.pop()
            paths.append(path)
            covers |= ids
        rows, label = self._stored(paths, newer), uuid.uuid4().hex
        listed = self.spark.createDataFrame([(i,) for i in sorted(covers)], "id string")
        listed.coalesce(1).write.parquet(f"{self._compacted.root}/covers/{label}")
        self._compacted._write(rows, label, self.partition_by or None)

    def read(self) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        parts = []
        if self.base:
            parts.append(self.spark.read.schema(self.schema).parquet(*self.base).select(*names))
        appended = self._stored([path for path, _ in self._snapshots()], self.uncompacted())
        if appended is not None:
            parts.append(appended)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a result to a new folder and read it back.

    Reading back cuts the lineage: later actions start from the stored rows
    instead of recomputing (or re-calling a model for) the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
