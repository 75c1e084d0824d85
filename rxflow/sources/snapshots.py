"""Versioned snapshots: many tables written as one atomically visible version.

A version is a folder ``<root>/<version>/``. Each attempt to write it puts
one Parquet dataset per table under a fresh ``<attempt>/`` subfolder and
then creates the marker ``_COMPLETE-<attempt>`` last. Readers only see
versions with a marker, and only the attempt it names, so a crash mid-write
leaves the previous state in force and nothing is ever overwritten or
deleted. Writing a version that is already complete changes nothing, which
makes replays and restarted stream batches harmless.

A version may hold only the tables it changed, and for tables that only grow
(orders, lines, ledger rows) only the rows it appended: reading a table takes
its newest full copy (or the base folder of given tables) and unions the rows
appended by the complete versions after it, so a stream never rewrites a
growing table per micro-batch. Where rows change, a version may hold just the new state of
these rows, by their key; the newest one counts, and after ``FULL_COPY_EVERY`` such versions
the table is written whole again. Paths go through Hadoop's FileSystem API, so the root may be on
HDFS, S3 or any other cluster store. One writer per root is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.sources.tables import DERIVED_SCHEMAS, SCHEMAS, Tables, read_derived_table

MARKER = "_COMPLETE"
APPENDED = "__appended"
CHANGED = "__changed"

# Versions of changed rows after which a table is written whole, so that reading doesn't slow down.
FULL_COPY_EVERY = 20


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, base_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_folder = base_folder
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def attempt(self, version: str) -> str | None:
        """The attempt folder a complete version's marker names, else None."""
        folder = self._path(version)
        if not self._fs.exists(folder):
            return None
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(MARKER + "-"):
                return name[len(MARKER) + 1:]
        return None

    def versions(self) -> list[str]:
        """Complete versions, oldest first (versions sort by name)."""
        root = self._path()
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if self.attempt(n) is not None)

    def is_complete(self, version: str) -> bool:
        return self.attempt(version) is not None

    def tables_in(self, version: str) -> list[str]:
        attempt = self.attempt(version)
        if attempt is None:
            return []
        return sorted(
            s.getPath().getName()
            for s in self._fs.listStatus(self._path(version, attempt))
            if s.isDirectory()
        )

    def table_locations(self, name: str, upto: str | None = None) -> tuple[str | None, list[str], list[str]]:
        """(newest full copy or None, folders of rows appended and of rows changed after it, oldest first)."""
        later: dict[str, list[str]] = {APPENDED: [], CHANGED: []}
        full = None
        for version in reversed(self.versions()):
            if upto is not None and version > upto:
                continue
            held = self.tables_in(version)
            folder = f"{self.root}/{version}/{self.attempt(version)}"
            if name in held:
                full = f"{folder}/{name}"
                break
            for kind, found in later.items():
                if name + kind in held:
                    found.append(f"{folder}/{name}{kind}")
        return full, later[APPENDED][::-1], later[CHANGED][::-1]

    def read(self, name: str, upto: str | None = None) -> DataFrame:
        schema = SCHEMAS.get(name) or DERIVED_SCHEMAS.get(name)
        full, appended, changed = self.table_locations(name, upto)

        def parquet(*paths: str) -> DataFrame:
            reader = self.spark.read
            return (reader.schema(schema) if schema is not None else reader).parquet(*paths)

        if full is not None:
            base = parquet(full)
        elif self.base_folder is not None and name in SCHEMAS:
            base = parquet(f"{self.base_folder.rstrip('/')}/{name}.parquet")
        elif name in DERIVED_SCHEMAS:
            base = read_derived_table(self.spark, self.base_folder, name)
        else:
            raise KeyError(name)
        if appended:
            base = base.unionByName(parquet(*appended))
        if changed:
            key = base.columns[0]
            rows = [parquet(path).select(key, F.struct(F.lit(n).alias("n"), F.struct("*").alias("row")).alias("r")) for n, path in enumerate(changed)]
            newest = reduce(DataFrame.unionByName, rows).groupBy(key).agg(F.max_by("r.row", "r.n").alias("row"))
            base = base.join(newest, key, "left_anti").unionByName(newest.select("row.*"))
        return base

    def appended(self, version: str, name: str) -> DataFrame:
        """The rows that the complete ``version`` appended to a table."""
        schema = SCHEMAS.get(name) or DERIVED_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{version}/{self.attempt(version)}/{name}{APPENDED}")

    def tables(self, names: tuple[str, ...] | None = None, upto: str | None = None) -> Tables:
        """The latest complete state as a ``Tables`` bundle (each table read lazily from files)."""
        names = names or tuple(SCHEMAS) + tuple(DERIVED_SCHEMAS)
        return Tables(self.spark, frames={n: self.read(n, upto) for n in names})

    def commit(
        self,
        version: str,
        frames: Mapping[str, DataFrame],
        appends: Mapping[str, DataFrame] | None = None,
        changes: Mapping[str, tuple[DataFrame, DataFrame]] | None = None,
    ) -> bool:
        """Write ``frames`` (full tables) and ``appends`` (new rows only) as ``version``.

        ``changes`` are pairs of the old and the new state of tables whose first column is a key; of these, only
        new and changed rows are written, or now and then the whole table. The version is marked complete last;
        returns False if it already was.
        """
        if self.is_complete(version):
            return False
        attempt = uuid.uuid4().hex
        folders = dict(frames) | {name + APPENDED: df for name, df in (appends or {}).items()}
        for name, (old, new) in (changes or {}).items():
            whole = len(self.table_locations(name)[2]) >= FULL_COPY_EVERY
            folders[name if whole else name + CHANGED] = new if whole else changed_rows(old, new)
        for name, df in folders.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{version}/{attempt}/{name}")
        self._fs.create(self._path(version, f"{MARKER}-{attempt}"), False).close()
        return True


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` has otherwise or not at all, by the key in the first column."""
    key = new.columns[0]
    before = old.select(key, F.struct(*new.columns).alias("_old"))
    same = F.struct(*new.columns).eqNullSafe(F.col("_old"))
    return new.join(before, key, "left").filter(~same).select(*new.columns)


def write_snapshot(t: Tables, root: str, version: str, names: tuple[str, ...]) -> DataFrame:
    """Write the named tables as one new complete version and return their row counts.

    Re-running a version that is complete rewrites nothing; the counts are
    then read from the stored version.
    """
    store = SnapshotStore(t.spark, root)
    store.commit(version, {n: t[n] for n in names})
    counts = [
        store.read(n, upto=version).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)
