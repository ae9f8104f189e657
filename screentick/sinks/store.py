"""A folder of named Parquet tables with atomic replacement.

Every write goes to a new version folder ``<root>/<table>/v-<time>-<id>``. A
version counts once its description ``_table.json`` is there, which is written
last and under another name first. Readers take the newest complete version: they
see the old table or the new one, never a half-written one, and a job that stopped
mid-write leaves a version that is simply ignored.

The description holds the table's columns, its number of rows (taken from
the files' footers) and the folders that its rows lie in. So a new version can
add a column without writing data, or rewrite only the files that hold changed rows
and take all others over from older versions.

Rows that repeat many times can be stored once, with their number in the column
``_repeats``; reading gives each as often as that.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
local disk, HDFS or object stores.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPEATS = "_repeats"

_DESCRIPTION = "_table.json"
_MARKER = "_SUCCESS"
_FILE = "_stored_in"


def count_stored(df: DataFrame) -> int:
    """Number of rows of a Parquet scan, from the files' footers; only ``_repeats`` has to be read."""
    if REPEATS not in df.columns:
        return df.count()
    return df.agg(F.sum(REPEATS)).first()[0] or 0


def repeated(df: DataFrame) -> DataFrame:
    """Each row as often as its column ``_repeats`` says, without that column."""
    if REPEATS not in df.columns:
        return df
    copies = F.sequence(F.lit(1), F.col(REPEATS).cast("int"))
    return df.where(F.col(REPEATS) > 0).withColumn(REPEATS, F.explode(copies)).drop(REPEATS)


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: list[str] = []  # version folders that this object has written

    # -- layout -------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        """Paths of all complete versions, the oldest first."""
        d = self._Path(self._table_dir(name))
        if not self._fs.exists(d):
            return []
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(d) if s.isDirectory())
        paths = [f"{self._table_dir(name)}/{n}" for n in names if n.startswith("v-")]
        return [p for p in paths if self._fs.exists(self._Path(f"{p}/{_DESCRIPTION}"))]

    def current_path(self, name: str) -> str | None:
        """Path of the newest complete version of ``name``, or None."""
        return next(reversed(self._versions(name)), None)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def tables(self) -> list[str]:
        """Names of all tables with a complete version."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root) if s.isDirectory()]
        return sorted(n for n in names if not n.startswith((".", "_")) and self.exists(n))

    # -- descriptions -------------------------------------------------------
    def _describe(self, path: str, schema: T.StructType, rows: int, parts: list[dict]) -> None:
        """Complete the version at ``path``."""
        text = json.dumps({"rows": rows, "parts": parts, "schema": schema.jsonValue()})
        unfinished = self._Path(f"{path}/{_DESCRIPTION}.tmp")
        out = self._fs.create(unfinished, True)
        out.write(bytearray(text.encode()))
        out.close()
        self._fs.rename(unfinished, self._Path(f"{path}/{_DESCRIPTION}"))

    def _description(self, path: str) -> dict:
        stream = self._fs.open(self._Path(f"{path}/{_DESCRIPTION}"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _current(self, name: str) -> dict:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self._description(path)

    # -- reads --------------------------------------------------------------
    def _stored(self, name: str, version: dict, *, with_file: bool = False) -> DataFrame:
        """The rows as they are stored; ``with_file`` adds the file that each lies in."""
        schema = T.StructType.fromJson(version["schema"])
        frames = []
        for part in version["parts"]:
            rows = self.spark.read.schema(schema).parquet(f"{self._table_dir(name)}/{part['folder']}")
            if part["without"]:  # left out before anything is read
                rows = rows.where(~F.col("_metadata.file_name").isin(part["without"]))
            if with_file:
                rows = rows.select("*", F.concat(F.lit(f"{part['folder']}/"), "_metadata.file_name").alias(_FILE))
            frames.append(rows)
        return reduce(DataFrame.unionByName, frames)

    def read(self, name: str) -> DataFrame:
        return repeated(self.read_packed(name))

    def read_packed(self, name: str) -> DataFrame:
        """The rows as they are stored: repeated ones once, if the table has a column ``_repeats``."""
        return self._stored(name, self._current(name))

    def rows(self, name: str) -> int:
        """The number of rows, noted when they were written."""
        return self._current(name)["rows"]

    def sample(self, name: str, size: int) -> DataFrame:
        """The first ``size`` rows in order of all columns."""
        stored = self._stored(name, self._current(name))
        keys = [F.col(f"`{f.name}`").asc_nulls_last() for f in stored.schema if not isinstance(f.dataType, T.MapType)]
        return repeated(stored.orderBy(*keys).limit(size)).limit(size)

    # -- writes -------------------------------------------------------------
    def new_version_path(self, name: str) -> str:
        stamp = f"{time.time_ns():020d}"
        return f"{self._table_dir(name)}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def _new_version(self, name: str) -> tuple[str, str]:
        """A new version's path, and the folder of its data as descriptions name it."""
        path = self.new_version_path(name)
        self._made.append(path)
        return path, f"{path.rpartition('/')[2]}/data"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return the stored table."""
        path, data = self._new_version(name)
        df.write.parquet(f"{path}/data")
        written = self.spark.read.schema(df.schema).parquet(f"{path}/data")
        self._describe(path, df.schema, count_stored(written), [{"folder": data, "without": []}])
        return repeated(written)

    def add_column(self, name: str, column: str, dtype: T.DataType) -> bool:
        """Add a nullable last column unless the table has it; no data is written. Tells whether it was new."""
        version = self._current(name)
        schema = T.StructType.fromJson(version["schema"])
        if column in schema.fieldNames():
            return False
        at = next((i for i, f in enumerate(schema) if f.name == REPEATS), len(schema))
        fields = [*schema.fields[:at], T.StructField(column, dtype), *schema.fields[at:]]
        path, _ = self._new_version(name)
        self._fs.mkdirs(self._Path(path))
        self._describe(path, T.StructType(fields), version["rows"], version["parts"])
        return True

    def rewrite(
        self, name: str, affected: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Apply ``change`` to the files that hold ``affected`` rows; returns how many those are.

        ``affected`` filters rows, and ``change`` must leave all others as they
        are. Files without an affected row belong to the new version unread.
        """
        version = self._current(name)
        rows = self._stored(name, version, with_file=True)
        # Spark keeps the list of a table's files as well.
        files = [r[0] for r in affected(rows).select(_FILE).distinct().collect()]
        if files:
            self._revise(name, version, files, change)
        return len(files)

    def replace_where(self, name: str, condition: Column, rows: DataFrame) -> None:
        """Put ``rows`` in the place of those that ``condition`` holds for; files without such rows stay."""
        version = self._current(name)
        found = self._stored(name, version, with_file=True).where(condition).select(_FILE).distinct().collect()
        stays = ~F.coalesce(condition, F.lit(False))
        self._revise(name, version, [r[0] for r in found], lambda old: old.where(stays).unionByName(rows))

    def _revise(self, name: str, version: dict, files: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
        """A new version in which ``change`` of their rows replaces ``files``."""
        rows = self._stored(name, version, with_file=True)
        old = rows.where(F.col(_FILE).isin(files)).drop(_FILE)
        schema = T.StructType.fromJson(version["schema"])
        path, data = self._new_version(name)
        change(old).select(schema.fieldNames()).write.parquet(f"{path}/data")
        written = self.spark.read.schema(schema).parquet(f"{path}/data")
        parts = []
        for part in version["parts"]:
            gone = [f.rpartition("/")[2] for f in files if f.rpartition("/")[0] == part["folder"]]
            parts.append({"folder": part["folder"], "without": part["without"] + gone})
        count = version["rows"] - count_stored(old) + count_stored(written)
        self._describe(path, schema, count, [*parts, {"folder": data, "without": []}])

    def create_if_absent(self, df: DataFrame, name: str) -> tuple[DataFrame, bool]:
        """Write ``df`` only when ``name`` has no complete version.

        Returns the stored table and whether it was just built.
        """
        if self.exists(name):
            return self.read(name), False
        return self.replace(df, name), True

    def create_empty(self, schema: T.StructType, name: str) -> tuple[DataFrame, bool]:
        """Create ``name`` with ``schema`` and no rows unless it exists."""
        return self.create_if_absent(self.spark.createDataFrame([], schema), name)

    # -- outdated versions ----------------------------------------------------
    def outdated(self, name: str, min_age: float = 0) -> list[str]:
        """Version folders that no longer serve anyone, the oldest first.

        The newest complete version stays, as do those younger than ``min_age``
        seconds, whose readers may not have finished, and all folders that these
        take rows from.
        """
        d = self._Path(self._table_dir(name))
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(d) if s.getPath().getName().startswith("v-"))
        complete = [p.rpartition("/")[2] for p in self._versions(name)]
        since = time.time_ns() - int(min_age * 1e9)
        kept = {n for n in names if int(n.split("-")[1]) > since} | set(complete[-1:])
        for version in kept & set(complete):
            parts = self._description(f"{self._table_dir(name)}/{version}")["parts"]
            kept |= {part["folder"].split("/")[0] for part in parts}
        return [f"{self._table_dir(name)}/{n}" for n in names if n not in kept]

    def clean_up(self, min_age: float = 0) -> DataFrame:
        """Remove outdated versions that this object wrote itself; one row per outdated version.

        Those of earlier runs are only reported, for whoever owns the folder to remove.
        """
        found = []
        for name in self.tables():
            for path in self.outdated(name, min_age):
                size = self._fs.getContentSummary(self._Path(path)).getLength()
                mine = path in self._made
                if mine:
                    self._fs.delete(self._Path(path), True)
                    self._made.remove(path)
                found.append((name, path.rpartition("/")[2], size, mine))
        return self.spark.createDataFrame(found, "Table_Name string, Version string, Bytes bigint, Removed boolean")

    # -- append-only tables ---------------------------------------------------
    def _batches(self, name: str) -> list[str]:
        d = self._Path(self._table_dir(name))
        if not self._fs.exists(d):
            return []
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(d) if s.isDirectory())
        return [
            f"{self._table_dir(name)}/{n}" for n in names
            if n.startswith("b-") and self._fs.exists(self._Path(f"{self._table_dir(name)}/{n}/{_MARKER}"))
        ]

    def append(self, df: DataFrame, name: str) -> None:
        """Add ``df`` as one committed batch of append-only table ``name``.

        A batch is visible only once its write has committed, so a stopped
        append leaves nothing behind that readers would see.
        """
        stamp = f"{time.time_ns():020d}"
        df.write.parquet(f"{self._table_dir(name)}/b-{stamp}-{uuid.uuid4().hex[:8]}")

    def read_batches(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """All committed batches of append-only table ``name``, or None."""
        paths = self._batches(name)
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)
