"""Parquet tables whose changes become visible together: the storage of the raw, vault and mart layers.

Every write adds a folder of files and never touches earlier ones. What a table
consists of stands in the warehouse's newest state file::

    <root>/<table>/load=<id>/part-*.parquet                     one write
    <root>/<table>/load=<id>/start_date=2024-01-03/part-*       one write, by day
    <root>/_state/000000012.json                                the folders of all tables

A write by itself is published at once. Writes inside ``with store.run():`` are
published together when the block ends, so readers see the state before or after a
whole run and never a mixture; a run that breaks off leaves no trace but unused
folders. No write removes files: old folders stay until an operator prunes them.
One writer at a time is assumed; a second one that publishes the same state fails.
"""

from __future__ import annotations

import contextlib
import json
import os
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_STATE = "_state"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Files:
    """Minimal file-system access through Hadoop, so any cluster store works."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = getattr(spark, "_jvm", None)

    def _fs(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def names(self, path: str, folders: bool) -> list[str]:
        """Names of the folders, or else the files, in ``path``; none if it doesn't exist."""
        if self._jvm is None:
            base = _strip(path)
            found = os.listdir(base) if os.path.isdir(base) else []
            return sorted(n for n in found if os.path.isdir(os.path.join(base, n)) == folders)
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() == folders)

    def create(self, path: str, text: str) -> None:
        """Write a new file; fails if it exists."""
        if self._jvm is None:
            os.makedirs(os.path.dirname(_strip(path)), exist_ok=True)
            with open(_strip(path), "x", encoding="utf-8") as fh:
                fh.write(text)
            return
        fs, p = self._fs(path)
        out = fs.create(p, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read(self, path: str) -> str:
        if self._jvm is None:
            with open(_strip(path), encoding="utf-8") as fh:
                return fh.read()
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


def _strip(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def partition_name(column: str, value) -> str:
    """The folder in which Spark puts the rows with ``value``, a date, number or plain text."""
    return f"{column}={_NULL_PARTITION if value is None else value}"


class Warehouse:
    """A set of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark)
        self._lock = threading.RLock()
        self._unpublished: dict | None = None
        self._read_back = True

    # --- what the warehouse holds

    def _published(self) -> tuple[int, dict]:
        """Number and content of the newest state file that is complete."""
        for name in reversed(self._files.names(f"{self.root}/{_STATE}", folders=False)):
            if name.endswith(".json"):
                try:
                    return int(name[:-5]), json.loads(self._files.read(f"{self.root}/{_STATE}/{name}"))
                except json.JSONDecodeError:
                    continue  # being written, or left by a writer that broke off
        return 0, {"tables": {}, "marks": {}}

    def _publish(self, changes: dict) -> None:
        _, state = self._published()
        for kind, changed in changes.items():
            state[kind].update(changed)
        used = [int(n[:-5]) for n in self._files.names(f"{self.root}/{_STATE}", folders=False) if n.endswith(".json")]
        self._files.create(f"{self.root}/{_STATE}/{max(used, default=0) + 1:09d}.json", json.dumps(state))

    def _change(self, kind: str, name: str, value) -> None:
        with self._lock:
            if self._unpublished is None:
                self._publish({kind: {name: value}})
            else:
                self._unpublished[kind][name] = value

    def _current(self, kind: str, name: str):
        with self._lock:
            if self._unpublished is not None and name in self._unpublished[kind]:
                return self._unpublished[kind][name]
        return self._published()[1][kind].get(name)

    @contextlib.contextmanager
    def run(self, read_back: bool = True) -> Iterator[Warehouse]:
        """Publish all writes of the block together at its end; none, if it fails.

        Reads through this object see the writes at once. A block inside another joins it.
        Without ``read_back``, ``append`` returns nothing and works like ``add``.
        """
        with self._lock:
            outer = self._unpublished is None
            if outer:
                self._unpublished = {"tables": {}, "marks": {}}
                self._read_back = read_back
        try:
            yield self
            if outer and any(self._unpublished.values()):
                self._publish(self._unpublished)
        finally:
            if outer:
                self._unpublished = None
                self._read_back = True

    def mark(self, name: str, value) -> None:
        """Remember a small value, such as the last batch of a stream, together with the run's tables."""
        self._change("marks", name, value)

    def marked(self, name: str):
        return self._current("marks", name)

    # --- reading

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._current("tables", name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The current state of a table, or None when it was never written."""
        entry = self._current("tables", name)
        return None if entry is None else self._read(name, entry)

    def _read(self, name: str, entry: dict) -> DataFrame:
        schema, base = StructType.fromJson(entry["schema"]), self.table_dir(name)
        folders = []
        for load, parts in entry["loads"].items():
            folders += [f"{base}/{load}"] if parts is None else [f"{base}/{load}/{part}" for part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        if entry["by"] is None:
            return self.spark.read.schema(schema).parquet(*folders)
        # Folders of several writes share the table's folder as their base, which makes ``load`` a column too.
        whole = StructType([*schema.fields, StructField("load", StringType())])
        return self.spark.read.schema(whole).option("basePath", base).parquet(*folders).select(*schema.names)

    def folders(self, name: str) -> list[str]:
        """The folders that hold a table's rows; none if it is empty or was never written."""
        entry = self._current("tables", name)
        return [] if entry is None else list(entry["loads"])

    # --- writing

    def _write(self, name: str, df: DataFrame, by: str | None, dealt: bool = False) -> tuple[str, list[str] | None]:
        """Write a new folder; returns its name and, for a table parted by a column, its parts.

        Hash keys make up most of the larger tables. Zstandard halves their hex digits, which Snappy leaves as they are.
        """
        load = f"load={uuid.uuid4().hex}"
        path = f"{self.table_dir(name)}/{load}"
        if by is None:
            df.write.parquet(path, compression="zstd")
            return load, None
        # Rows of a part meet in few tasks, so that it gets few files.
        (df if dealt else df.hint("rebalance", by)).write.partitionBy(by).parquet(path, compression="zstd")
        return load, [part for part in self._files.names(path, folders=True) if part.startswith(f"{by}=")]

    def _keep(self, name: str, schema: StructType, by: str | None, loads: dict) -> None:
        fields = [StructField(f.name, f.dataType) for f in schema]
        if by is not None:  # readers get a parting column last
            fields.sort(key=lambda f: f.name == by)
        self._change("tables", name, {"schema": StructType(fields).jsonValue(), "by": by, "loads": loads})

    def overwrite(self, name: str, df: DataFrame, by: str | None = None, dealt: bool = False) -> DataFrame:
        """Write ``df`` as the table's whole new content, parted by column ``by`` if given; return the table.

        ``dealt``, here and in other writes: each part's rows are in few partitions already and needn't be shuffled.
        """
        load, parts = self._write(name, df, by, dealt)
        self._keep(name, df.schema, by, {} if parts == [] else {load: None})
        return self.read(name)

    def append(self, name: str, df: DataFrame, by: str | None = None, dealt: bool = False) -> DataFrame | None:
        """Add the rows of ``df`` to a table, creating it (parted by ``by``) if needed; return the table."""
        self.add(name, df, by, dealt)
        return self.read(name) if self._read_back else None

    def add(self, name: str, df: DataFrame, by: str | None = None, dealt: bool = False) -> None:
        """Append without returning the table.

        Spark lists all files of a table that it is to read. Streams, which write a
        table many times over, save that with every batch.
        """
        entry = self._current("tables", name)
        schema, by, loads = (df.schema, by, {}) if entry is None else (StructType.fromJson(entry["schema"]), entry["by"], entry["loads"])
        load, parts = self._write(name, df.select(*schema.names), by, dealt)
        self._keep(name, schema, by, loads if parts == [] else {**loads, load: None})

    def append_missing(self, name: str, df: DataFrame) -> DataFrame:
        """Append the rows of ``df`` that the table doesn't hold yet, repeats counted."""
        current = self.read(name)
        return self.append(name, df if current is None else df.select(*current.columns).exceptAll(current))

    def empty(self, name: str) -> None:
        """Let a table have no rows."""
        self._change("tables", name, {**self._current("tables", name), "loads": {}})

    def replace_parts(self, name: str, df: DataFrame, values: list) -> DataFrame:
        """Let ``df`` take the place of the parts with the given values of the parting column.

        The files of all other parts stay as they are. A value without rows in ``df`` loses its part.
        """
        entry = self._current("tables", name)
        by, base = entry["by"], self.table_dir(name)
        schema = StructType.fromJson(entry["schema"])
        gone = {partition_name(by, value) for value in values}
        loads = {}
        for load, parts in entry["loads"].items():
            there = parts if parts is not None else [p for p in self._files.names(f"{base}/{load}", folders=True) if p.startswith(f"{by}=")]
            left = [part for part in there if part not in gone]
            if left:
                loads[load] = parts if len(left) == len(there) else left
        load, written = self._write(name, df.select(*schema.names), by)
        if not set(written) <= gone:
            raise ValueError(f"rows outside the replaced parts: {sorted(set(written) - gone)[:5]}")
        self._keep(name, schema, by, {**loads, load: None} if written else loads)
        return self.read(name)

    def compact(self, name: str, target_files: int | None = None) -> DataFrame:
        """Rewrite a table with fewer, larger files.

        Incremental loads add a few small files per run; compacting now and
        then keeps scans of long-lived vault tables efficient. Without
        ``target_files`` the file count is left to Spark's adaptive
        coalescing of the rewrite.
        """
        entry = self._current("tables", name)
        if entry is None:
            raise ValueError(f"no table {name!r}")
        current = self._read(name, entry)
        return self.overwrite(name, current.coalesce(target_files) if target_files else current, entry["by"])
