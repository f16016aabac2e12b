"""Parquet tables whose changes are published in one step, so a stopped write loses nothing.

A table is made of parts, each a folder of Parquet files.  New parts are written
beside the old ones; only when all are complete does one small file, made
under another name and renamed, say which folders the table now consists of.
A job stopped at any moment leaves the table as it was before.  Replaced
folders stay until the owner removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS = "rows"


class Published:
    """What is stored under ``path``, as one small numbered file after another says.

    Two writers can't publish the same number: the later one fails, and so does one
    whose rows rest on a state that has been replaced since it was read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._versions = self._at(f"{self.path}/_versions")
        self._fs = self._versions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._seen: int | None = None

    def _at(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _names(self, path) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _latest(self) -> str | None:
        return max((n for n in self._names(self._versions) if n.endswith(".json")), default=None)

    def state(self) -> dict | None:
        """The published state with its ``number``; None before the first write."""
        latest = self._latest()
        if latest is None:
            return None
        stream = self._fs.open(self._at(f"{self.path}/_versions/{latest}"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            return json.loads(text) | {"number": int(latest.removesuffix(".json"))}
        finally:
            stream.close()

    def exists(self) -> bool:
        return self._latest() is not None

    def label(self) -> str | None:
        """The ``label`` in the published note: the last batch that was written, if batches are labelled."""
        return ((self.state() or {}).get("note") or {}).get("label")

    def _replaced(self) -> dict | None:
        """The state that a write replaces; it must be the one that was read last, if any was."""
        before = self.state()
        if self._seen is not None and (before or {}).get("number") != self._seen:
            raise RuntimeError(f"another writer changed {self.path} after it was read")
        return before

    def _publish(self, state: dict) -> None:
        """Publish the state as ``state["number"]``: the number of the one that it follows, plus one."""
        number = state["number"]
        target = self._at(f"{self.path}/_versions/{number:012d}.json")
        draft = self._at(f"{self.path}/_versions/{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(state), "utf-8"))
        stream.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another writer published version {number} of {self.path}")
        self._seen = None


class VersionedTable(Published):
    """A table made of named parts: its state has ``parts`` (name to folder), ``schema`` and ``note``."""

    def write(
        self, df: DataFrame, part_col: str | None = None, replace_all: bool = False, emptied: tuple[str, ...] = (),
        note: dict | None = None, options: dict[str, str] | None = None,
    ) -> None:
        """Write rows and publish them.

        With ``part_col`` each of its values is a part (``part_col=value``) that
        replaces the part of that name; without it the rows are added as a part
        of their own.  ``replace_all`` drops all earlier parts and ``emptied`` the named ones.
        ``note`` is published with the rows; without one the earlier note stays.
        ``options`` go to the Parquet writer.
        """
        replaces = bool(part_col or replace_all or emptied)
        before = (self._replaced() if replaces else self.state()) or {"parts": {}, "number": 0}
        folder = f"data-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(part_col) if part_col else df.write
        writer.options(**(options or {})).parquet(f"{self.path}/{folder}")
        if not replaces:  # added rows rest on nothing, so they follow whatever is there by now
            before = self.state() or before
        parts = {} if replace_all else {k: v for k, v in before["parts"].items() if k not in emptied}
        if part_col:
            written = (n for n in self._names(self._at(f"{self.path}/{folder}")) if n.startswith(f"{part_col}="))
            parts |= {n: f"{folder}/{n}" for n in written}
        else:
            parts[f"{ROWS}={folder}"] = folder
        schema = StructType([f for f in df.schema.fields if f.name != part_col])
        note = note or before.get("note")
        self._publish({"number": before["number"] + 1, "parts": parts, "schema": schema.jsonValue(), "note": note})

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """All rows, or those of the named parts, without the part column."""
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"no table at {self.path}")
        self._seen = state["number"]
        schema = StructType.fromJson(state["schema"])
        folders = [f"{self.path}/{v}" for k, v in state["parts"].items() if parts is None or k in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)
