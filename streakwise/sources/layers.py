"""Tables kept as layers of small additions, so that a job writes only what it adds.

Every ``add`` puts one more layer on each named table and publishes all of them in
one step.  A table's content is what its layers give together: signed amounts that
add up, versions of which the latest counts, or plain rows.  When ``fan_in`` layers of
one level lie on top of each other, they are merged into one of the next level, so
a row is rewritten once per level and a table of n additions has about
``fan_in * log(n)`` layers.  Folders of merged layers stay until the owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streakwise.sources.versions import Published


class Layer(NamedTuple):
    """A written layer that is not published yet: its folder, and its rows as read from there."""

    folder: str
    rows: DataFrame


class LayeredTables(Published):
    """Tables under ``path``; ``merges`` says for each how its layers become one.

    ``parts`` names for some tables the column that their folders are split by, so
    that a filter on it reads few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merges: dict[str, Callable[[DataFrame], DataFrame]],
        parts: dict[str, str] | None = None,
        fan_in: int = 8,
    ):
        super().__init__(spark, path)
        self.merges, self.parts, self.fan_in = merges, parts or {}, fan_in

    def _read(self, name: str, table: dict) -> DataFrame:
        schema, folders = StructType.fromJson(table["schema"]), [f"{self.path}/{x['folder']}" for x in table["layers"]]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/{name}").parquet(*folders)
        return rows.select(*schema.names)

    def read(self, name: str) -> DataFrame | None:
        """The rows of all layers of a table, one after another; None before the first addition."""
        state = self.state()
        if state is None or name not in state["tables"]:
            return None
        self._seen = state["number"]
        return self._read(name, state["tables"][name])

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}/layer=v{uuid.uuid4().hex}"
        by = self.parts.get(name)
        (rows.write.partitionBy(by) if by else rows.write).parquet(f"{self.path}/{folder}")
        return folder

    def write(self, name: str, rows: DataFrame) -> Layer:
        """Write a layer for a later ``add``, so that rows used before it are worked out once."""
        folder = self._write(name, rows)
        return Layer(folder, self._read(name, {"schema": rows.schema.jsonValue(), "layers": [{"folder": folder}]}))

    def add(self, rows: dict[str, DataFrame | Layer], label: str) -> None:
        """Add a layer to each named table, and publish them all with the batch's label."""
        before = self._replaced() or {"number": 0, "tables": {}}
        tables = dict(before["tables"])
        for name, added in rows.items():
            layers = tables[name]["layers"] if name in tables else []
            written = added if isinstance(added, Layer) else Layer(self._write(name, added), added)
            layer = {"folder": written.folder, "level": 0}
            tables[name] = {"layers": [*layers, layer], "schema": written.rows.schema.jsonValue()}
        self._publish({"number": before["number"] + 1, "tables": tables, "note": {"label": label}})
        self._merge()

    def _merge(self) -> None:
        before = self.state()
        tables, merged = dict(before["tables"]), False
        for name, table in tables.items():
            layers = table["layers"]
            while len(layers) >= self.fan_in and len({x["level"] for x in layers[-self.fan_in :]}) == 1:
                top = layers[-self.fan_in :]
                rows = self.merges[name](self._read(name, table | {"layers": top}))
                layers = [*layers[: -self.fan_in], {"folder": self._write(name, rows), "level": top[0]["level"] + 1}]
                merged = True
            tables[name] = table | {"layers": layers}
        if merged:
            self._publish(before | {"number": before["number"] + 1, "tables": tables})
