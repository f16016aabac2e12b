"""Stable placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose
size is a prime number.  The shards take turns claiming their next free slot, so
they own equally many slots (one more or less), and adding or removing a
shard moves few documents between the others.  A document's slot is a hash of
its key.  The table has a fixed number of rows, so it is broadcast, and
placing a document is one lookup.

Null keys hash to one slot like any other value; rows that repeat a key share its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.llm.text import column, with_results

#: Slots in the table: a prime, and at least a hundred times the number of shards.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, and at least one and at most one a slot")
    preferences = []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        first, step = (int.from_bytes(digest[i : i + 8], "little") for i in (0, 8))
        preferences.append((first % slots, step % (slots - 1) + 1))
    owners, turns, free = [-1] * slots, [0] * len(shards), slots
    while True:
        for shard, (first, step) in enumerate(preferences):
            slot = (first + turns[shard] * step) % slots
            while owners[slot] >= 0:
                turns[shard] += 1
                slot = (first + turns[shard] * step) % slots
            owners[slot] = shard
            turns[shard] += 1
            free -= 1
            if not free:
                return owners


def assign_shards(df: DataFrame, shards: Sequence[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Append ``slot`` and ``shard`` (the shard's name) to every row."""
    table = df.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards, slots))], "__slot int, __shard string"
    )
    slot = F.pmod(F.xxhash64(column(key_col)), F.lit(slots)).cast("int")
    placed = df.withColumn("__at", slot).join(F.broadcast(table), F.col("__at") == F.col("__slot"))
    found = F.struct(F.col("__slot").alias("slot"), F.col("__shard").alias("shard"))
    return with_results(placed, found, ["slot", "shard"]).drop("__at", "__slot", "__shard")


def write_shards(df: DataFrame, shards: Sequence[str], path: str, key_col: str = "doc_id") -> None:
    """Write one Parquet folder per shard; several tasks write to each, so none holds a whole shard."""
    assign_shards(df, shards, key_col).drop("slot").write.partitionBy("shard").parquet(path)
