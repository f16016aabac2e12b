"""The keyed sales table: every sale's current version, kept up to date from extracts.

The table is stored as Parquet in parts by key range (``bucket`` =
``trans_id`` div ``bucket_width``).  Sale ids rise with sale time, so a
night's extract touches the newest ranges plus the few older ranges of late
and corrected sales; applying it rewrites only those ranges:

1. the extract rows are reduced to the latest version per key;
2. the touched ranges are read and merged with the new versions, keeping per
   key the latest ``extracted_at``;
3. the merged ranges are written beside the old ones and published in one step.

The merge is idempotent: an exact resend or a batch applied twice changes
nothing, so a failed night is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import sale_day
from streakwise.sources.extract import KEY, VERSION, current_sales
from streakwise.sources.versions import VersionedTable

BUCKET = "bucket"
# Tasks that share the writing of one key range.
FILES_PER_BUCKET = 4


class SalesTable:
    """Current sales keyed by ``trans_id``, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, bucket_width: int = 1_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_width = bucket_width
        self.table = VersionedTable(spark, f"{self.path}/data")

    def exists(self) -> bool:
        return self.table.exists()

    def bucket_of(self, key) -> F.Column:
        return F.floor(F.col(key) / F.lit(self.bucket_width)).cast("long")

    def read(self) -> DataFrame:
        return self.table.read()

    def _touched(self, keys: DataFrame) -> set[str]:
        """Names of the parts that hold some keys; a night touches few."""
        return {f"{BUCKET}={r[0]}" for r in keys.select(self.bucket_of(KEY)).distinct().collect()}

    def read_keys(self, keys: DataFrame) -> DataFrame | None:
        """Stored rows whose key appears in ``keys`` (a frame with ``trans_id``)."""
        if not self.exists():
            return None
        return self.table.read(self._touched(keys)).join(keys.select(KEY).distinct(), KEY, "left_semi")

    def apply(self, batch: DataFrame, note: dict | None = None) -> None:
        """Upsert a batch of extract rows, keeping each key's latest version.

        ``note`` is published together with the rows.
        """
        merged = current_sales(batch)
        if self.exists():
            merged = current_sales(self.table.read(self._touched(batch)).unionByName(merged))
        self._write(merged, note=note)

    def _write(self, rows: DataFrame, emptied: tuple[str, ...] = (), note: dict | None = None) -> None:
        share = F.pmod(F.xxhash64(KEY), F.lit(FILES_PER_BUCKET))
        rows = rows.withColumn(BUCKET, self.bucket_of(KEY)).repartition(BUCKET, share)
        self.table.write(rows, BUCKET, emptied=emptied, note=note)

    def remove(self, removals: DataFrame, removed_at: str = "removed_at") -> None:
        """Drop the sales that were removed at or after their stored version's extract.

        A sale extracted again after its removal was entered again and stays.
        Apply removals after the extracts they belong to; repeated removals and
        removals of unknown sales change nothing.
        """
        if not self.exists():
            return
        touched = self._touched(removals)
        last = removals.groupBy(KEY).agg(F.max(removed_at).alias("_removed"))
        stored = self.table.read(touched).join(last, KEY, "left")
        kept = stored.where(F.col("_removed").isNull() | (F.col("_removed") < F.col(VERSION))).drop("_removed")
        self._write(kept, emptied=tuple(touched))


class BatchLog:
    """Durable record of applied batches: one small Parquet row per step."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def record(self, batch: str, generation: int, phase: str) -> None:
        row = [(batch, generation, phase)]
        self.spark.createDataFrame(row, "batch string, generation long, phase string").coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def last(self) -> tuple[str, int, str] | None:
        """The most recent record (by generation, completed phase last), or None."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        if not p.getFileSystem(conf).exists(p):
            return None
        rows = (
            self.spark.read.parquet(self.path)
            .orderBy(F.desc("generation"), F.desc(F.col("phase") == F.lit("done")))
            .limit(1)
            .collect()
        )
        return tuple(rows[0]) if rows else None


def extract_days(extract: DataFrame, first_day, last_day=None) -> DataFrame:
    """Extract rows whose ``extracted_at`` falls on the days ``first_day`` .. ``last_day``."""
    last_day = last_day or first_day
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    return extract.where((F.col(VERSION) >= start) & (F.col(VERSION) < end))


def extract_day_list(extract: DataFrame) -> list:
    """The calendar days of ``extracted_at``, ascending (one small aggregate)."""
    days = extract.select(sale_day(VERSION).alias("d")).distinct().orderBy("d")
    return [r[0] for r in days.collect()]


def apply_batches(table: SalesTable, extract: DataFrame, batches: list[tuple]) -> DataFrame:
    """Apply extract batches in order, skipping those already applied.

    A batch is a ``(first_day, last_day)`` range of extract days: one night
    is a range of one day; a catch-up after downtime may take several nights
    in one pass, which gives the same table because the merge keeps the
    latest version per key whatever the grouping.  The last day is published
    together with the merged rows, so a restart resumes after the last
    completed batch.
    """
    done = table.table.label()
    for first, last in batches:
        if done is None or str(last) > done:
            table.apply(extract_days(extract, first, last), {"label": str(last)})
    return table.read()
