"""Extract rows as a stream: keyed upserts, kept totals and summaries, and daily units.

Extract files landing in a folder are read as a Parquet stream.  Each
micro-batch is folded into kept state with ``foreachBatch``: the keyed sales
table, or the incremental summary state.  Both keep the last batch's label, which
makes a batch replayed after a restart a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise.functions import sale_day
from streakwise.plans.incremental import SummaryState
from streakwise.plans.merge import BatchLog, SalesTable
from streakwise.sources.extract import KEY, current_sales
from streakwise.sources.versions import VersionedTable

# Stored schema of the extract rows.
EXTRACT_SCHEMA = (
    "trans_id BIGINT, cust_id BIGINT, trans_date TIMESTAMP_NTZ, product_sold STRING, "
    "units_sold INT, extracted_at TIMESTAMP_NTZ"
)


def extract_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(stream: DataFrame, fold, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def _label(batch_id: int) -> str:
    return f"{batch_id:012d}"


def upsert_stream(
    spark: SparkSession, landing: str, table: SalesTable, checkpoint: str, max_files=None, available_now=True
) -> StreamingQuery:
    """Upsert streamed extract rows into the keyed sales table.

    A row replaces the stored one only when its ``extracted_at`` is later or
    equal; a batch replayed after a restart merges to the same table.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        done = table.table.label()
        if done is None or done < _label(batch_id):
            table.apply(batch, {"label": _label(batch_id)})

    return _start(extract_stream(spark, landing, max_files), fold, checkpoint, available_now)


def summary_stream(
    spark: SparkSession, landing: str, state: SummaryState, checkpoint: str, max_files=None, available_now=True
) -> StreamingQuery:
    """Fold streamed extract rows into the incremental summary state.

    After each micro-batch the state's totals, purchase days and summary
    reflect the current versions of all sales seen so far.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, _label(batch_id))

    return _start(extract_stream(spark, landing, max_files), fold, checkpoint, available_now)


def daily_active_from_days(days: DataFrame) -> DataFrame:
    """Distinct non-NULL buying customers and sales per day, from kept purchase days."""
    return (
        days.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count("customer_id").alias("customers"), F.sum("sales").alias("sales"))
    )


# Days a sale may reach the extracts after its sale day and still count.
ALLOWED_LATENESS_DAYS = 2


def is_on_time(lateness_days: int = ALLOWED_LATENESS_DAYS) -> Column:
    """Whether a row was extracted before midnight ``lateness_days + 1`` days after its sale day."""
    limit = F.date_add(sale_day("trans_date"), lateness_days + 1).cast("timestamp_ntz")
    return F.col("trans_date").isNotNull() & (F.col("extracted_at") < limit)


def on_time(rows: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """The rows that came on time."""
    return rows.where(is_on_time(lateness_days))


def units_for_days(versions: DataFrame) -> DataFrame:
    """Units and counted sales per (day, product) from one version per sale."""
    return (
        versions.select(sale_day("trans_date").alias("day"), "product_sold", "units_sold")
        .groupBy("day", "product_sold")
        .agg(F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("sales"))
    )


class DailyUnits:
    """Per-day product units from streamed extracts, each day emitted once it is closed.

    On-time rows (see ``on_time``) upsert a keyed table of on-time versions.
    The stream arrives in ``extracted_at`` order, so once a batch reaches
    midnight of the third day after a sale day, no further on-time row for
    that day can come: the day is closed, and its rows are computed from the
    kept versions and written to the output.  A correction can still move a
    sale from a closed day to a later one; the day it leaves is computed anew.
    """

    def __init__(self, spark: SparkSession, path: str, lateness_days: int = ALLOWED_LATENESS_DAYS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.lateness_days = lateness_days
        self.versions = SalesTable(spark, f"{self.path}/versions")
        self.log = BatchLog(spark, f"{self.path}/log")
        self.output = VersionedTable(spark, f"{self.path}/daily")

    def _closed_through(self, seen_until: dt.datetime) -> dt.date:
        return (seen_until - dt.timedelta(days=self.lateness_days + 1)).date()

    def fold(self, batch: DataFrame, label: str) -> None:
        last = self.log.last()
        if last and last[0] >= label:
            return
        left = self._upsert(on_time(batch, self.lateness_days), label)
        seen = batch.agg(F.max("extracted_at")).first()[0]
        previous = dt.date.fromisoformat(last[2]) if last else None
        if seen is not None:
            closed = self._closed_through(seen)
            if previous is not None and closed < previous:
                closed = previous
            self._emit(previous, closed, left)
            self.log.record(label, (last[1] if last else 0) + 1, closed.isoformat())
        elif last:
            self.log.record(label, last[1] + 1, last[2])

    def _upsert(self, fresh: DataFrame, label: str) -> list[str]:
        """Keep the new versions; returns the days that replaced versions were on.

        The days are published with the versions, so a batch repeated after a
        stop still knows them.
        """
        state = self.versions.table.state()
        if state and state["note"] and state["note"]["label"] == label:
            return state["note"]["left"]
        left = []
        if state:
            new = current_sales(fresh).select(KEY, F.col("extracted_at").alias("_new"))
            replaced = self.versions.read_keys(fresh).join(new, KEY).where(F.col("_new") > F.col("extracted_at"))
            left = [str(r[0]) for r in replaced.select(sale_day("trans_date")).distinct().collect()]
        self.versions.apply(fresh, {"label": label, "left": left})
        return left

    def _emit(self, after: dt.date | None, through: dt.date, left: list[str]) -> None:
        """Write the days after ``after`` up to ``through``, and the closed ones among ``left``."""
        again = [d for d in left if after is not None and d <= after.isoformat()]
        if after is not None and through <= after and not again:
            return
        day = sale_day("trans_date")
        pick = day <= F.lit(through)
        if after is not None:
            pick = (pick & (day > F.lit(after))) | day.cast("string").isin(again)
        out = units_for_days(self.versions.read().where(pick)).withColumn("of_day", F.col("day"))
        self.output.write(out.repartition("of_day", "product_sold"), "of_day", emptied=tuple(f"of_day={d}" for d in again))

    def finish(self) -> None:
        """Close every remaining day once the source has ended."""
        last = self.log.last()
        if last is None:
            return
        self._emit(dt.date.fromisoformat(last[2]), dt.date.max, [])
        self.log.record(last[0] + "~end", last[1] + 1, dt.date.max.isoformat())

    def read(self) -> DataFrame:
        if not self.output.exists():
            return self.spark.createDataFrame([], "day date, product_sold string, units bigint, sales bigint")
        return self.output.read().select("day", "product_sold", "units", "sales")


def daily_units_stream(
    spark: SparkSession, landing: str, daily: DailyUnits, checkpoint: str, max_files=None, available_now=True
) -> StreamingQuery:
    """Stream extract rows into ``daily``, emitting each sale day once it closes."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        daily.fold(batch, _label(batch_id))

    return _start(extract_stream(spark, landing, max_files), fold, checkpoint, available_now)

