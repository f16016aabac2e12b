"""Alerts for long purchase streaks that have just ended, from the stream of extract rows.

A sale day counts if its row is extracted within ``lateness_days`` days; later rows
change nothing.  So a streak is over for certain once the stream has passed the
last moment at which the day after it could still have been reported.  Only streaks
that are still open are kept from batch to batch: those of the last few days.  The newest
row of any customer moves the clock, and with it the alerts of customers without new
rows fall due.  A batch's alerts and the open streaks are published in one step with the
batch's label, so a restarted stream neither loses nor repeats any.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakwise.functions import sale_day
from streakwise.sources.versions import VersionedTable
from streakwise.streaming.extract_stream import ALLOWED_LATENESS_DAYS, _label, _start, extract_stream, is_on_time

ALERTS = "cust_id bigint, streak_start date, streak_end date, days bigint, alert_day date"
RUNS = "array<struct<streak_start: int, streak_end: int>>"
PART, OPEN = "part", "open"


def join_days(runs: list[tuple[int, int]], days: Iterable[int]) -> list[tuple[int, int]]:
    """Runs of consecutive days (first, last) after more days were added."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted([*runs, *((d, d) for d in days)]):
        if joined and start <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def follow_streaks(
    streaks: VersionedTable, batch: DataFrame, label: str, least_days: int = 5, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> None:
    """Add a batch to the open streaks, and keep those of at least ``least_days`` days that are over as alerts.

    Batches come in ``extracted_at`` order with rising labels; a repeated one changes nothing.
    """
    note = (streaks.state() or {}).get("note")
    newest = batch.agg(F.max(sale_day("extracted_at"))).first()[0]
    if newest is None or (note and label <= note["label"]):
        return
    clock = max(newest, dt.date.fromisoformat(note["clock"])) if note else newest

    day = F.unix_date(sale_day("trans_date")).alias("day")
    none = F.lit(None).cast("struct<streak_start: int, streak_end: int>").alias("run")
    marked = batch.where(F.col("cust_id").isNotNull() & is_on_time(lateness_days)).select("cust_id", day, none)
    if note:
        run = F.struct("streak_start", "streak_end").alias("run")
        still = streaks.read({f"{PART}={OPEN}"}).select("cust_id", F.lit(None).cast("int").alias("day"), run)
        marked = marked.union(still)
    # A customer's days are a set before they are shuffled, however many sales it has.
    sets = marked.groupBy("cust_id").agg(F.collect_set("run").alias("runs"), F.collect_set("day").alias("days"))
    joined = F.udf(lambda runs, days: join_days(runs, days), RUNS)
    runs = sets.select("cust_id", F.inline(joined("runs", "days")))

    wait = lateness_days + 2  # the day after the streak, and the days its rows may take
    is_open = F.date_add(F.date_from_unix_date("streak_end"), wait) > F.lit(clock)
    kept = runs.where(is_open | (F.col("streak_end") - F.col("streak_start") + 1 >= least_days))
    parts = kept.withColumn(PART, F.when(is_open, OPEN).otherwise(f"over-{label}"))
    streaks.write(parts, PART, emptied=(f"{PART}={OPEN}",), note={"label": label, "clock": clock.isoformat()})


def alert_stream(
    spark: SparkSession, landing: str, alerts: str, checkpoint: str, max_files=None, available_now=True, least_days: int = 5
) -> StreamingQuery:
    """Watch extract files in ``landing`` and add alerts to the table at ``alerts``."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        follow_streaks(VersionedTable(spark, alerts), batch, _label(batch_id), least_days)

    return _start(extract_stream(spark, landing, max_files), fold, checkpoint, available_now)


def read_alerts(spark: SparkSession, alerts: str, lateness_days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    """All alerts raised so far."""
    table = VersionedTable(spark, alerts)
    state = table.state()
    if state is None:
        return spark.createDataFrame([], ALERTS)
    start, end = F.date_from_unix_date("streak_start"), F.date_from_unix_date("streak_end")
    return table.read({p for p in state["parts"] if p != f"{PART}={OPEN}"}).select(
        "cust_id",
        start.alias("streak_start"),
        end.alias("streak_end"),
        (F.datediff(end, start) + 1).cast("bigint").alias("days"),
        F.date_add(end, lateness_days + 2).alias("alert_day"),
    )
