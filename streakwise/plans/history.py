"""The customer summary and its history, kept up to date night by night.

State, as layers of small additions (``streakwise.sources.layers``):

* ``sales``   — sale versions as they came, to know what a correction replaces;
* ``totals``  — signed changes of units and sales per (customer, product);
* ``days``    — signed changes of the number of sales per (customer, day);
* ``history`` — summary rows with the night they came (+1) or went (-1).

A night's extract rows become signed changes: a sale's new version adds itself and
takes its earlier version away.  For the customers they touch, totals and days from
before the night and the changes of the night give the summary rows before and after;
the difference goes into the history.  So a night writes only what it changes.

Several nights can be taken in together, after an outage say: the summary is worked out
for every one of them, and the history is the same as after one night at a time.  All
four additions are published in one step with the last night's date, so a stopped run
leaves nothing behind and a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.functions import pad_customer_number
from streakwise.plans.backfill import (
    CUSTOMER,
    changes_of_both,
    signed_events,
    state_changes,
    summaries_after_changes,
    summed,
    version_intervals,
)
from streakwise.session import shared_folder
from streakwise.sources.extract import KEY, VERSION, extract_as_of
from streakwise.sources.layers import LayeredTables

BUCKET = "bucket"
ROW = [CUSTOMER, "favourite_product", "longest_streak"]
#: Stands for "still in the summary" in the summaries after each change.
_OPEN_END = dt.date(9999, 12, 31)


def signed_sums(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge layers of signed changes; keys whose changes cancel out drop out."""

    def merge(layers: DataFrame) -> DataFrame:
        rows = summed(layers, keys)
        changed = [F.col(c) != 0 for c in rows.columns if c not in keys]
        anything = changed[0]
        for c in changed[1:]:
            anything |= c
        return rows.where(anything)

    return merge


class SummaryHistory:
    """State and history under ``path``; take in extracts with ``apply``.

    ``bucket_width`` is the number of sale ids that one folder of sale versions covers; a
    night reads only the folders of its own sales.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        print_id: Callable[[Column], Column] = pad_customer_number,
        bucket_width: int = 1_000_000,
        fan_in: int = 8,
    ):
        self.spark, self.print_id, self.bucket_width = spark, print_id, bucket_width
        merges = {
            "sales": lambda layers: layers,  # the latest version is picked when they are read
            "totals": signed_sums([CUSTOMER, "product"]),
            "days": signed_sums([CUSTOMER, "day"]),
            "history": lambda layers: layers.repartition(F.xxhash64(*ROW)),
        }
        self.state = LayeredTables(spark, path, merges, {"sales": BUCKET}, fan_in)

    def last_night(self) -> dt.date | None:
        """The last night that was taken in."""
        label = self.state.label()
        return dt.date.fromisoformat(label) if label else None

    def apply(self, extract: DataFrame, through: dt.date) -> None:
        """Take in the extract rows of all nights after the last one, up to ``through``."""
        last = self.last_night()
        if last is not None and through <= last:
            return
        shared_folder(self.spark)
        new = extract_as_of(extract, through)
        if last is not None:
            new = new.where(F.col(VERSION) >= F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
        bucket = F.floor(F.col(KEY) / self.bucket_width).cast("long")
        batch = new.withColumn(BUCKET, bucket)
        events = self._events(batch, last).checkpoint()
        totals, days = state_changes(events)
        rows = summaries_after_changes(
            changes_of_both(self._with_earlier(totals, "totals", last), self._with_earlier(days, "days", last))
        )
        added = {
            "sales": batch,
            "totals": self.state.merges["totals"](totals.drop("at")),
            "days": self.state.merges["days"](days.drop("at")),
            "history": self._moves(rows, last),
        }
        self.state.add(added, through.isoformat())

    def _events(self, batch: DataFrame, last: dt.date | None) -> DataFrame:
        """Signed changes of the batch's nights: versions that came and versions they replaced."""
        stored = self.state.read("sales")
        if stored is None:
            return signed_events(version_intervals(batch))
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        earlier = stored.where(F.col(BUCKET).isin(touched)).join(batch.select(KEY), KEY, "left_semi")
        return signed_events(version_intervals(batch.unionByName(earlier))).where(F.col("at") > F.lit(last))

    def _with_earlier(self, changes: DataFrame, name: str, last: dt.date | None) -> DataFrame:
        """The changes, and what the touched customers had before them as a change on the last night."""
        stored = self.state.read(name)
        if stored is None:
            return changes
        touched = changes.select(F.col(CUSTOMER).alias("_c")).distinct()
        earlier = stored.join(touched, stored[CUSTOMER].eqNullSafe(touched["_c"]), "left_semi")
        return changes.unionByName(earlier.withColumn("at", F.lit(last)))

    def _moves(self, rows: DataFrame, last: dt.date | None) -> DataFrame:
        """Rows that came into the summary (+1) or left it (-1), with the night.

        A row that holds on from one change to the next leaves and comes on the same
        day, which cancels out.
        """
        came = rows.select(*ROW, F.col("k").alias("at"), F.lit(1).alias("moved"))
        went = rows.where(F.col("next_k") < F.lit(_OPEN_END)).select(*ROW, F.col("next_k").alias("at"), F.lit(-1).alias("moved"))
        moves = summed(came.unionByName(went), [*ROW, "at"]).where(F.col("moved") != 0)
        return moves if last is None else moves.where(F.col("at") > F.lit(last))

    def _printed(self, rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(self.print_id(F.col(CUSTOMER)).alias(CUSTOMER), *ROW[1:], *more)

    def _moved(self) -> DataFrame:
        moved = self.state.read("history")
        if moved is None:
            raise FileNotFoundError(f"no night was taken in at {self.state.path}")
        return moved

    def history(self) -> DataFrame:
        """Every summary row with the nights it held: ``valid_from``, and ``valid_to`` (exclusive, NULL while it holds)."""
        w = Window.partitionBy(*ROW).orderBy("at")
        spans = self._moved().select(*ROW, "moved", F.col("at").alias("valid_from"), F.lead("at").over(w).alias("valid_to"))
        return self._printed(spans.where("moved > 0"), "valid_from", "valid_to")

    def summary(self) -> DataFrame:
        """The summary after the last night."""
        return self._printed(summed(self._moved().drop("at"), ROW).where("moved > 0"))
