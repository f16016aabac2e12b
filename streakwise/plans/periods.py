"""Answers for any period from stored summaries of days, without rereading the sales.

Each key (a customer, a product) has a small summary for every day, every 8 days,
every 64 and every 512 days, as far as it has sales in them.  Summaries merge: a
block's comes from the 8 blocks below it.  A period is covered by few blocks, at most
14 per level below the top, and its answer is the merge of theirs.

Two summaries are kept this way: a customer's purchase streaks (first, last and
longest run), and a sketch of the customers who bought a product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.session import shared_folder
from streakwise.sources.versions import VersionedTable

FAN_OUT = 8
LEVELS = 4
#: Accuracy of the customer sketches: a standard error of about 1.6%.
SKETCH_BITS = 12
EPOCH = dt.date(1970, 1, 1)

Period = tuple[dt.date, dt.date]


def cover(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    """The fewest blocks, as (level, number), that together hold exactly the days of a period."""
    day, end, blocks = (first - EPOCH).days, (last - EPOCH).days, []
    while day <= end:
        level = max(n for n in range(LEVELS) if day % FAN_OUT**n == 0 and day + FAN_OUT**n - 1 <= end)
        blocks.append((level, day // FAN_OUT**level))
        day += FAN_OUT**level
    return blocks


class PeriodSummaries:
    """Summaries of days and blocks of days under ``path``.

    ``key`` names the column that has summaries, and ``merge`` is the aggregate that
    makes one ``summary`` out of several.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, merge: Callable[[Column], Column]):
        self.spark, self.key, self.merge = spark, key, merge
        self.table = VersionedTable(spark, path)

    def write(self, days: DataFrame) -> None:
        """Replace the stored summaries; ``days`` has the key, ``day`` and ``summary``, once per key and day."""
        shared_folder(self.spark)
        level = days.select(self.key, F.lit(0).alias("level"), F.unix_date("day").alias("block"), "summary").checkpoint()
        levels = level
        for number in range(1, LEVELS):
            block = F.floor(F.col("block") / FAN_OUT).cast("int").alias("block")
            level = level.groupBy(self.key, F.lit(number).alias("level"), block).agg(self.merge(F.col("summary")).alias("summary"))
            level = level.checkpoint()
            levels = levels.unionByName(level)
        # Rows of neighbouring days lie together, so a period reads only their row groups.
        ordered = levels.withColumn("stored", F.col("level")).repartitionByRange("level", "block", self.key)
        self.table.write(ordered.sortWithinPartitions("level", "block"), "stored", replace_all=True)

    def answer(self, periods: Iterable[Period]) -> DataFrame:
        """The merged summary per period and key, for keys with a day in the period."""
        rows = [(*p, *block) for p in dict.fromkeys(periods) for block in cover(*p)]
        wanted = self.spark.createDataFrame(rows, "period_start date, period_end date, level int, block int")
        near = F.lit(False)
        for level in range(LEVELS):
            blocks = [r[3] for r in rows if r[2] == level]
            if blocks:
                near |= (F.col("level") == level) & F.col("block").between(min(blocks), max(blocks))
        met = self.table.read().where(near).join(wanted, ["level", "block"])
        return met.groupBy("period_start", "period_end", self.key).agg(self.merge(F.col("summary")).alias("summary"))


def _run(first: Column, last: Column, longest: Column, opening: Column, closing: Column) -> Column:
    """Purchase streaks of some days: the first run ends on ``opening``, the last begins on ``closing``."""
    return F.struct(
        first.alias("first"), last.alias("last"), opening.alias("opening"), closing.alias("closing"), longest.alias("longest")
    )


def merge_streaks(summary: Column) -> Column:
    """Streaks of several blocks as one: runs that meet at a border are joined."""

    def join(done: Column, more: Column) -> Column:
        meet = done["last"] + 1 == more["first"]
        joined = F.when(meet, more["opening"] - done["closing"] + 1).otherwise(F.lit(0))
        return F.when(done["first"].isNull(), more).otherwise(
            _run(
                done["first"],
                more["last"],
                F.greatest(done["longest"], more["longest"], joined),
                F.when(meet & (done["opening"] == done["last"]), more["opening"]).otherwise(done["opening"]),
                F.when(meet & (more["closing"] == more["first"]), done["closing"]).otherwise(more["closing"]),
            )
        )

    nothing = F.lit(None).cast("int")
    return F.aggregate(F.sort_array(F.collect_list(summary)), _run(*[nothing] * 5), join)


def streak_summaries(spark: SparkSession, path: str, customer: str = "customer_id") -> PeriodSummaries:
    """Stored purchase streaks of every customer."""
    return PeriodSummaries(spark, path, customer, merge_streaks)


def store_streaks(store: PeriodSummaries, days: DataFrame) -> None:
    """Store the purchase days (the customer and ``day``); repeated and NULL days don't matter."""
    day = F.unix_date("day")
    days = days.where(F.col("day").isNotNull()).select(store.key, "day").distinct()
    store.write(days.select(store.key, "day", _run(day, day, F.lit(1), day, day).alias("summary")))


def longest_streaks_in(store: PeriodSummaries, periods: Iterable[Period]) -> DataFrame:
    """Each customer's longest streak within each period, cut at the period's edges."""
    longest = F.col("summary.longest").cast("long").alias("longest_streak")
    return store.answer(periods).select("period_start", "period_end", store.key, longest)


def customer_sketches(spark: SparkSession, path: str, product: str = "product") -> PeriodSummaries:
    """Stored sketches of every product's customers."""
    return PeriodSummaries(spark, path, product, F.hll_union_agg)


def store_customers(store: PeriodSummaries, sales: DataFrame, customer: str = "customer_id") -> None:
    """Store who bought a product on which ``day``; sales with a NULL in any of the three don't count."""
    known = sales.select(store.key, "day", customer).dropna()
    store.write(known.groupBy(store.key, "day").agg(F.hll_sketch_agg(customer, SKETCH_BITS).alias("summary")))


def distinct_customers_in(store: PeriodSummaries, periods: Iterable[Period]) -> DataFrame:
    """About how many different customers bought each product in each period."""
    customers = F.hll_sketch_estimate("summary").alias("customers")
    return store.answer(periods).select("period_start", "period_end", store.key, customers)
