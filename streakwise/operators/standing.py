"""Each sale with what was known about its customer just before it.

The longest streak before a sale comes from the customer's purchase days, joined to the
sales by customer and day.  The favourite product before a sale can change back and
forth, as returns subtract, so it is followed in time order: sales are shuffled by
customer, sorted by time and read as a stream that holds one customer's product totals.

A customer with more than ``part_sales`` sales is followed in parts of one day each, so a
wholesale account doesn't end up in one task.  Each part opens with the totals
from before that day.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions import sale_day
from streakwise.session import shared_folder

COLUMNS = ["trans_id", "cust_id", "trans_date", "product_sold", "units_sold"]
PART_SALES = 1_000_000


def standing_by_day(sales: DataFrame, part_sales: int) -> DataFrame:
    """Per customer and purchase day: the longest streak before the day and with it, and the part it belongs to."""
    days = sales.groupBy("cust_id", "day").agg(F.min("trans_date").alias("opened"), F.count(F.lit(1)).alias("sales"))
    by_day = Window.partitionBy("cust_id").orderBy("day")
    days = days.withColumn("run", F.unix_date("day") - F.row_number().over(by_day))
    days = days.withColumn("length", F.row_number().over(Window.partitionBy("cust_id", "run").orderBy("day")))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    many = F.sum("sales").over(Window.partitionBy("cust_id")) > part_sales
    days = days.withColumn("with_day", F.max("length").over(so_far)).withColumn("part", F.when(many, F.col("day")))
    return days.select("cust_id", "day", "opened", "with_day", F.lag("with_day").over(by_day).alias("before_day"), "part")


def opening_totals(sales: DataFrame, days: DataFrame) -> DataFrame:
    """For each part of a customer, its totals of all products from before that day."""
    parts = days.where("part IS NOT NULL").groupBy("cust_id").agg(F.array_sort(F.collect_list("day")).alias("days"))
    many = sales.join(parts, "cust_id", "left_semi")
    daily = many.groupBy("cust_id", "product_sold", "day").agg(F.sum("units_sold").alias("units"))
    in_time = Window.partitionBy("cust_id", "product_sold").orderBy("day")
    running = daily.select(
        "cust_id", "product_sold", "day",
        F.sum("units").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("units_sold"),
        F.lead("day").over(in_time).alias("until"),
    )
    # A total stands from the day after it was reached up to the product's next day.
    first = F.array_position("days", F.col("day")) + 1
    last = F.coalesce(F.array_position("days", F.col("until")), F.size("days").cast("long"))
    held = F.slice("days", first.cast("int"), (last - first + 1).cast("int"))
    return running.join(parts, "cust_id").select("cust_id", "product_sold", "units_sold", F.explode(held).alias("part"))


def _rank(product: str | None, total: int | None) -> tuple:
    """Orders products from the favourite down: most units, then the first by text; NULLs last."""
    return total is None, -(total or 0), product is None, product or ""


def follow_favourites(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the favourite before each sale to sales sorted by customer, part and time; opening totals are left out."""
    owner, now, totals, pending, best = None, None, {}, {}, None
    for batch in batches:
        names = ("cust_id", "part", "trans_date", "opening", "product_sold", "units_sold")
        columns = [batch.column(n) for n in names]
        columns[1], columns[2] = columns[1].cast(pa.int32()), columns[2].cast(pa.int64())
        favourites = []
        for customer, part, at, opening, product, units in zip(*(c.to_pylist() for c in columns), strict=True):
            if (customer, part) != owner:
                owner, now, totals, pending, best = (customer, part), None, {}, {}, None
            if at != now:  # sales at the same time don't see each other
                best, pending, now = _add(totals, pending, best), {}, at
            if opening:
                best = _add(totals, {product: units}, best)
            else:
                favourites.append(best[-1] if best else None)
                pending[product] = _sum(pending.get(product), units)
        kept = batch.filter(pc.invert(batch.column("opening")))
        kept = kept.select([*COLUMNS, "streak_before"])
        columns = [*kept.columns, pa.array(favourites, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "favourite_before"])


def _sum(known: int | None, more: int | None) -> int | None:
    return known if more is None else (known or 0) + more


def _add(totals: dict, changes: dict, best: tuple | None) -> tuple | None:
    """Add units to the totals; returns the favourite's rank and name."""
    for product, units in changes.items():
        totals[product] = total = _sum(totals.get(product), units)
        rank = (*_rank(product, total), product)
        if best is None or rank[:-1] < best[:-1]:
            best = rank
        elif best[-1] == product and rank[:-1] > best[:-1]:  # the favourite fell back: look at all again
            best = min(((*_rank(p, t), p) for p, t in totals.items()), key=lambda r: r[:-1])
    return best


def with_standing(sales: DataFrame, part_sales: int = PART_SALES) -> DataFrame:
    """Every sale with ``favourite_before`` and ``streak_before``, from the customer's sales at earlier times.

    Both are NULL for a customer's first sales and for sales without a customer or a time,
    which count for no one.
    """
    shared_folder(sales.sparkSession)
    sales = sales.select(*COLUMNS)
    counts = F.col("cust_id").isNotNull() & F.col("trans_date").isNotNull()
    known = sales.where(counts).withColumn("day", sale_day("trans_date"))
    days = standing_by_day(known, part_sales).checkpoint()
    streak = F.when(F.col("trans_date") > F.col("opened"), F.col("with_day")).otherwise(F.col("before_day"))
    rows = known.join(days, ["cust_id", "day"]).select(
        *COLUMNS[:-1], F.col("units_sold").cast("long").alias("units_sold"), "part",
        streak.cast("long").alias("streak_before"), F.lit(False).alias("opening"),
    )
    if not days.where("part IS NOT NULL").isEmpty():
        midnight = F.col("part").cast("timestamp_ntz").alias("trans_date")
        opening = opening_totals(known, days).select("*", midnight, F.lit(True).alias("opening"))
        rows = rows.unionByName(opening, allowMissingColumns=True)
    ordered = rows.repartition("cust_id", "part").sortWithinPartitions("cust_id", "part", "trans_date", F.desc("opening"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    result = ", ".join([*(f"{c} {types[c]}" for c in [*COLUMNS, "streak_before"]), "favourite_before string"])
    followed = ordered.mapInArrow(follow_favourites, result)
    others = sales.where(~counts)
    both = followed.withColumn("units_sold", F.col("units_sold").cast(sales.schema["units_sold"].dataType))
    return both.unionByName(others, allowMissingColumns=True).select(*COLUMNS, "favourite_before", "streak_before")
