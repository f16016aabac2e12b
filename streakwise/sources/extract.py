"""Nightly extracts of the store database's sales table.

An extract row is one version of a sale.  The table is cumulative history:
a sale changed in the source comes again in a later extract, and some rows
are delivered twice.  The *current* state of the sales table is each sale's
latest extracted version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.functions import sale_day

KEY = "trans_id"
VERSION = "extracted_at"


def current_sales(extract: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per sale key: the row with the latest version time.

    Rows sharing key and version are identical copies, so the pick is unique.
    The latest row is chosen with one ``max_by`` over a struct of the other
    columns: a single shuffle on the key, and because the struct keeps every
    column, every consumer of the result shares the same exchange.
    """
    rest = [c for c in extract.columns if c != key]
    latest = F.max_by(F.struct(*rest), F.col(version))
    return extract.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*")


def _day_after(day) -> Column:
    return F.date_add(F.lit(day).cast("date") if not isinstance(day, Column) else day, 1)


def extract_as_of(extract: DataFrame, as_of: dt.date | str | None, stamp: str = VERSION) -> DataFrame:
    """Rows stamped before the start of the day after ``as_of``.

    ``None`` keeps every row.  The comparison is on the stored column, so the
    filter is pushed into the Parquet scan.
    """
    if as_of is None:
        return extract
    return extract.where(F.col(stamp) < _day_after(as_of).cast("timestamp_ntz"))


def canonical_sales(current: DataFrame) -> DataFrame:
    """Current extract rows in the canonical sales shape.

    customer_id = cust_id, transaction_date = calendar date of trans_date,
    product = product_sold, units = units_sold.
    """
    return current.select(
        F.col("cust_id").alias("customer_id"),
        sale_day("trans_date").alias("transaction_date"),
        F.col("product_sold").alias("product"),
        F.col("units_sold").alias("units"),
    )


def resends(extract: DataFrame) -> DataFrame:
    """(trans_id, extracted_at) pairs delivered more than once, with their count."""
    return (
        extract.groupBy(KEY, VERSION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > F.lit(1))
    )


def corrections(extract: DataFrame) -> DataFrame:
    """Sales with more than one distinct extract time: first and latest values.

    One aggregation per sale: ``min_by``/``max_by`` pick the first and latest
    versions' units and product alongside the counts.
    """
    first = F.min_by(F.struct("units_sold", "product_sold"), F.col(VERSION))
    last = F.max_by(F.struct("units_sold", "product_sold"), F.col(VERSION))
    return (
        extract.groupBy(KEY)
        .agg(
            F.count_distinct(VERSION).alias("versions"),
            F.min(VERSION).alias("first_extracted_at"),
            F.max(VERSION).alias("last_extracted_at"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .where(F.col("versions") > F.lit(1))
        .select(
            KEY,
            "versions",
            "first_extracted_at",
            "last_extracted_at",
            F.col("_first.units_sold").alias("first_units"),
            F.col("_last.units_sold").alias("last_units"),
            F.col("_first.product_sold").alias("first_product"),
            F.col("_last.product_sold").alias("last_product"),
        )
    )


def late_sales(extract: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Sales whose first extract came more than ``min_lag_days`` after the sale day.

    The sale day comes from the current version and the first extract day
    from the earliest version; both come out of one aggregation per sale.
    """
    current_row = F.max_by(F.col("trans_date"), F.col(VERSION))
    return (
        extract.groupBy(KEY)
        .agg(current_row.alias("_ts"), F.min(VERSION).alias("_first"))
        .select(
            KEY,
            sale_day("_ts").alias("sale_day"),
            sale_day("_first").alias("first_extract_day"),
        )
        .withColumn("lag_days", F.datediff("first_extract_day", "sale_day"))
        .where(F.col("sale_day").isNotNull() & (F.col("lag_days") > F.lit(min_lag_days)))
    )


def nightly_deliveries(extract: DataFrame) -> DataFrame:
    """What each night's extract delivered, with an alert for missing or unusual nights.

    One row per calendar day from the first to the last extract.  ``alert`` is set
    when nothing came, or when less than half or more than twice the mean of the
    seven days before came; the first seven days have no mean to compare with.
    """
    missing = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in extract.columns])
    versions = extract.groupBy(KEY, VERSION).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(missing.cast("long")).alias("_incomplete")
    )
    sales = versions.groupBy(KEY, sale_day(VERSION).alias("extract_day")).agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_rows") - 1).alias("_copies"),
        F.sum("_incomplete").alias("_incomplete"),
    )
    is_new = F.col("extract_day") == F.min("extract_day").over(Window.partitionBy(KEY))
    nights = sales.withColumn("_new", is_new.cast("long")).groupBy("extract_day").agg(
        F.sum("_rows").alias("rows_read"),
        F.sum("_copies").alias("copies"),
        F.sum("_new").alias("new_sales"),
        F.sum(1 - F.col("_new")).alias("changed_sales"),
        F.sum("_incomplete").alias("incomplete_rows"),
    )
    # One row per calendar day from here on.
    bounds = nights.agg(F.min("extract_day").alias("_first"), F.max("extract_day").alias("_last"))
    calendar = bounds.select("_first", F.explode(F.sequence("_first", "_last")).alias("extract_day"))
    following = F.explode(F.sequence(F.date_add("extract_day", 1), F.date_add("extract_day", 7)))
    week_before = (
        nights.select(following.alias("extract_day"), "rows_read")
        .groupBy("extract_day")
        .agg(F.sum("rows_read").alias("_week"))
    )
    days = calendar.join(nights, "extract_day", "left").join(week_before, "extract_day", "left")
    counts = ["rows_read", "copies", "new_sales", "changed_sales", "incomplete_rows"]
    days = days.fillna(0, [*counts, "_week"])
    unusual = (F.col("rows_read") * 14 < F.col("_week")) | (F.col("rows_read") * 7 > F.col("_week") * 2)
    has_week = F.datediff("extract_day", "_first") >= 7
    return days.select("extract_day", *counts, ((F.col("rows_read") == 0) | (has_week & unusual)).alias("alert"))
