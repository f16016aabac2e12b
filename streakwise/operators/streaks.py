"""Purchase days, streak runs and longest streaks per customer.

A run of consecutive days is found without any self-join: over a customer's
distinct days in date order, the day offset and the row number both rise by
one inside a run, so ``day_offset - day_number`` (the run key) is constant
within a run and jumps at every gap.  Distinct days bound a customer's rows
by the calendar, so the per-customer window stays small even for a customer
that owns a large share of all sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER = "customer_id"
DAY = "transaction_date"

# Day offsets count whole days from this anchor; any anchor gives the same runs.
DAY_ANCHOR = "1990-01-01"


def _keys(by):
    return list(by) if by else [CUSTOMER]


def purchase_days(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct (customer_id, day) pairs with the number of sales that day.

    A NULL day is one value of its own per customer.
    """
    return sales.groupBy(*_keys(by), F.col(DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("sales")
    )


def day_numbers(days: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Number each customer's distinct days and derive the run key.

    ``day_number`` counts from 1 in date order with a NULL day first;
    ``day_offset`` is whole days from 1990-01-01; ``run_key`` is their
    difference and is NULL for a NULL day.
    """
    w = Window.partitionBy(*_keys(by)).orderBy(F.asc_nulls_first("day"))
    offset = F.datediff(F.col("day"), F.lit(DAY_ANCHOR).cast("date"))
    return (
        days.select(*_keys(by), "day")
        .withColumn("day_number", F.row_number().over(w))
        .withColumn("day_offset", offset)
        .withColumn("run_key", F.col("day_offset") - F.col("day_number"))
    )


def streak_runs(days: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per maximal run of consecutive days: run_start, run_end, days.

    A customer's NULL day forms one extra run with NULL bounds and length 1.
    """
    return (
        day_numbers(days, by)
        .groupBy(*_keys(by), "run_key")
        .agg(
            F.min("day").alias("run_start"),
            F.max("day").alias("run_end"),
            F.count(F.lit(1)).alias("days"),
        )
        .drop("run_key")
    )


def longest_streaks(days: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Longest run of consecutive purchase days per customer."""
    return streak_runs(days, by).groupBy(*_keys(by)).agg(F.max("days").alias("longest_streak"))


def current_streaks(days: DataFrame, on_day) -> DataFrame:
    """For customers with a purchase on ``on_day``, the run length ending that day.

    ``on_day`` is a date or a ``YYYY-MM-DD`` text.  Days after it are ignored,
    so the run that holds ``on_day`` is cut there.
    """
    target = F.lit(on_day).cast("date")
    return (
        streak_runs(days.where(F.col("day").isNotNull() & (F.col("day") <= target)))
        .where(F.col("run_end") == target)
        .select(CUSTOMER, F.col("days").alias("current_streak"))
    )
