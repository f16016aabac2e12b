"""Reports for any period, answered from stored summaries of the sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from streakwise.functions import sale_day
from streakwise.plans import periods as stored
from streakwise.session import fresh_folder
from streakwise.sources.extract import current_sales
from streakwise.sources.tables import read_table

PERIODS = (
    (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
    (dt.date(2024, 11, 15), dt.date(2025, 2, 14)),
    (dt.date(2024, 1, 1), dt.date(2025, 12, 31)),
)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_sales(read_table(spark, tables_dir, "tx_extract"))
    return current.select("cust_id", "product_sold", sale_day("trans_date").alias("day"))


def longest_streak_in_any_period(spark: SparkSession, tables_dir: str, periods=PERIODS) -> DataFrame:
    """Each customer's longest purchase streak within each period."""
    store = stored.streak_summaries(spark, fresh_folder(spark, "streaks"), "cust_id")
    stored.store_streaks(store, _sales(spark, tables_dir))
    return stored.longest_streaks_in(store, periods)


def distinct_customers_any_period(spark: SparkSession, tables_dir: str, periods=PERIODS) -> DataFrame:
    """About how many different customers bought each product in each period."""
    store = stored.customer_sketches(spark, fresh_folder(spark, "customers"), "product_sold")
    stored.store_customers(store, _sales(spark, tables_dir), "cust_id")
    return stored.distinct_customers_in(store, periods)
