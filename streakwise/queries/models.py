"""Learned reports over current sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import sale_day
from streakwise.models.next_day import train_and_score
from streakwise.models.recommend import recommend_products
from streakwise.models.sequences import product_sequences as frequent_sequences
from streakwise.operators import product_totals
from streakwise.queries.sales import _sales, _to_extract_names, _with_day
from streakwise.sources.extract import KEY, VERSION, current_sales
from streakwise.sources.tables import read_table


def next_day_purchase_model(
    spark: SparkSession, tables_dir: str, cutoff: dt.date | str = "2025-10-01"
) -> DataFrame:
    """Probability that each customer seen before ``cutoff`` buys on ``cutoff``."""
    # Without the columns that don't matter here, less is shuffled to find the current sales.
    versions = read_table(spark, tables_dir, "tx_extract").select(KEY, VERSION, "cust_id", "trans_date")
    days = (
        current_sales(versions)
        .select(F.col("cust_id").alias("customer_id"), sale_day("trans_date").alias("day"))
        .where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    return _to_extract_names(train_and_score(spark, days, cutoff))


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products per customer that it has not bought, best first."""
    totals = _to_extract_names(product_totals(_sales(spark, tables_dir)))
    return recommend_products(totals, k)


def product_sequences(spark: SparkSession, tables_dir: str, one_in: int = 5) -> DataFrame:
    """Sequences of products that at least one in ``one_in`` customers buy one after another over days."""
    return frequent_sequences(_with_day(spark, tables_dir), one_in)
