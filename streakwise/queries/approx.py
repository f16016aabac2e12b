"""Approximate reports over current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.operators import approx, longest_streaks, purchase_days
from streakwise.queries.sales import _sales
from streakwise.sources.extract import current_sales
from streakwise.sources.tables import read_table


def approx_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per product."""
    sales = _sales(spark, tables_dir).where(F.col("product").isNotNull())
    out = approx.approx_distinct(sales, ["product"], "customer_id", "customers")
    return out.withColumnRenamed("product", "product_sold")


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per sale day."""
    sales = _sales(spark, tables_dir).where(F.col("transaction_date").isNotNull())
    out = approx.approx_distinct(sales, ["transaction_date"], "customer_id", "customers")
    return out.withColumnRenamed("transaction_date", "day")


def approx_units_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per sale for each product."""
    sales = _sales(spark, tables_dir).where(F.col("product").isNotNull())
    out = approx.approx_quantiles(sales, ["product"], "units", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.withColumnRenamed("product", "product_sold")


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products making up at least ``share`` of all current sales, with their counts."""
    current = current_sales(read_table(spark, tables_dir, "tx_extract"))
    return approx.frequent_items(current.select("product_sold"), "product_sold", share)


def approx_streak_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles and the exact maximum of customers' longest streaks."""
    longest = longest_streaks(purchase_days(_sales(spark, tables_dir))).where(
        F.col("customer_id").isNotNull()
    )
    q = F.percentile_approx("longest_streak", [0.5, 0.9, 0.99], approx.QUANTILE_ACCURACY)
    return longest.agg(q.alias("_q"), F.max("longest_streak").alias("max_streak")).select(
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_streak",
    )
