"""The customer summary over stand-in sales built from shared order and event tables.

Orders: each order line is a sale of its part's brand by the order's
customer on the order day.  Events: each event is a sale of one unit of its
event type by its user on the event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import pad_customer_text, sale_day
from streakwise.operators import customer_summary
from streakwise.sources.tables import read_table

# The INT range that units must fit in.
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def whole_units(quantity) -> F.Column:
    """A quantity truncated toward zero; NULL when NULL, not finite or outside INT."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    t = F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))
    finite = ~F.isnan(q) & (F.abs(q) != F.lit(float("inf")))
    return F.when(finite & (t >= _INT_MIN) & (t <= _INT_MAX), t.cast("int"))


def order_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines as canonical sales: customer text, order day, brand and whole quantity.

    The part and order dimensions join on their keys; Spark's adaptive
    planner broadcasts whichever side proves small and keeps sort-merge joins
    otherwise.
    """
    lineitem = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    part = read_table(spark, tables_dir, "part").select("p_partkey", "p_brand")
    joined = lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"]).join(
        part, lineitem["l_partkey"] == part["p_partkey"]
    )
    return joined.select(
        F.col("o_custkey").cast("string").alias("customer_id"),
        sale_day("o_orderdate").alias("transaction_date"),
        F.col("p_brand").alias("product"),
        whole_units("l_quantity").alias("units"),
    )


def event_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events as canonical sales: user text, event day, event type, one unit."""
    events = read_table(spark, tables_dir, "events")
    return events.select(
        F.col("user_id").cast("string").alias("customer_id"),
        sale_day("ts").alias("transaction_date"),
        F.col("event_type").alias("product"),
        F.lit(1).alias("units"),
    )


def summary_on_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' favourite brands and longest ordering streaks."""
    return customer_summary(order_sales(spark, tables_dir), pad_customer_text)


def summary_on_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' most frequent event types and longest daily streaks."""
    return customer_summary(event_sales(spark, tables_dir), pad_customer_text)
