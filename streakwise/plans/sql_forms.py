"""The two customer metrics and the summary as Spark SQL statements.

The statements read a view of current sales with the extract's column names
(``cust_id``, ``trans_date``, ``product_sold``, ``units_sold``), passed in as
a DataFrame, and take an optional ``:cust_id`` parameter that selects one
customer (NULL selects all).  Only that customer's rows are aggregated, but the
current sales are worked out for all customers first, because a correction may
move a sale from one customer to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Favourite products: every product with the customer's greatest total.
FAVOURITE_PRODUCT_SQL = """
WITH sales AS (
  SELECT * FROM {sales} WHERE :cust_id IS NULL OR cust_id = :cust_id
),
totals AS (
  SELECT cust_id, product_sold, sum(units_sold) AS total_units
  FROM sales GROUP BY cust_id, product_sold
),
ranked AS (
  SELECT cust_id, product_sold,
         dense_rank() OVER (PARTITION BY cust_id ORDER BY total_units DESC NULLS LAST) AS rnk
  FROM totals
)
SELECT cust_id, product_sold AS favourite_product FROM ranked WHERE rnk = 1
"""

# Longest streak: distinct days, run key = day offset - row number, longest run.
LONGEST_STREAK_SQL = """
WITH sales AS (
  SELECT * FROM {sales} WHERE :cust_id IS NULL OR cust_id = :cust_id
),
days AS (
  SELECT DISTINCT cust_id, to_date(trans_date) AS day FROM sales
),
keyed AS (
  SELECT cust_id, day,
         datediff(day, DATE'1990-01-01')
           - row_number() OVER (PARTITION BY cust_id ORDER BY day NULLS FIRST) AS run_key
  FROM days
),
runs AS (
  SELECT cust_id, run_key, count(*) AS days FROM keyed GROUP BY cust_id, run_key
)
SELECT cust_id, max(days) AS longest_streak FROM runs GROUP BY cust_id
"""

# The summary: favourites full-joined with streaks, ids printed seven wide.
CUSTOMER_SUMMARY_SQL = """
SELECT lpad(CAST(k AS STRING), 7, '0') AS customer_id,
       favourite_product, longest_streak
FROM (
  SELECT coalesce(f.cust_id, s.cust_id) AS k, f.favourite_product, s.longest_streak
  FROM {favourites} f FULL OUTER JOIN {streaks} s ON f.cust_id = s.cust_id
)
"""


def favourite_product_sql(spark: SparkSession, sales: DataFrame, cust_id: int | None = None) -> DataFrame:
    return spark.sql(FAVOURITE_PRODUCT_SQL, args={"cust_id": cust_id}, sales=sales)


def longest_streak_sql(spark: SparkSession, sales: DataFrame, cust_id: int | None = None) -> DataFrame:
    return spark.sql(LONGEST_STREAK_SQL, args={"cust_id": cust_id}, sales=sales)


def customer_summary_sql(spark: SparkSession, sales: DataFrame, cust_id: int | None = None) -> DataFrame:
    """The customer summary from SQL text over a view of current sales."""
    return spark.sql(
        CUSTOMER_SUMMARY_SQL,
        favourites=favourite_product_sql(spark, sales, cust_id),
        streaks=longest_streak_sql(spark, sales, cust_id),
    )
