"""Reports over the current state of the sales table, built from its extracts.

"Current sales" are each sale's latest extracted version.  Every report
starts from the same ``current_sales`` aggregate, so when several reports
share one plan Spark computes that exchange once and reuses it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import pad_customer_number, sale_day
from streakwise.operators import (
    current_streaks,
    customer_summary as summary_of,
    day_numbers,
    favourite_first,
    favourite_products,
    longest_streaks,
    product_ranks,
    product_totals,
    purchase_days,
    sales_with_totals,
    streak_runs,
    top_k_products,
    top_streaks as top_streak_rows,
)
from streakwise.operators import reports
from streakwise.operators.product_trends import next_purchase_times, sales_shifts
from streakwise.operators.standing import with_standing
from streakwise.sources.extract import (
    canonical_sales,
    corrections,
    current_sales,
    late_sales as late_sale_rows,
    nightly_deliveries,
    resends,
)
from streakwise.sources.tables import read_table


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tx_extract")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_sales(current_sales(_extract(spark, tables_dir)))


def _with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_sales(_extract(spark, tables_dir)).withColumn("day", sale_day("trans_date"))


def _to_extract_names(df: DataFrame) -> DataFrame:
    names = {"customer_id": "cust_id", "product": "product_sold"}
    return df.withColumnsRenamed({k: v for k, v in names.items() if k in df.columns})


def extract_current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's latest extracted version, all columns as stored."""
    extract = _extract(spark, tables_dir)
    return current_sales(extract).select(*extract.columns)


def favourite_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with the customer's greatest total units; ties give several rows."""
    fav = favourite_products(product_totals(_sales(spark, tables_dir)))
    return _to_extract_names(fav).select("cust_id", "favourite_product")


def longest_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive calendar days with a purchase, per customer."""
    return _to_extract_names(longest_streaks(purchase_days(_sales(spark, tables_dir))))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourite products and longest streak per customer, with seven-digit ids."""
    return summary_of(_sales(spark, tables_dir), pad_customer_number)


def favourite_product_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One favourite per customer: the smallest product text among tied winners."""
    return _to_extract_names(favourite_first(product_totals(_sales(spark, tables_dir))))


def customer_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units and number of sales per customer and product."""
    return _to_extract_names(product_totals(_sales(spark, tables_dir)))


def customer_purchase_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase days per customer with the number of sales that day."""
    return _to_extract_names(purchase_days(_sales(spark, tables_dir)))


def customer_streak_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of consecutive purchase days, with its bounds and length."""
    runs = streak_runs(purchase_days(_sales(spark, tables_dir)))
    return _to_extract_names(runs).select("cust_id", "run_start", "run_end", "days")


def customer_product_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each customer's products by total units, highest first."""
    ranks = product_ranks(product_totals(_sales(spark, tables_dir)))
    return _to_extract_names(ranks).select("cust_id", "product_sold", "total_units", "rank")


def sales_with_product_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current sale with its customer's whole-history total of that product."""
    current = current_sales(_extract(spark, tables_dir))
    totals = product_totals(canonical_sales(current)).withColumnsRenamed(
        {"customer_id": "cust_id", "product": "product_sold"}
    )
    sales = current.select("trans_id", "cust_id", "product_sold", "units_sold")
    return sales_with_totals(sales, totals, ["cust_id", "product_sold"])


def sales_with_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current sale with its customer's favourite product and longest streak just before it."""
    return with_standing(current_sales(_extract(spark, tables_dir)))


def time_to_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, how many days customers take to buy it again."""
    return next_purchase_times(_with_day(spark, tables_dir))


def product_sales_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of days on which a product's daily sales kept one level."""
    return sales_shifts(_with_day(spark, tables_dir))


def purchase_day_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day number, day offset and run key of each customer's distinct days."""
    return _to_extract_names(day_numbers(purchase_days(_sales(spark, tables_dir))))


def top_streaks(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The 50 summary rows with the longest streaks, in a fixed order."""
    return top_streak_rows(customer_summary(spark, tables_dir), n)


def top_k_products_per_customer(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each customer's products within the top k distinct totals, ties kept."""
    top = top_k_products(product_totals(_sales(spark, tables_dir)), k)
    return _to_extract_names(top).select("cust_id", "product_sold", "total_units", "rank")


def favourite_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers have each product among their favourites."""
    return reports.favourite_counts(favourite_products(product_totals(_sales(spark, tables_dir))))


def streak_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of customers per longest-streak value."""
    return reports.streak_histogram(longest_streaks(purchase_days(_sales(spark, tables_dir))))


def favourite_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose favourite is tied between several products."""
    fav = favourite_products(product_totals(_sales(spark, tables_dir)))
    return _to_extract_names(reports.favourite_ties(fav))


def streak_leaders_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per favourite product, the favouring customers with the longest streak."""
    return reports.streak_leaders(customer_summary(spark, tables_dir))


def customer_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase day, active days and sales per customer."""
    return _to_extract_names(reports.activity_days(_sales(spark, tables_dir)))


def product_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, sales and buying customers per product and sale day."""
    return reports.product_daily_units(_sales(spark, tables_dir))


def daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying customers and sales per sale day."""
    return reports.daily_active_customers(_sales(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-purchase month, the customers who bought again in each later month."""
    return reports.retention(_sales(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought by one customer on one day, with counts and lift."""
    return reports.bought_together(_sales(spark, tables_dir))


def nightly_extract_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, copies, new and changed sales of each night's extract, with alerts."""
    return nightly_deliveries(_extract(spark, tables_dir))


def extract_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows delivered more than once."""
    return resends(_extract(spark, tables_dir))


def extract_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales changed in the source after their first extract: first and latest values."""
    return corrections(_extract(spark, tables_dir))


def late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that first reached the extracts more than a day after the sale day."""
    return late_sale_rows(_extract(spark, tables_dir))


def summary_as_of_sale_day(
    spark: SparkSession, tables_dir: str, cutoff: dt.date | str = "2025-07-01"
) -> DataFrame:
    """The summary over current sales made before a cutoff day, whenever extracted.

    The cutoff applies to the sale's current version, so it filters after the
    latest version is chosen, never before.
    """
    sales = _sales(spark, tables_dir).where(
        F.col("transaction_date") < F.lit(cutoff).cast("date")
    )
    return summary_of(sales, pad_customer_number)


def summary_trailing_days(
    spark: SparkSession,
    tables_dir: str,
    end_day: dt.date | str | None = None,
    days: int = 90,
) -> DataFrame:
    """The summary over a trailing window of ``days`` sale days ending at ``end_day``.

    Without ``end_day`` the window ends at the latest sale day; that bound is a
    scalar subquery inside the plan, so no driver round trip is needed.
    """
    sales = _sales(spark, tables_dir)
    if end_day is None:
        last = sales.agg(F.max("transaction_date").alias("d"))
        sales = sales.crossJoin(F.broadcast(last)).withColumn("_end", F.col("d")).drop("d")
    else:
        sales = sales.withColumn("_end", F.lit(end_day).cast("date"))
    window = sales.where(
        (F.col("transaction_date") <= F.col("_end"))
        & (F.col("transaction_date") > F.date_sub(F.col("_end"), days))
    ).drop("_end")
    return summary_of(window, pad_customer_number)


def monthly_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourites and longest streak of each customer within each calendar month."""
    sales = (
        _sales(spark, tables_dir)
        .where(F.col("transaction_date").isNotNull())
        .withColumn("month", F.trunc("transaction_date", "month"))
    )
    return summary_of(sales, pad_customer_number, by=["month", "customer_id"])


def current_streak(
    spark: SparkSession, tables_dir: str, day: dt.date | str | None = None
) -> DataFrame:
    """Length of the purchase streak ending on ``day`` for customers who bought that day."""
    all_days = purchase_days(_sales(spark, tables_dir))
    days = all_days.where(F.col("customer_id").isNotNull())
    if day is not None:
        return _to_extract_names(current_streaks(days, day))
    # The latest sale day: no day lies after it, so its runs need no cut.
    last = all_days.agg(F.max("day").alias("_last"))
    runs = streak_runs(days.where(F.col("day").isNotNull()))
    ending = runs.join(F.broadcast(last), runs["run_end"] == last["_last"])
    return _to_extract_names(ending.select("customer_id", F.col("days").alias("current_streak")))


def customer_summary_sql(spark: SparkSession, tables_dir: str, cust_id: int | None = None) -> DataFrame:
    """The customer summary from SQL statements over a view of current sales."""
    from streakwise.plans.sql_forms import customer_summary_sql as summary_sql

    return summary_sql(spark, current_sales(_extract(spark, tables_dir)), cust_id)


def longest_streak_sql(spark: SparkSession, tables_dir: str, cust_id: int | None = None) -> DataFrame:
    """Longest streak per customer from its SQL statement over current sales."""
    from streakwise.plans.sql_forms import longest_streak_sql as streak_sql

    return streak_sql(spark, current_sales(_extract(spark, tables_dir)), cust_id)


def favourite_product_sql(spark: SparkSession, tables_dir: str, cust_id: int | None = None) -> DataFrame:
    """Favourite products per customer from their SQL statement over current sales."""
    from streakwise.plans.sql_forms import favourite_product_sql as favourite_sql

    return favourite_sql(spark, current_sales(_extract(spark, tables_dir)), cust_id)
