"""Reports built on the customer metrics: counts, histograms, ties and daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER = "customer_id"
DAY = "transaction_date"


def favourite_counts(favourites: DataFrame) -> DataFrame:
    """Number of customers (NULL customers ignored) with each product among their favourites."""
    return (
        favourites.where(F.col(CUSTOMER).isNotNull())
        .groupBy("favourite_product")
        .agg(F.count_distinct(CUSTOMER).alias("customers"))
    )


def streak_histogram(longest: DataFrame) -> DataFrame:
    """Number of customers (NULL customers ignored) per longest-streak value."""
    return (
        longest.where(F.col(CUSTOMER).isNotNull())
        .groupBy("longest_streak")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def favourite_ties(favourites: DataFrame) -> DataFrame:
    """Customers with two or more winning products: how many and their common total."""
    return (
        favourites.groupBy(CUSTOMER)
        .agg(F.count(F.lit(1)).alias("favourites"), F.max("total_units").alias("top_total"))
        .where(F.col("favourites") > F.lit(1))
    )


def streak_leaders(summary: DataFrame) -> DataFrame:
    """Per favourite product, the customers with the greatest streak among those favouring it.

    NULL customer ids are ignored and ties are kept.  The greatest streak per
    product is a grouped maximum (combined map-side), joined back on the
    product; one row per product is small enough for a broadcast, so a
    product favoured by most customers does not pile onto one task.
    """
    rows = summary.where(F.col(CUSTOMER).isNotNull())
    best = rows.groupBy(F.col("favourite_product").alias("_p")).agg(F.max("longest_streak").alias("_best"))
    matched = rows.join(
        best,
        rows["favourite_product"].eqNullSafe(best["_p"]) & rows["longest_streak"].eqNullSafe(best["_best"]),
    )
    return matched.select("favourite_product", CUSTOMER, "longest_streak")


def activity_days(sales: DataFrame) -> DataFrame:
    """First and last purchase day, distinct purchase days and sales per customer.

    Distinct days are counted from pre-aggregated (customer, day) rows, so the
    exact distinct count costs one partial aggregation instead of a per-row
    set per customer.
    """
    per_day = sales.groupBy(CUSTOMER, F.col(DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy(CUSTOMER).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("active_days"),
        F.sum("n").alias("sales"),
    )


def product_daily_units(sales: DataFrame) -> DataFrame:
    """Units, sales and distinct buying customers per (sale day, product)."""
    dated = sales.where(F.col(DAY).isNotNull())
    per_customer = dated.groupBy(F.col(DAY).alias("day"), "product", CUSTOMER).agg(
        F.sum("units").alias("u"), F.count("units").alias("nu"), F.count(F.lit(1)).alias("n")
    )
    return per_customer.groupBy("day", F.col("product").alias("product_sold")).agg(
        F.when(F.sum("nu") > 0, F.sum("u")).alias("units"),
        F.sum("n").alias("sales"),
        F.count(CUSTOMER).alias("customers"),
    )


def daily_active_customers(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL buying customers and number of sales per sale day."""
    per_customer = (
        sales.where(F.col(DAY).isNotNull())
        .groupBy(F.col(DAY).alias("day"), CUSTOMER)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer.groupBy("day").agg(
        F.count(CUSTOMER).alias("customers"), F.sum("n").alias("sales")
    )


def retention(sales: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who bought again in each later month.

    One row per ``cohort`` (first day of the month of a customer's first sale) and
    month from there to the latest month with a sale, with 0 where nobody bought.
    Sales without a customer or a day are left out.
    """
    dated = sales.where(F.col(CUSTOMER).isNotNull() & F.col(DAY).isNotNull())
    months = dated.select(CUSTOMER, F.trunc(DAY, "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy(CUSTOMER))
    active = (
        months.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # One row per pair of months from here on.
    latest = active.agg(F.max("month").alias("_latest"))
    span = F.sequence("cohort", "_latest", F.expr("interval 1 month"))
    grid = active.where(F.col("cohort") == F.col("month")).join(latest).select("cohort", F.explode(span).alias("month"))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that customers bought on one day, and how much more often than by chance.

    A basket is the set of products of one customer on one day, so its size is
    bounded by the catalog.  ``lift`` is the share of baskets with both products
    over the product of their own shares.  Sales without a customer, day or
    product are left out.
    """
    known = sales.where(F.col(CUSTOMER).isNotNull() & F.col(DAY).isNotNull() & F.col("product").isNotNull())
    items = known.select(CUSTOMER, DAY, "product").distinct()
    total = items.select(CUSTOMER, DAY).distinct().agg(F.count(F.lit(1)).alias("_n"))
    each = items.groupBy("product").agg(F.count(F.lit(1)).alias("_baskets"))
    left = items.withColumnRenamed("product", "product_a")
    right = items.withColumnRenamed("product", "product_b")
    pairs = (
        left.join(right, [CUSTOMER, DAY])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    counted = pairs.join(each.toDF("product_a", "baskets_a"), "product_a").join(
        each.toDF("product_b", "baskets_b"), "product_b"
    )
    lift = F.col("baskets").cast("double") * F.col("_n") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.join(total).select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )
