"""Product totals, ranks and favourite products per customer.

Totals are a plain ``groupBy`` so rows combine map-side before the shuffle;
the per-customer ranking then runs over at most one row per product, which
bounds the work of a customer however many sales it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER = "customer_id"
PRODUCT = "product"
UNITS = "units"


def _keys(by):
    return list(by) if by else [CUSTOMER]


def product_totals(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per (customer_id, product): summed units and number of sales.

    ``by`` replaces the customer key with other grouping columns (for example
    a month and the customer); every operator here accepts it.

    ``total_units`` skips NULL units and is NULL when every unit in the group
    is NULL; returns (negative units) subtract.
    """
    return sales.groupBy(*_keys(by), PRODUCT).agg(
        F.sum(UNITS).alias("total_units"),
        F.count(F.lit(1)).alias("sales"),
    )


def _by_total(by):
    return Window.partitionBy(*_keys(by)).orderBy(F.desc_nulls_last("total_units"))


def product_ranks(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Dense rank of each customer's products by total, highest first.

    Tied totals share a rank and ranks have no gaps; NULL totals rank after
    every number and share one rank.
    """
    return totals.withColumn("rank", F.dense_rank().over(_by_total(by)))


def top_k_products(totals: DataFrame, k: int = 3, by: list[str] | None = None) -> DataFrame:
    """Products whose dense rank is at most k (ties kept).

    The filter on the rank lets Spark plan a ``WindowGroupLimit``, which drops
    rows beyond the k-th distinct total before the window is fully evaluated.
    """
    return product_ranks(totals, by).where(F.col("rank") <= F.lit(k))


def favourite_products(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every product with the customer's greatest total: ``(customer_id, favourite_product, total_units)``.

    A NULL total loses to any number; when all of a customer's totals are NULL
    all its products tie.  A NULL product is a product and can win.
    """
    return (
        top_k_products(totals, 1, by)
        .select(*_keys(by), F.col(PRODUCT).alias("favourite_product"), "total_units")
    )


def favourite_first(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One favourite per customer: among tied winners the smallest product text.

    Products compare by binary string order and a NULL product comes last.
    """
    w = Window.partitionBy(*_keys(by)).orderBy(
        F.desc_nulls_last("total_units"), F.asc_nulls_last(PRODUCT)
    )
    return (
        totals.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == F.lit(1))
        .select(*_keys(by), F.col(PRODUCT).alias("favourite_product"))
    )


def sales_with_totals(sales: DataFrame, totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each sale with the whole-history total of its (customer_id, product).

    NULL customers and products match each other here, so every sale finds
    its group.  The totals side has one row per group, so this is a
    many-to-one join that never multiplies sales.
    """
    keys = keys or [CUSTOMER, PRODUCT]
    t = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "total_units")
    cond = None
    for k in keys:
        c = sales[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return sales.join(t, cond, "left").drop(*[f"_t_{k}" for k in keys])
