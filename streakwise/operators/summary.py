"""The customer summary: favourite products joined with longest streaks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.operators.streaks import longest_streaks, purchase_days
from streakwise.operators.totals import favourite_products, product_totals

CUSTOMER = "customer_id"


def combine_summary(
    favourites: DataFrame,
    longest: DataFrame,
    print_id: Callable[[Column], Column] | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Full outer join of favourites and streaks on the customer, by plain equality.

    A customer with k tied favourites gives k rows, each with its streak.  A
    NULL customer never matches, so it yields its favourite rows with a NULL
    streak and, separately, one row with a NULL favourite and its streak.
    Both inputs come out of per-customer windows or aggregates, so they are
    already hash-partitioned by the customer and the join adds no shuffle.
    """
    keys = list(by) if by else [CUSTOMER]
    joined = favourites.select(*keys, "favourite_product").join(
        longest.select(*keys, "longest_streak"), keys, "full"
    )
    cid = F.col(CUSTOMER)
    return joined.select(
        *[k for k in keys if k != CUSTOMER],
        (print_id(cid) if print_id else cid).alias(CUSTOMER),
        "favourite_product",
        "longest_streak",
    )


def customer_summary(
    sales: DataFrame,
    print_id: Callable[[Column], Column] | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Favourite products and longest streak per customer of a canonical sales frame.

    ``print_id`` turns the grouping key into the printed ``customer_id``; it
    is applied after grouping, so two keys that print alike stay apart.
    """
    favourites = favourite_products(product_totals(sales, by), by)
    longest = longest_streaks(purchase_days(sales, by), by)
    return combine_summary(favourites, longest, print_id, by)


def top_streaks(summary: DataFrame, n: int = 50) -> DataFrame:
    """The n summary rows with the longest streaks, in a fixed, total order.

    Longest streak first, then customer id, then favourite product, NULLs last
    each time.  Planned as a per-partition top-n plus one merge of n rows
    each (``TakeOrderedAndProject``), never a full sort.
    """
    return summary.orderBy(
        F.desc_nulls_last("longest_streak"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("favourite_product"),
    ).limit(n)
