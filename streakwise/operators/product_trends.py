"""Products over time: how long customers take to buy again, and lasting changes in daily sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shortest stretch of days with a sales level of its own.
LEAST_DAYS = 28


def next_purchase_times(sales: DataFrame) -> DataFrame:
    """Per product, the share of purchases not repeated after so many days (Kaplan-Meier).

    ``sales`` has ``cust_id``, ``product_sold`` and ``day``; rows with a NULL in one don't count.
    A purchase day starts a wait that ends on the customer's next day with the product.  A wait
    still open on the last day of all sales counts as at risk up to then, and as nothing after.
    """
    days = sales.select("cust_id", "product_sold", "day").dropna().distinct()
    following = F.lead("day").over(Window.partitionBy("cust_id", "product_sold").orderBy("day"))
    waits = days.select("product_sold", "day", following.alias("next"))
    until = F.coalesce(F.col("next"), days.agg(F.max("day")).scalar())
    lengths = waits.groupBy("product_sold", F.datediff(until, "day").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned")
    )
    by_length = Window.partitionBy("product_sold").orderBy("days")
    at_risk = F.sum("waits").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = lengths.select("product_sold", "days", at_risk.alias("at_risk"), "returned").where("returned > 0")
    still = F.product(1 - F.col("returned") / F.col("at_risk"))
    so_far = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rated.withColumn("not_returned", still.over(so_far))


def level_stretches(series: np.ndarray, least: int = LEAST_DAYS) -> list[tuple[int, int]]:
    """Cut a series into stretches of at least ``least`` values, as (first, end), at the least total cost.

    A stretch costs its squared differences from its mean, plus ``2 ln(n)`` times the
    variance of the whole series.  Ties go to fewer stretches, then to the earliest cuts.
    """
    n = len(series)
    sums, squares = (np.concatenate([[0.0], np.cumsum(series.astype(np.float64) ** p)]) for p in (1, 2))
    price = 2 * np.log(n) * max(0.0, squares[-1] / n - (sums[-1] / n) ** 2)
    slack = 1e-9 * (1 + squares[-1])
    # From the end: the cheapest way to cut what begins at each place, and its number of stretches.
    cost, count, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for first in range(n - 1, -1, -1):
        ends = np.arange(first + least, n + 1) if first + least <= n else np.array([n] if first == 0 else [], np.int64)
        if not len(ends):
            continue
        spread = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        total = spread + price + cost[ends]
        if not np.isfinite(total).any():
            continue
        cheap = np.flatnonzero(total <= total.min() + slack)
        best = cheap[np.argmin(count[ends[cheap]])]
        cost[first], count[first], end[first] = total[best], count[ends[best]] + 1, ends[best]
    cuts, first = [], 0
    while first < n:
        cuts.append((first, int(end[first])))
        first = int(end[first])
    return cuts


def sales_shifts(sales: DataFrame, least: int = LEAST_DAYS) -> DataFrame:
    """Per product, the stretches of days on which its daily number of sales kept one level.

    ``sales`` has ``product_sold`` and ``day``; rows with a NULL in one don't count.  Every series
    runs from the first to the last day of all sales, so a task holds one number a day.
    """
    known = sales.select("product_sold", "day").dropna()
    daily = known.groupBy("product_sold", F.unix_date("day").alias("day")).count()
    bounds = [known.agg(f(F.unix_date("day"))).scalar().alias(name) for f, name in ((F.min, "first"), (F.max, "last"))]

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        series = np.zeros(last - first + 1, np.int64)
        series[rows["day"] - first] = rows["count"]
        found = level_stretches(series, least)
        return pd.DataFrame({
            "product_sold": rows["product_sold"].iloc[0],
            "first": [first + a for a, _ in found],
            "last": [first + b - 1 for _, b in found],
            "mean_sales": [float(series[a:b].mean()) for a, b in found],
        })

    found = daily.select("*", *bounds).groupBy("product_sold").applyInPandas(
        cut, "product_sold string, first int, last int, mean_sales double"
    )
    days = [F.date_from_unix_date(c).alias(f"{c}_day") for c in ("first", "last")]
    return found.select("product_sold", *days, "mean_sales")
