"""Approximate reports with bounded error, in one pass and bounded memory.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) whose
partial states merge across partitions; quantiles use Greenwald-Khanna
summaries (``percentile_approx``); frequent items come from exact partial
counts that combine map-side.  None of them holds a group's rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1.5% keeps the
# error under 6% for well over 99% of groups (four standard deviations).
DISTINCT_RSD = 0.015

# Rank accuracy of the quantile summaries: 1/1000 of the group size.
QUANTILE_ACCURACY = 1000


def approx_distinct(df: DataFrame, by: list[str], column: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles(
    df: DataFrame,
    by: list[str],
    column: str,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of ``column`` per group; each result is a value of the group."""
    pct = F.percentile_approx(column, list(quantiles.values()), accuracy)
    out = df.where(F.col(column).isNotNull()).groupBy(*by).agg(pct.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])


def frequent_items(df: DataFrame, column: str, share: float, name: str = "sales") -> DataFrame:
    """Values of ``column`` (NULL included) holding at least ``share`` of all rows, with counts.

    Counts per value combine map-side before one small shuffle, so the only
    state is one row per distinct value; the threshold is compared against
    the total row count computed in the same plan.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col(name) >= F.col("_n") * F.lit(share))
        .drop("_n")
    )
