"""Products that customers buy one after another over days (PrefixSpan)."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.session import shared_folder


def product_sequences(sales: DataFrame, one_in: int = 5) -> DataFrame:
    """Sequences of two or more products that at least one in ``one_in`` customers follow.

    ``sales`` has ``cust_id``, ``product_sold`` and ``day``; rows with a NULL in one don't count.  A
    customer follows a sequence by buying its products in order, each on a later day; other
    purchases may lie between.  A customer's purchases are one row of at most the catalog's
    products a day, however many sales there are.
    """
    shared_folder(sales.sparkSession)
    bought = sales.select("cust_id", "day", "product_sold").dropna().distinct()
    baskets = bought.groupBy("cust_id", "day").agg(F.collect_list("product_sold").alias("products"))
    customers = baskets.groupBy("cust_id").agg(F.sort_array(F.collect_list(F.struct("day", "products"))).alias("days"))
    customers = customers.select(F.col("days.products").alias("sequence")).checkpoint()
    total = customers.count()
    if not total:
        return sales.sparkSession.createDataFrame([], "sequence array<string>, customers bigint")
    least = -(-total // one_in)
    # Half a customer less, so that rounding the share can't ask for one more.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(customers)
    products = F.flatten("sequence")
    one_a_day = (F.size(products) == F.size("sequence")) & (F.size("sequence") > 1)
    return found.where(one_a_day).select(products.alias("sequence"), F.col("freq").alias("customers"))
