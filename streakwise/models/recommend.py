"""Product recommendations from all customers' purchase totals (implicit-feedback ALS).

Each customer's positive total units of a product is a confidence that the
customer likes it.  Alternating least squares learns customer and product
factors in parallel blocks; recommendations are the best-scored products the
customer has not bought yet.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakwise.session import shared_folder


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """Number distinct values from 0 without gaps, in their order and in parallel."""
    ranged = values.repartitionByRange(column).sortWithinPartitions(column)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = ranged.select(column, F.spark_partition_id().alias("_part"), place.alias("_place")).checkpoint()
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))  # one row per partition
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    numbers = placed.join(sizes.select("_part", before.alias("_before")), "_part")
    return numbers.select(column, (F.col("_before") + F.col("_place")).cast("int").alias(name))


def recommend_products(
    totals: DataFrame, k: int = 5, rank: int = 16, max_iter: int = 10, seed: int = 7
) -> DataFrame:
    """Top ``k`` unbought products per customer: ``(cust_id, product_sold, score, rank)``.

    ``totals`` has ``cust_id``, ``product_sold`` and ``total_units``.  Products
    and customers get dense integer ids for ALS, so any customer number works.
    Customers without a positive total get the most widely bought products they lack.

    Candidates come in two passes so that every customer gets ``k`` unbought
    products whenever the catalog has them, without asking every customer
    for the whole catalog: the first pass asks ``k`` plus the 90th
    percentile of products bought per customer; customers left short are
    asked again with ``k`` plus their own largest bought count.
    """
    # Totals feed several actions (statistics, training, candidates), so they
    # are checkpointed once to the shared folder instead of recomputed each time.
    shared_folder(totals.sparkSession)
    totals = totals.checkpoint(eager=True)
    products = totals.select("product_sold").where(F.col("product_sold").isNotNull()).distinct()
    catalog = numbered(products, "product_sold", "item")
    users = numbered(totals.select("cust_id").where("cust_id IS NOT NULL").distinct(), "cust_id", "user")
    known = totals.join(catalog, "product_sold").join(users, "cust_id")
    rated = known.where("total_units > 0").select("user", "item", F.col("total_units").cast("float").alias("rating"))
    model = ALS(
        rank=rank,
        maxIter=max_iter,
        implicitPrefs=True,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
    ).fit(rated)
    # Every product a customer bought, whatever its total, is excluded.
    bought = known.select("user", "item")
    per_user = bought.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    stats = per_user.agg(F.percentile_approx("n", 0.9).alias("p90"), F.max("n").alias("top")).first()
    first_n = k + int(stats["p90"] or 0)

    def fresh(recs: DataFrame) -> DataFrame:
        flat = recs.select("user", F.explode("recommendations").alias("r")).select(
            "user", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score")
        )
        return flat.join(bought, ["user", "item"], "left_anti")

    first = fresh(model.recommendForAllUsers(first_n))
    short = (
        per_user.where(F.col("n") > F.lit(first_n - k))
        .join(first.groupBy("user").count(), "user", "left")
        .where(F.coalesce(F.col("count"), F.lit(0)) < F.lit(k))
        .select("user")
    )
    second = fresh(model.recommendForUserSubset(short, k + int(stats["top"] or 0)))
    candidates = first.join(short, "user", "left_anti").unionByName(second)
    # Customers without a positive total are unknown to the model: they get the products most customers bought.
    popular = bought.groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    popular = popular.orderBy(F.desc("buyers"), "item").limit(k + int(stats["top"] or 0))
    popular = popular.select("item", F.row_number().over(Window.orderBy(F.desc("buyers"), "item")).alias("place"))
    unknown = per_user.join(rated.select("user").distinct(), "user", "left_anti")
    places = unknown.select("user", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    usual = places.join(popular, "place").join(bought, ["user", "item"], "left_anti")
    candidates = candidates.unionByName(usual.select("user", "item", F.lit(0.0).alias("score"), "place"), True)
    w = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("place"), F.asc("item"))
    top = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(catalog, "item").join(users, "user").select("cust_id", "product_sold", "score", "rank")
