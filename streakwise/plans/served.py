"""Maintenance of the served customers table: repairs, merges and change reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.session import shared_folder
from streakwise.sources.files import SUMMARY_COLUMNS


def dedup_served(served: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULL equals NULL and text compares exactly."""
    return served.select(*SUMMARY_COLUMNS).distinct()


def upsert_served(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the served rows of every customer in ``fresh``; keep all other rows.

    Customers compare null-safely, so a NULL customer in ``fresh`` replaces the
    served NULL-customer rows.  Idempotent: merging the same rows again gives
    the same table.  Planned as a null-safe anti join (a distinct key list,
    broadcast when small) plus a union, so served rows are never shuffled
    with the fresh ones.
    """
    keys = fresh.select(F.col("customer_id").alias("_k")).distinct()
    kept = served.join(keys, served["customer_id"].eqNullSafe(keys["_k"]), "left_anti")
    return kept.select(*SUMMARY_COLUMNS).unionByName(fresh.select(*SUMMARY_COLUMNS))


def summary_changes(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """Classify each non-NULL customer as new, gone, same or changed.

    Each side becomes its set of distinct (favourite, streak) pairs per
    customer, compared as sorted arrays; pairs per customer are bounded by
    the customer's tied favourites.
    """

    def pairs(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.struct("favourite_product", "longest_streak").alias("p"))
            .groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("p")).alias(flag))
        )

    old = pairs(served, "_old")
    new = pairs(fresh, "_new")
    both = old.join(new, "customer_id", "full")
    status = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("gone"))
        .when(F.col("_old") == F.col("_new"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("customer_id", status.alias("status"))


def rewrite_table(store, table: str, transform) -> DataFrame:
    """Replace ``table`` with ``transform`` of its own rows and return the new table.

    The new rows are checkpointed to the session's shared folder first: a
    database can't be read while it is overwritten.
    """
    shared_folder(store.spark)
    result = transform(store.read(table)).checkpoint(eager=True)
    store.write(result, table, "overwrite")
    return store.read(table)
