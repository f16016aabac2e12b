"""Publish a fresh customer summary only if it looks sound.

The summary is worked out and compared with the served table first.  If any check finds
too many faults, the served table stays exactly as it was.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.functions import pad_customer_number
from streakwise.operators import customer_summary
from streakwise.session import shared_folder
from streakwise.sources.files import SUMMARY_COLUMNS

CHECKS = "check_name string, checked bigint, affected bigint, passed boolean, published boolean"


def summary_checks(keyed: DataFrame, served: DataFrame) -> dict[str, tuple[int, int]]:
    """Per check, the number of items looked at and of those at fault.

    ``keyed`` has the new summary rows with the customer's number as ``_key``.
    """
    per_id = keyed.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count_distinct("_key").alias("numbers"))
    known = served.select("customer_id").dropna().distinct()
    missing = F.lit(False)
    for name in SUMMARY_COLUMNS:
        missing |= F.col(name).isNull()
    return {
        "lost_customers": (known.count(), known.join(per_id, "customer_id", "left_anti").count()),
        "shared_ids": tuple(per_id.agg(F.count("*"), F.count_if(F.col("numbers") > 1)).first()),
        "incomplete_rows": tuple(keyed.agg(F.count("*"), F.count_if(missing)).first()),
    }


def publish_if_sound(sales: DataFrame, store, table: str = "customers", limit: str = "0.05") -> DataFrame:
    """Replace the served table with the summary of ``sales`` if every check passes; returns the checks.

    A check passes if at most the share ``limit`` of its items is at fault.  It is taken as an
    exact decimal, so a count right at the limit passes.  The checks are: customers served
    before that the new rows lack, printed ids that stand for several customers, and rows
    with a NULL.
    """
    shared_folder(store.spark)
    keyed = customer_summary(sales).withColumn("_key", F.col("customer_id"))
    keyed = keyed.withColumn("customer_id", pad_customer_number("_key")).checkpoint()
    found = summary_checks(keyed, store.read(table))
    passed = {name: affected <= Fraction(limit) * checked for name, (checked, affected) in found.items()}
    published = all(passed.values())
    if published:
        store.write(keyed.select(*SUMMARY_COLUMNS), table, "overwrite")
    return store.spark.createDataFrame([(name, *found[name], passed[name], published) for name in found], CHECKS)
