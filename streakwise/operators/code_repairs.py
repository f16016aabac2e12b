"""Misspelt codes matched to known ones.

Two texts within k edits of each other become equal once at most k letters are taken
out of each.  All such shortened forms of the known codes make an index, so a text
meets only the codes that share a form with it, and is never compared with all.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_case(text: Column) -> Column:
    """The text with ASCII letters in upper case."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def shortened_forms(text: Column, most: int) -> Column:
    """The distinct texts that are left after taking out up to ``most`` characters."""

    def without_one(form: Column) -> Column:
        places = F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = F.array(text)
    for _ in range(most):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))
    return forms


def code_repairs(texts: DataFrame, codes: DataFrame, most: int = 2) -> DataFrame:
    """The known code nearest to each text that isn't one.

    ``texts`` has ``product`` and any columns to keep, once per text; ``codes`` has the distinct
    known ``code``s.  Compared is the text up to the first space (a note may follow the code),
    whatever its case.  Appended are ``repaired_product``, NULL if several codes are equally near,
    and ``distance``; both are NULL if no code is within ``most`` edits.
    """
    codes = codes.where("code IS NOT NULL")
    wrong = texts.where("product IS NOT NULL").join(codes, F.col("product") == F.col("code"), "left_anti")
    wrong = wrong.withColumn("core", same_case(F.regexp_extract("product", "^ *([^ ]*)", 1)))
    # A text much longer than every code can't be near one, and would have very many forms.
    longest = codes.agg(F.max(F.length("code"))).scalar()
    asked = wrong.where(F.length("core") <= longest + most)
    asked = asked.select("product", "core", F.explode(shortened_forms(F.col("core"), most)).alias("form"))
    index = codes.select("code", F.explode(shortened_forms(same_case(F.col("code")), most)).alias("form"))
    met = asked.join(index, "form").select("product", "core", "code").distinct()
    near = met.select("product", "code", F.levenshtein("core", same_case(F.col("code"))).alias("distance"))
    at_distance = near.where(F.col("distance") <= most).groupBy("product", "distance").agg(
        F.count(F.lit(1)).alias("codes"), F.min("code").alias("code")
    )
    best = at_distance.groupBy("product").agg(F.min(F.struct("distance", "codes", "code")).alias("best"))
    return wrong.drop("core").join(best, "product", "left").select(
        *texts.columns, F.when(F.col("best.codes") == 1, F.col("best.code")).alias("repaired_product"),
        F.col("best.distance").alias("distance"),
    )


def with_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows with repaired ``product`` texts; everything else stays as it is."""
    known = repairs.where("repaired_product IS NOT NULL").select("product", "repaired_product")
    product = F.coalesce("repaired_product", "product").alias("product")
    joined = rows.join(known, "product", "left")
    return joined.select(*(product if c == "product" else c for c in rows.columns))
