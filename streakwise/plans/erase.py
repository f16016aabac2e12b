"""Erase given customers from the till lines, the extract history and the served table."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.sources.extract import KEY, VERSION
from streakwise.sources.stores import FolderTables, JdbcTables
from streakwise.sources.till import data_field

_DIGITS = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
_PLAIN_DIGITS = "".join(str(unicodedata.digit(c)) for c in _DIGITS)
# White space of any kind at either end.
_EDGES = r"(?U)^\s+|\s+$"


def is_customer(text: Column, numbers: Sequence[int]) -> Column:
    """Whether a customer text is one of the numbers, in digits of any script and with any leading zeros."""
    digits = F.translate(F.regexp_replace(text, _EDGES, ""), "".join(_DIGITS), _PLAIN_DIGITS)
    value = F.regexp_replace(digits, r"^0+(?=.)", "")
    return F.coalesce(value.isin([str(n) for n in numbers]), F.lit(False))


def without_customers_in_lines(lines: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Till lines without the sales of the given customers; headers and line numbers stay."""
    return data_field(lines, "_cust_at").where(~is_customer(F.col("_value"), numbers)).select(*lines.columns)


def without_customers_in_extract(extract: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Extract rows without those of the given customers and of sales that are now theirs.

    An older version of an erased sale may bear another customer; it goes too, or
    it would become the sale's current version.
    """
    listed = F.coalesce(F.col("cust_id").isin(list(numbers)), F.lit(False))
    ever = extract.where(listed).select(KEY).distinct()
    latest = extract.join(ever, KEY, "left_semi").groupBy(KEY).agg(F.max_by("cust_id", VERSION).alias("cust_id"))
    rest = extract.where(~listed).join(latest.where(listed).select(KEY), KEY, "left_anti")
    return rest.select(*extract.columns)


def without_customers_in_served(served: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """Served summary rows without those of the given customers."""
    return served.where(~is_customer(F.col("customer_id"), numbers))


RULES = {
    "till_lines": without_customers_in_lines,
    "tx_extract": without_customers_in_extract,
    "served_customers": without_customers_in_served,
}


def erase_customers(
    tables: dict[str, DataFrame], store: FolderTables | JdbcTables, numbers: Sequence[int]
) -> DataFrame:
    """Write each table without the given customers; report the rows removed and kept.

    ``tables`` maps the names in ``RULES`` to their rows.  A folder store keeps the
    files of replaced tables; remove them to complete an erasure.
    """
    reports = []
    for name, rows in tables.items():
        store.write(RULES[name](rows, numbers), name, "overwrite")
        before = rows.agg(F.count(F.lit(1)).alias("_before"))
        kept = store.read(name).agg(F.count(F.lit(1)).alias("rows_kept"))
        removed = (F.col("_before") - F.col("rows_kept")).alias("rows_removed")
        reports.append(before.join(kept).select(F.lit(name).alias("table_name"), removed, "rows_kept"))
    return reduce(DataFrame.unionByName, reports)
