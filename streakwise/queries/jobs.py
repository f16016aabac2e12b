"""Jobs that write results and read them back: refreshes, summary files and tables.

Each run writes into a new folder inside the session's shared folder
(``spark.checkpoint.dir``), so a run never sees an earlier run's output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.operators.code_repairs import code_repairs, with_repairs
from streakwise.plans import erase, served
from streakwise.plans.lookup import CustomerSales
from streakwise.plans.merge import SalesTable
from streakwise.plans.refresh import refresh_served_table, refresh_without_removed, summary_as_of
from streakwise.queries import sales
from streakwise.session import fresh_folder
from streakwise.sources.delimited import load_delimited
from streakwise.sources.extract import current_sales
from streakwise.sources.files import read_summary_files, write_summary_files
from streakwise.sources.stores import FolderTables
from streakwise.sources.tables import read_table
from streakwise.sources.till import parse_till_lines


def summary_from_database(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Daily refresh: replace the served table with the summary of current sales as of a day."""
    store = FolderTables(spark, fresh_folder(spark, "served"))
    return refresh_served_table(read_table(spark, tables_dir, "tx_extract"), store, "customers", as_of)


def refresh_with_removed_sales(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Daily refresh that also follows sales removed from the store database."""
    folder = fresh_folder(spark, "followed")
    return refresh_without_removed(
        read_table(spark, tables_dir, "tx_extract"),
        read_table(spark, tables_dir, "tx_removed"),
        SalesTable(spark, f"{folder}/sales"),
        FolderTables(spark, f"{folder}/served"),
        as_of=as_of,
    )


def summary_to_files(spark: SparkSession, tables_dir: str, fmt: str = "psv") -> DataFrame:
    """Write the summary as files (append, then overwrite) and read the folder back."""
    summary = summary_as_of(read_table(spark, tables_dir, "tx_extract"))
    folder = fresh_folder(spark, "summary-files")
    write_summary_files(summary, folder, fmt, "append")
    write_summary_files(summary, folder, fmt, "overwrite")
    return read_summary_files(spark, folder, fmt)


def write_summary_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the customer summary twice to a new table: every row is stored twice."""
    store = FolderTables(spark, fresh_folder(spark, "tables"))
    summary = sales.customer_summary(spark, tables_dir)
    store.write(summary, "customers", "append")
    store.write(summary, "customers", "append")
    return store.read("customers")


def write_summary_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the summary to a new table, then overwrite it: every row is stored once."""
    store = FolderTables(spark, fresh_folder(spark, "tables"))
    summary = sales.customer_summary(spark, tables_dir)
    store.write(summary, "customers", "append")
    store.write(summary, "customers", "overwrite")
    return store.read("customers")


def summary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every customer of the served table or the fresh summary as new, gone, same or changed."""
    fresh = summary_as_of(read_table(spark, tables_dir, "tx_extract"))
    return served.summary_changes(read_table(spark, tables_dir, "served_customers"), fresh)


def erase_customers(spark: SparkSession, tables_dir: str, numbers: Sequence[int] = (9900001,)) -> DataFrame:
    """Write the three tables that hold customers without the given ones; count what went."""
    tables = {name: read_table(spark, tables_dir, name) for name in erase.RULES}
    return erase.erase_customers(tables, FolderTables(spark, fresh_folder(spark, "erased")), numbers)


def load_delimited_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all till files into one table, columns matched by name; report each file's columns."""
    store = FolderTables(spark, fresh_folder(spark, "loaded"))
    return load_delimited(read_table(spark, tables_dir, "till_lines"), store, "till_rows")


def customer_sales_lookup(spark: SparkSession, tables_dir: str, customers: tuple[int, ...] = (7, 9900001)) -> DataFrame:
    """Store the current sales in customer order and fetch those of the given customers."""
    store = CustomerSales(spark, fresh_folder(spark, "customer-sales"))
    store.write(current_sales(read_table(spark, tables_dir, "tx_extract")))
    return store.find(customers)


def product_code_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match misspelt product codes of the till files to the sold ones, and write the repaired till rows."""
    rows = parse_till_lines(read_table(spark, tables_dir, "till_lines"))
    codes = current_sales(read_table(spark, tables_dir, "tx_extract")).select(F.col("product_sold").alias("code")).distinct()
    texts = rows.groupBy("product").agg(F.count(F.lit(1)).alias("till_rows"))
    store = FolderTables(spark, fresh_folder(spark, "repaired"))
    store.write(code_repairs(texts, codes), "repairs", "overwrite")
    repairs = store.read("repairs")
    store.write(with_repairs(rows, repairs), "till_rows", "overwrite")
    return repairs.select("product", "repaired_product", "distance", "till_rows")
