"""The file job: till files in, customer summary table out.

    python -m streakwise.plans.file_job --source PATH --database DB --table customers [--save_mode overwrite]

``--database`` is a JDBC URL (credentials from ``--user``/``--password`` or
the URL) or a folder for file-backed tables.  The job reads every till file
under ``--source`` with each file's own header, casts units and dates
leniently, finds every customer's favourite products and longest streak,
prints the 50 rows with the longest streaks and writes the table: append by
default, so each run adds its rows again, or overwrite.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from streakwise.functions import pad_customer_text
from streakwise.operators import customer_summary, top_streaks
from streakwise.sources import till
from streakwise.sources.stores import FolderTables, JdbcTables, open_tables


def summarise_lines(lines: DataFrame) -> DataFrame:
    """Customer summary of a till lines frame; customers are texts exactly as read."""
    sales = till.canonical_till_sales(till.parse_till_lines(lines))
    return customer_summary(sales, pad_customer_text)


def summarise_till_files(spark: SparkSession, source: str) -> DataFrame:
    """Customer summary of every till file under ``source``."""
    return summarise_lines(till.read_till_files(spark, source))


def write_with_preview(
    summary: DataFrame,
    store: FolderTables | JdbcTables,
    table: str,
    save_mode: str = "append",
    preview: int = 50,
) -> None:
    """Print the ``preview`` longest-streak rows, then write the summary.

    The summary is kept (memory, spilling to disk) across the two actions so
    the input is read and aggregated once; it holds one row per customer and
    favourite, far less than the input.
    """
    kept = summary.persist(StorageLevel.MEMORY_AND_DISK) if preview else summary
    try:
        if preview:
            top_streaks(kept, preview).show(preview, truncate=False)
        store.write(kept, table, save_mode)
    finally:
        if preview:
            kept.unpersist()


def run_file_job(
    spark: SparkSession,
    source: str,
    database: str | FolderTables | JdbcTables,
    table: str = "customers",
    save_mode: str = "append",
    preview: int = 50,
) -> DataFrame:
    """Run the file job and return the target table as it now stands."""
    store = open_tables(spark, database) if isinstance(database, str) else database
    write_with_preview(summarise_till_files(spark, source), store, table, save_mode, preview)
    return store.read(table)


def land_raw_sales(
    spark: SparkSession,
    source: str,
    database: str | FolderTables | JdbcTables,
    table: str = "transactions",
    save_mode: str = "append",
) -> DataFrame:
    """Land the till rows, parsed but not aggregated, in a raw sales table.

    The date stays the raw field text; units take the lenient cast.
    """
    store = open_tables(spark, database) if isinstance(database, str) else database
    store.write(till.raw_till_rows(till.read_till_files(spark, source)), table, save_mode)
    return store.read(table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder of till files")
    parser.add_argument("--database", required=True, help="JDBC URL or folder of tables")
    parser.add_argument("--table", required=True, help="target table")
    parser.add_argument("--save_mode", default="append", choices=["append", "overwrite"])
    parser.add_argument("--user")
    parser.add_argument("--password")
    parser.add_argument("--land_raw", metavar="TABLE", help="also land raw rows in TABLE")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("streakwise-file-job").getOrCreate()
    options = {k: v for k, v in (("user", args.user), ("password", args.password)) if v}
    store = open_tables(spark, args.database, **options)
    if args.land_raw:
        land_raw_sales(spark, args.source, store, args.land_raw, args.save_mode)
    run_file_job(spark, args.source, store, args.table, args.save_mode)


if __name__ == "__main__":
    main()
