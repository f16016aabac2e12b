"""Reports over till files, read from a table of their lines.

The ``till_lines`` table holds one row per physical line of each till file
(``file_name``, ``line_no``, ``line``), so every file can be rebuilt from it;
these reports parse it exactly as the file job parses the files themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import lenient as casts
from streakwise.functions import pad_customer_text
from streakwise.operators import customer_summary, longest_streaks, purchase_days
from streakwise.sources import till
from streakwise.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "till_lines")


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return till.bind_fields(_lines(spark, tables_dir))


def parse_till_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales rows, fields bound by each file's header, units and dates cast leniently."""
    return till.parse_till_lines(_lines(spark, tables_dir))


def lenient_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient whole-number reading of every distinct unitsSold text."""
    raw = _fields(spark, tables_dir).select(F.col("_units").alias("raw")).where("raw IS NOT NULL")
    return raw.distinct().select("raw", casts.lenient_units("raw").alias("units"))


def lenient_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient date reading of every distinct transactionDate text."""
    raw = _fields(spark, tables_dir).select(F.col("_date").alias("raw")).where("raw IS NOT NULL")
    return raw.distinct().select("raw", casts.strict_date("raw").alias("day"))


def pad_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed seven-character id of every distinct custId text."""
    raw = _fields(spark, tables_dir).select(F.col("_cust").alias("raw")).where("raw IS NOT NULL")
    return raw.distinct().select("raw", pad_customer_text("raw").alias("customer_id"))


def till_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts across till files, with field and file counts."""
    return till.file_layouts(_lines(spark, tables_dir))


def till_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line counts, empty lines, repeated headers, field-count faults and line ends."""
    return till.file_checks(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected data lines, each with the first check it failed."""
    return till.quarantine(till.check_lines(_lines(spark, tables_dir)))


def late_till_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till rows dated before their file's business day."""
    return till.late_rows(till.parse_till_lines(_lines(spark, tables_dir)))


def customer_id_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed ids that several distinct custId texts collapse to, with those texts."""
    texts = (
        till.parse_till_lines(_lines(spark, tables_dir))
        .select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("printed", pad_customer_text("customer_id"))
    )
    return (
        texts.groupBy("printed")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sort_array(F.collect_list("customer_id")).alias("texts"),
        )
        .where(F.col("spellings") > F.lit(1))
        .select(F.col("printed").alias("customer_id"), "spellings", "texts")
    )


def _is_number(text, n: int):
    """Text that, after trimming spaces, is only ASCII digits with value ``n``."""
    trimmed = F.btrim(text, F.lit(" "))
    digits_only = trimmed.rlike(r"^[0-9]+$")
    significant = F.regexp_replace(trimmed, r"^0+(?=.)", "")
    return F.coalesce(digits_only & (significant == F.lit(str(int(n)))), F.lit(False))


def customer_streak_lookup(spark: SparkSession, tables_dir: str, n: int = 9900001) -> DataFrame:
    """Longest streak of every custId spelling of the unpadded customer number ``n``.

    The spelling filter runs on the parsed rows before any grouping, so only
    the matching customers are aggregated.
    """
    rows = till.parse_till_lines(_lines(spark, tables_dir)).where(_is_number(F.col("customer_id"), n))
    return longest_streaks(purchase_days(till.canonical_till_sales(rows)))


# Customers the subset report selects when none are given.
DEFAULT_SUBSET = ("0000015", "0001217", "9900001")


def customers_subset_summary(
    spark: SparkSession, tables_dir: str, customers: Sequence[str] = DEFAULT_SUBSET
) -> DataFrame:
    """The till summary for listed customer texts only, filtering the input first."""
    rows = till.parse_till_lines(_lines(spark, tables_dir)).where(
        F.col("customer_id").isin(list(customers))
    )
    return customer_summary(till.canonical_till_sales(rows), pad_customer_text)


def summary_merged_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till summary with custId texts printed before grouping, merging spellings."""
    sales = till.canonical_till_sales(till.parse_till_lines(_lines(spark, tables_dir)))
    merged = sales.withColumn("customer_id", pad_customer_text("customer_id"))
    return customer_summary(merged)


def summary_of_till_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The till summary with customers kept apart exactly as their texts read."""
    sales = till.canonical_till_sales(till.parse_till_lines(_lines(spark, tables_dir)))
    return customer_summary(sales, pad_customer_text)


def till_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeated within one till file, with their number of copies."""
    return till.duplicate_lines(_lines(spark, tables_dir))


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows, units, customers and late rows per store and business day."""
    return till.store_daily_sales(_lines(spark, tables_dir))
