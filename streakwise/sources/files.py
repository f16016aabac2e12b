"""Summary files: the customer summary as a folder of Parquet or pipe-delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.sources.stores import _check_mode

# Columns and schema of the customer summary as stored in tables and files.
SUMMARY_COLUMNS = ["customer_id", "favourite_product", "longest_streak"]
SUMMARY_SCHEMA = "customer_id STRING, favourite_product STRING, longest_streak BIGINT"

# Delimited text options: "|" separated with a header.  NULL is written as the
# marker \N and an empty string as a quoted "", so the two stay apart.
_DELIMITED = {"sep": "|", "header": "true", "nullValue": "\\N", "emptyValue": '""', "quote": '"'}


def write_summary_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write summary rows under ``path``: overwrite replaces the folder, append adds files."""
    writer = df.write.mode(_check_mode(mode))
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt in ("psv", "delimited"):
        writer.options(**_DELIMITED).csv(path)
    else:
        raise ValueError(f"unknown summary file format {fmt!r}")


def read_summary_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read summary files back with the summary's column names and types."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt in ("psv", "delimited"):
        return spark.read.schema(SUMMARY_SCHEMA).options(**_DELIMITED).option("emptyValue", "").csv(path)
    raise ValueError(f"unknown summary file format {fmt!r}")
