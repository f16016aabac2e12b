"""Delimited text readers built on Spark's CSV source.

``read_delimited`` is the generic reader: any separator, optional header and
optional type inference (which costs an extra pass over the data and turns
``0000042`` into the number 42, so it is off unless asked for).
``read_transactions`` reads uniform pipe-delimited sales files whose header
is the same in every file; files whose layouts differ need the per-file
binding of ``streakwise.sources.till``.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import lenient_date, lenient_units, null_if_empty
from streakwise.sources.stores import FolderTables, JdbcTables
from streakwise.sources.till import data_lines, strip_cr


def read_delimited(
    spark: SparkSession,
    path: str,
    header: bool = False,
    delimiter: str = ",",
    infer_schema: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Read delimited files; without a header the columns are ``_c0``, ``_c1``, ...

    ``recursive`` also reads files in sub-folders of ``path``.
    """
    return (
        spark.read.format("csv")
        .option("sep", delimiter)
        .option("header", header)
        .option("inferSchema", infer_schema)
        .option("recursiveFileLookup", recursive)
        .load(path)
    )


def file_headers(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """(``file``, ``header``): the first line of every file under ``path``."""
    lines = spark.read.option("recursiveFileLookup", recursive).text(path)
    begun = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    placed = begun.withColumn("place", F.monotonically_increasing_id()).where(F.col("at") == 0)
    return placed.groupBy("file").agg(F.min_by("value", "place").alias("header"))


def read_layouts(spark: SparkSession, path: str, delimiter: str = ",", recursive: bool = False) -> DataFrame:
    """Read files of differing layouts into one table, each value under its own file's header name.

    Files with one header are read together with inferred types.  Columns that a
    layout lacks are NULL; where layouts disagree on a column's type it is text.
    """
    layouts = file_headers(spark, path, recursive).groupBy(F.rtrim("header").alias("header"))
    files = layouts.agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    frames = [
        spark.read.options(sep=delimiter, header=True, inferSchema=True).csv([unquote(f) for f in row["files"]])
        for row in files
    ]
    types: dict[str, set[str]] = {}
    for frame in frames:
        for name, kind in frame.dtypes:
            types.setdefault(name, set()).add(kind)
    mixed = {name for name, kinds in types.items() if len(kinds) > 1}
    aligned = [f.withColumns({c: F.col(f"`{c}`").cast("string") for c in f.columns if c in mixed}) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


# Types a column of texts can have, most specific first, and the form of their values.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_WHOLE = r"^[+-]?[0-9]+\z"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _readable(value: Column) -> dict[str, Column]:
    """For each type, whether a text is a value of it."""
    valid_day = F.substring(value, 1, 10).try_cast("date").isNotNull()
    return {
        "BIGINT": value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(),
        "DOUBLE": value.rlike(_NUMBER),
        "DATE": value.rlike(_DAY) & valid_day,
        "TIMESTAMP": value.rlike(_MOMENT) & valid_day,
    }


def _first_type() -> Column:
    """The first type that reads all values, given one flag column for each type."""
    names = list(_readable(F.lit("")))
    return F.coalesce(*[F.when(F.col(f"`_{n}`"), F.lit(n)) for n in names], F.lit("STRING"))


def file_columns(lines: DataFrame, delimiter: str = "|", infer_types: bool = True) -> DataFrame:
    """Every header field of every file: its place, name, type and number of filled values.

    ``lines`` is a lines frame (see ``streakwise.sources.till``).  Without
    ``infer_types`` every type is STRING.
    """
    split = re.escape(delimiter)
    heads = lines.where(F.col("line_no") == 1).select("file_name", F.split(strip_cr("line"), split, -1).alias("_names"))
    fields = heads.select("file_name", F.posexplode("_names").alias("_at", "column_name"))
    data = data_lines(lines.select("file_name", "line_no", "line")).select("file_name", F.split("_text", split, -1).alias("_f"))
    values = data.select("file_name", F.posexplode("_f").alias("_at", "_v")).where(F.col("_v") != "")
    flags = [F.every(ok).alias(f"_{kind}") for kind, ok in _readable(F.col("_v")).items()]
    found = values.groupBy("file_name", "_at").agg(F.count(F.lit(1)).alias("filled"), *flags)
    return fields.join(found, ["file_name", "_at"], "left").select(
        "file_name",
        (F.col("_at") + 1).alias("position"),
        "column_name",
        (_first_type() if infer_types else F.lit("STRING")).alias("data_type"),
        F.coalesce("filled", F.lit(0)).alias("filled"),
    )


def rows_by_name(lines: DataFrame, columns: DataFrame, delimiter: str = "|") -> DataFrame:
    """One row for each data line, each value under its own file's header name.

    ``columns`` comes from ``file_columns``.  A column is text where files with
    values disagree on its type.  Of equal names in one header the first counts.
    """
    kinds = columns.groupBy("column_name").agg(F.collect_set(F.when(F.col("filled") > 0, F.col("data_type"))).alias("kinds"))
    split = re.escape(delimiter)
    data = data_lines(lines.select("file_name", "line_no", "line")).select(
        F.split("header", split, -1).alias("_names"), F.split("_text", split, -1).alias("_f")
    )

    def value(name: str, found: list[str]) -> Column:
        at = F.array_position("_names", F.lit(name)).cast("int")
        text = F.when(at > 0, null_if_empty(F.try_element_at("_f", at)))
        kind = found[0] if len(found) == 1 else "STRING"
        return text.cast({"TIMESTAMP": "timestamp_ntz"}.get(kind, kind)).alias(name)

    # One row per distinct column name: the schema of the table.
    return data.select(*[value(*row) for row in kinds.orderBy("column_name").collect()])


def load_delimited(
    lines: DataFrame, store: FolderTables | JdbcTables, table: str, delimiter: str = "|", infer_types: bool = True
) -> DataFrame:
    """Load files of differing layouts into one table and report every file's columns."""
    columns = file_columns(lines, delimiter, infer_types)
    store.write(rows_by_name(lines, columns, delimiter), table, "overwrite")
    return columns


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-delimited sales with one shared header, as canonical sales rows.

    Every value is read as text; ``unitsSold`` is cast leniently only when the
    files have that column, and ``transactionDate`` becomes a date.
    """
    raw = read_delimited(spark, path, header=True, delimiter="|")
    cols = set(raw.columns)
    return raw.select(
        F.col("custId").alias("customer_id") if "custId" in cols else F.lit(None).cast("string").alias("customer_id"),
        (lenient_date("transactionDate") if "transactionDate" in cols else F.lit(None).cast("date")).alias(
            "transaction_date"
        ),
        (F.col("productSold") if "productSold" in cols else F.lit(None).cast("string")).alias("product"),
        (lenient_units("unitsSold") if "unitsSold" in cols else F.lit(None).cast("int")).alias("units"),
    )
