"""Till files: pipe-delimited sales files, one per store and business day.

A till file is text: line 1 is a header whose ``|``-separated names say which
field is ``custId``, ``transactionDate``, ``productSold`` and ``unitsSold``;
the layout can differ from file to file.  Fields are bound by name per file,
so reordered or extra columns read correctly.  All work is declarative:
split, bind and cast are JVM expressions, and the only shuffle is the one
that attaches each file's header to its lines when the lines arrive as a
table rather than as whole files.

The *lines frame* is the common input: ``(file_name, line_no, line)`` with
1-based line numbers and the raw line without its ``\\n``; an optional
``header`` column saves the header join.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import lenient_date, lenient_units, null_if_empty

# Header names of the fields the job reads.
CUSTOMER_FIELD = "custId"
DATE_FIELD = "transactionDate"
PRODUCT_FIELD = "productSold"
UNITS_FIELD = "unitsSold"

# File names carry the business day as transactions_YYYYMMDD.
_BUSINESS_DAY = r"transactions_([0-9]{8})"


# Positions of the bound fields within a header, computed once per file.
_FIELD_AT = {
    "_cust_at": CUSTOMER_FIELD,
    "_date_at": DATE_FIELD,
    "_product_at": PRODUCT_FIELD,
    "_units_at": UNITS_FIELD,
}


def strip_cr(line: Column | str) -> Column:
    """The line without a trailing carriage return (it belongs to the line end)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def header_layout(header: Column) -> list[Column]:
    """Per-header columns: 1-based position of each bound field (0 if absent) and field count."""
    names = F.split(header, r"\|", -1)
    return [F.array_position(names, F.lit(n)).cast("int").alias(k) for k, n in _FIELD_AT.items()] + [
        F.size(names).alias("_header_fields")
    ]


#: Settings for folders of very many small files.  Listing files and opening one cost less
#: than a task: the session looks files up itself and gives each task some hundred of them.
#: Otherwise the tasks' reports on the files they found outgrow everything else it receives.
_MANY_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}


def session_for_many_files(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads many small files in few tasks.

    A setting that ``spark`` already has stays: on a store that is slow to list folders, set
    ``spark.sql.sources.parallelPartitionDiscovery.threshold`` to list them in tasks.
    """
    session, given = spark.newSession(), spark.conf.getAll
    for name, value in (_MANY_FILES | given).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def read_till_files(spark: SparkSession, root: str, glob: str = "*.psv") -> DataFrame:
    """Read every till file under ``root`` into a lines frame with headers attached.

    Each file is read whole (till files are small: one store, one day), split
    on ``\\n`` and exploded in the JVM, so line numbers are exact and no
    shuffle is needed.  ``file_name`` is the path relative to ``root``.  A
    file's lines are its text split on ``\\n``; a trailing ``\\r`` stays on
    the line and is removed by the parsers.
    """
    files = (
        session_for_many_files(spark).read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select(F.col("_metadata.file_path").alias("_path"), "value")
    )
    # A union belongs to the session of its first side, here the caller's; the empty side costs nothing.
    none = spark.range(0).select(F.lit("").alias("_path"), F.lit("").alias("value")).where(F.lit(False))
    return lines_of_files(none.union(files), root_prefix(root))


def root_prefix(root: str) -> str:
    """The folder path of ``root`` (decoded), which starts every file path under it."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return path.rstrip("/") + "/"


def lines_of_files(files: DataFrame, prefix: str) -> DataFrame:
    """Explode ``(_path, value)`` whole-file rows into a lines frame with headers.

    File URIs are percent-decoded first ("+" is literal in them, so it is
    protected), then everything up to and including ``prefix`` (the folder
    path) is removed to give the relative ``file_name``.
    """
    path = F.url_decode(F.regexp_replace(F.col("_path"), r"\+", "%2B"))
    at = F.instr(path, F.lit(prefix))
    decoded = F.when(at > F.lit(0), path.substr(at + F.lit(len(prefix)), F.length(path))).otherwise(path)
    split = files.select(
        decoded.alias("file_name"), F.split(F.col("value"), "\n", -1).alias("_lines")
    ).withColumn("header", strip_cr(F.element_at("_lines", 1)))
    per_file = split.select("file_name", "_lines", "header", *header_layout(F.col("header")))
    return per_file.select(
        "file_name",
        "header",
        *_FIELD_AT,
        "_header_fields",
        F.posexplode("_lines").alias("_pos", "line"),
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
        "header",
        *_FIELD_AT,
        "_header_fields",
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's header (line 1 without ``\\r``) and its field layout to all its lines.

    The header side has one row per file; Spark broadcasts it only when its
    measured size is below the session's threshold.
    """
    if "header" in lines.columns:
        return lines
    headers = (
        lines.where(F.col("line_no") == F.lit(1))
        .select(F.col("file_name").alias("_hf"), strip_cr("line").alias("header"))
        .select("_hf", "header", *header_layout(F.col("header")))
    )
    return lines.join(headers, lines["file_name"] == headers["_hf"], "left").drop("_hf")


def _text() -> Column:
    return strip_cr("line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are neither empty nor a repeat of the header."""
    framed = with_headers(lines).withColumn("_text", _text())
    text = F.col("_text")
    return framed.where(
        (F.col("line_no") > F.lit(1)) & (text != F.lit("")) & (text != F.col("header"))
    )


def _field(at: str) -> Column:
    pos = F.col(at)
    return F.when(pos > F.lit(0), null_if_empty(F.try_element_at(F.col("_fields"), pos)))


def data_field(lines: DataFrame, at: str) -> DataFrame:
    """All lines, with one bound field of each data line as ``_value`` (NULL on other lines)."""
    framed = with_headers(lines).withColumn("_text", _text())
    is_data = (F.col("line_no") > 1) & (F.col("_text") != "") & (F.col("_text") != F.col("header"))
    return framed.withColumn("_fields", F.split("_text", r"\|", -1)).withColumn("_value", F.when(is_data, _field(at)))


def bind_fields(lines: DataFrame) -> DataFrame:
    """Data lines with their four text fields bound by header name.

    Each line is split once; the field positions come from its file's header,
    computed once per file.  ``_line_fields`` and ``_header_fields`` count the
    fields of the line and of the header.
    """
    split = data_lines(lines).select(
        "file_name",
        "line_no",
        "line",
        "header",
        "_text",
        *_FIELD_AT,
        "_header_fields",
        F.split(F.col("_text"), r"\|", -1).alias("_fields"),
    )
    return split.select(
        "file_name",
        "line_no",
        "line",
        "header",
        "_text",
        "_header_fields",
        F.size("_fields").alias("_line_fields"),
        _field("_cust_at").alias("_cust"),
        _field("_date_at").alias("_date"),
        _field("_product_at").alias("_product"),
        _field("_units_at").alias("_units"),
    )


def parse_till_lines(lines: DataFrame) -> DataFrame:
    """Typed sales rows: one per data line, repeats kept.

    ``customer_id`` and ``product`` are the text as read (case, spaces and
    Unicode kept; empty is NULL); ``transaction_date`` and ``units`` use the
    lenient casts and are NULL when the text does not parse.
    """
    return bind_fields(lines).select(
        "file_name",
        "line_no",
        F.col("_cust").alias("customer_id"),
        lenient_date("_date").alias("transaction_date"),
        F.col("_product").alias("product"),
        lenient_units("_units").alias("units"),
    )


def raw_till_rows(lines: DataFrame) -> DataFrame:
    """Rows as landed in the raw sales table: the date stays the raw field text."""
    return bind_fields(lines).select(
        "file_name",
        "line_no",
        F.col("_cust").alias("customer_id"),
        F.col("_date").alias("transaction_date"),
        F.col("_product").alias("product"),
        lenient_units("_units").alias("units"),
    )


def business_date(file_name: Column | str = "file_name") -> Column:
    """The business day a till file's name carries (``transactions_YYYYMMDD``)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, _BUSINESS_DAY, 1)
    return F.when(digits != F.lit(""), F.try_to_date(digits, "yyyyMMdd"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """Distinct header texts with their number of fields and of files."""
    return (
        lines.where(F.col("line_no") == F.lit(1))
        .select(strip_cr("line").alias("header"))
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"))
        .select(
            "header",
            F.size(F.split(F.col("header"), r"\|", -1)).alias("fields"),
            "files",
        )
    )


def file_checks(lines: DataFrame) -> DataFrame:
    """Per-file validation: line counts, empty lines, repeated headers, field counts, line ends."""
    framed = with_headers(lines).select(
        "file_name",
        "line_no",
        "line",
        "header",
        "_header_fields",
        _text().alias("_text"),
    ).withColumn("_line_fields", F.size(F.split(F.col("_text"), r"\|", -1)))
    text = F.col("_text")
    after_header = F.col("line_no") > F.lit(1)
    empty = text == F.lit("")
    repeat = after_header & (text == F.col("header"))
    data = after_header & ~empty & ~(text == F.col("header"))
    got, want = F.col("_line_fields"), F.col("_header_fields")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return framed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(data).alias("data_lines"),
        count_if(empty).alias("empty_lines"),
        count_if(repeat).alias("extra_headers"),
        count_if(data & (got < want)).alias("short_lines"),
        count_if(data & (got > want)).alias("long_lines"),
        F.bool_or(F.col("line").endswith("\r")).alias("crlf"),
    ).select(
        "file_name",
        business_date("file_name").alias("business_date"),
        "lines",
        "data_lines",
        "empty_lines",
        "extra_headers",
        "short_lines",
        "long_lines",
        "crlf",
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Parsed data lines with the first failed check as ``reason`` (NULL when clean).

    Checks in order: ``field_count`` (fields differ from the header's),
    ``customer``, ``date``, ``product`` and ``units`` (the parsed value is NULL).
    """
    got, want = F.col("_line_fields"), F.col("_header_fields")
    bound = bind_fields(lines).select(
        "file_name",
        "line_no",
        F.col("_text").alias("line"),
        F.col("_cust").alias("customer_id"),
        lenient_date("_date").alias("transaction_date"),
        F.col("_product").alias("product"),
        lenient_units("_units").alias("units"),
        (got != want).alias("_bad_count"),
    )
    reason = (
        F.when(F.col("_bad_count"), F.lit("field_count"))
        .when(F.col("customer_id").isNull(), F.lit("customer"))
        .when(F.col("transaction_date").isNull(), F.lit("date"))
        .when(F.col("product").isNull(), F.lit("product"))
        .when(F.col("units").isNull(), F.lit("units"))
    )
    return bound.withColumn("reason", reason).drop("_bad_count")


def quarantine(checked: DataFrame) -> DataFrame:
    """The rejected lines of ``check_lines``: raw line (no ``\\r``) and reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def passing_rows(checked: DataFrame) -> DataFrame:
    """The clean rows of ``check_lines`` in the parsed-row shape."""
    return checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "customer_id", "transaction_date", "product", "units"
    )


def late_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows dated before their file's business day, with the days late."""
    with_day = parsed.select(
        "file_name",
        "line_no",
        business_date("file_name").alias("business_date"),
        "transaction_date",
    )
    return with_day.where(
        F.col("transaction_date").isNotNull()
        & (F.col("transaction_date") < F.col("business_date"))
    ).withColumn("days_late", F.datediff("business_date", "transaction_date"))


def canonical_till_sales(parsed: DataFrame) -> DataFrame:
    """Parsed till rows in the canonical sales shape."""
    return parsed.select("customer_id", "transaction_date", "product", "units")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data lines repeated within one file: the line (no ``\\r``), copies and first line number."""
    return (
        data_lines(lines)
        .groupBy("file_name", F.col("_text").alias("line"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") > F.lit(1))
    )


def store_of(file_name: Column | str = "file_name") -> Column:
    """The store a till file belongs to, from its ``sNNNN`` folder, printed as ``SNNNN``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    code = F.regexp_extract(c, r"(^|/)([sS][0-9]+)/", 2)
    return F.when(code != F.lit(""), F.upper(code))


def store_daily_sales(lines: DataFrame) -> DataFrame:
    """Per store and business day: files, sales rows, units, distinct customers and late rows.

    Files are counted from their first lines, so a file without any sales still
    shows up.  Rows first combine per (store, day, customer), so the exact distinct
    customer count needs no per-group set.
    """
    place = [store_of("file_name").alias("store"), business_date("file_name").alias("business_date")]
    keyed = parse_till_lines(lines).select(
        *place,
        "customer_id",
        "units",
        (F.col("transaction_date") < business_date("file_name")).alias("_late"),
    )
    per_customer = keyed.groupBy("store", "business_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("units").alias("_units"),
        F.count("units").alias("_known"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("_late_rows"),
    )
    totals = per_customer.groupBy(F.col("store").alias("_s"), F.col("business_date").alias("_d")).agg(
        F.sum("_rows").alias("sales"),
        F.when(F.sum("_known") > 0, F.sum("_units")).alias("units"),
        F.count("customer_id").alias("customers"),
        F.sum("_late_rows").alias("late_rows"),
    )
    firsts = lines.where(F.col("line_no") == 1).select(*place)
    files = firsts.groupBy("store", "business_date").agg(F.count(F.lit(1)).alias("files"))
    joined = files.join(
        totals, files["store"].eqNullSafe(totals["_s"]) & files["business_date"].eqNullSafe(totals["_d"]), "left"
    )
    none = F.lit(0)
    return joined.select(
        "store", "business_date", "files", F.coalesce("sales", none).alias("sales"), "units",
        F.coalesce("customers", none).alias("customers"), F.coalesce("late_rows", none).alias("late_rows"),
    )
