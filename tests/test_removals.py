"""Removed sales, erased customers and files of differing layouts, on made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from streakwise.plans import erase
from streakwise.plans.merge import SalesTable
from streakwise.session import fresh_folder
from streakwise.sources.delimited import file_columns, load_delimited
from streakwise.sources.extract import nightly_deliveries
from streakwise.sources.stores import FolderTables
from tests.conftest import rows_of

EXTRACT = "trans_id long, cust_id long, trans_date timestamp_ntz, product_sold string, units_sold int, extracted_at timestamp_ntz"


def sale(key, customer, night, product="A"):
    at = dt.datetime(2024, 1, night, 2)
    return (key, customer, at - dt.timedelta(hours=12), product, 1, at)


def test_sale_entered_again_after_its_removal_stays(spark):
    table = SalesTable(spark, fresh_folder(spark, "removals"), bucket_width=2)
    removals = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3)), (2, dt.datetime(2024, 1, 3)), (2, dt.datetime(2024, 1, 3)), (99, dt.datetime(2024, 1, 3))],
        "trans_id long, removed_at timestamp_ntz",
    )
    table.remove(removals)  # nothing kept yet
    table.apply(spark.createDataFrame([sale(1, 5, 2), sale(1, 5, 4), sale(2, 5, 2), sale(3, None, 2), sale(4, 6, 2)], EXTRACT))
    for _ in range(2):
        table.remove(removals)
        assert [r[0] for r in rows_of(table.read().select("trans_id"))] == [1, 3, 4]


def test_erased_sale_leaves_no_older_version(spark):
    extract = spark.createDataFrame(
        [sale(1, 5, 2), sale(1, 7, 3), sale(2, 7, 2), sale(2, 5, 3), sale(3, None, 2), sale(4, 5, 2), sale(4, 5, 2)], EXTRACT
    )
    left = erase.without_customers_in_extract(extract, [7])
    assert [tuple(r) for r in rows_of(left.select("trans_id", "cust_id"))] == [(2, 5), (3, None), (4, 5), (4, 5)]


def test_customer_numbers_in_any_script(spark):
    # Made-up spellings of 3067: plain, padded, full-width, Arabic-Indic; then texts that only look alike.
    same = ["3067", " 0003067\t", "３０６７", "٣٠٦٧", "\u00a03067"]
    other = ["30670", "3067a", "30 67", "-3067", "3067.0", "", None]
    df = spark.createDataFrame([(t,) for t in same + other], "t string")
    got = df.where(erase.is_customer(df["t"], [3067, 1])).collect()
    assert {r.t for r in got} == set(same)


def test_layouts_load_by_name_with_common_types(spark):
    # Made-up files: one column in both with different types, one in each alone, one file without data.
    files = {"a": ["n|x", "1|2024-01-05", "2|"], "b": ["y|n\r", "1e2|07x\r", "|\r", "y|n"], "c": ["n"]}
    rows = [(f, i, t) for f, lines in files.items() for i, t in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    store = FolderTables(spark, fresh_folder(spark, "layouts"))
    report = load_delimited(lines, store, "rows")
    assert rows_of(report) == [
        ("a", 1, "n", "BIGINT", 2),
        ("a", 2, "x", "DATE", 1),
        ("b", 1, "y", "DOUBLE", 1),
        ("b", 2, "n", "STRING", 1),
        ("c", 1, "n", "STRING", 0),
    ]
    loaded = store.read("rows")
    assert dict(loaded.dtypes) == {"n": "string", "x": "date", "y": "double"}
    assert rows_of(loaded.select("n", "x", "y")) == [
        ("07x", None, 100.0), ("1", dt.date(2024, 1, 5), None), ("2", None, None), (None, None, None),
    ]
    assert {r.data_type for r in file_columns(lines, infer_types=False).collect()} == {"STRING"}


def test_monitor_flags_a_missing_and_a_large_night(spark):
    nights = [n for n in range(1, 9) for _ in range(2)] + [10] * 9
    rows = [sale(i, 1, n) for i, n in enumerate(nights)]
    got = nightly_deliveries(spark.createDataFrame(rows, EXTRACT))
    assert [r.extract_day.day for r in got.where("alert").orderBy("extract_day").collect()] == [9, 10]
