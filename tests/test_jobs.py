"""Jobs that write and read back: refresh, summary files, tables and served-table upkeep."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streakwise.plans import served
from streakwise.queries import jobs
from streakwise.session import fresh_folder
from streakwise.sources.files import read_summary_files, write_summary_files
from streakwise.sources.stores import FolderTables, hash_predicates, open_tables
from tests.conftest import rows_of

SUMMARY_SCHEMA = "customer_id STRING, favourite_product STRING, longest_streak BIGINT"


def test_summary_files_round_trip_keeps_nulls_and_empty_text(spark):
    # Made-up rows: NULLs and an empty product text in every position.
    rows = [("0000001", "A", 3), (None, "B", 1), ("0000002", None, None), ("0000003", "", 2)]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    for fmt in ("psv", "parquet"):
        folder = fresh_folder(spark, "files-test")
        write_summary_files(df, folder, fmt, "append")
        write_summary_files(df, folder, fmt, "append")
        assert len(rows_of(read_summary_files(spark, folder, fmt))) == 8
        write_summary_files(df, folder, fmt, "overwrite")
        back = read_summary_files(spark, folder, fmt)
        assert back.schema.simpleString() == df.schema.simpleString()
        assert rows_of(back) == rows_of(df)


def test_write_append_and_overwrite(spark, sf001):
    once = rows_of(jobs.write_summary_overwrite(spark, sf001))
    twice = rows_of(jobs.write_summary_append(spark, sf001))
    assert sorted(once + once, key=repr) == sorted(twice, key=repr)
    assert len(once) > 0


def test_dedup_and_upsert(spark):
    # Made-up served rows with repeats, a tie and NULL keys.
    served_rows = [
        ("0000001", "A", 2), ("0000001", "A", 2), ("0000001", "B", 2),
        ("0000002", "C", 1), (None, "X", None), (None, "X", None), ("0000003", None, 4),
    ]
    fresh_rows = [("0000001", "Z", 5), (None, None, 1), ("0000009", "Q", 1)]
    s = spark.createDataFrame(served_rows, SUMMARY_SCHEMA)
    f = spark.createDataFrame(fresh_rows, SUMMARY_SCHEMA)
    assert rows_of(served.dedup_served(s)) == sorted(
        set(served_rows), key=lambda r: tuple((x is None, x or 0) for x in r)
    )
    merged = rows_of(served.upsert_served(s, f))
    assert merged == rows_of(spark.createDataFrame([("0000002", "C", 1), ("0000003", None, 4)] + fresh_rows, SUMMARY_SCHEMA))
    again = rows_of(served.upsert_served(served.upsert_served(s, f), f))
    assert again == merged


def test_rewrite_table_in_place(spark):
    rows = [("0000001", "A", 2), ("0000001", "A", 2), (None, None, None), (None, None, None)]
    store = FolderTables(spark, fresh_folder(spark, "rewrite-test"))
    store.write(spark.createDataFrame(rows, SUMMARY_SCHEMA), "customers", "overwrite")
    out = served.rewrite_table(store, "customers", served.dedup_served)
    assert rows_of(out) == [("0000001", "A", 2), (None, None, None)]


def test_changes_statuses(spark):
    old = spark.createDataFrame(
        [("1", "A", 1), ("1", "A", 1), ("2", "B", 2), ("3", "C", None), ("4", "D", 1)], SUMMARY_SCHEMA
    )
    new = spark.createDataFrame([("1", "A", 1), ("2", "B", 3), ("3", "C", None), ("5", "E", 1)], SUMMARY_SCHEMA)
    got = dict(rows_of(served.summary_changes(old, new)))
    assert got == {"1": "same", "2": "changed", "3": "same", "4": "gone", "5": "new"}


def test_store_choice_and_predicates(spark):
    assert isinstance(open_tables(spark, "/tmp/x"), FolderTables)
    preds = hash_predicates("ABS(HASHTEXT(customer_id))", 3)
    assert len(preds) == 3 and "IS NULL" in preds[0]
    with pytest.raises(ValueError):
        FolderTables(spark, "/tmp/x").write(spark.range(1), "t", "upsert")
