"""Hand-worked till files: ties, NULLs, lenient casts, padding, layouts and line faults."""

from __future__ import annotations

import os

import pytest

from streakwise.functions import pad_customer_text
from streakwise.operators import customer_summary
from streakwise.plans.file_job import land_raw_sales, run_file_job, summarise_till_files
from streakwise.session import fresh_folder
from streakwise.sources.delimited import read_delimited, read_transactions
from streakwise.sources.stores import FolderTables
from streakwise.sources.till import read_till_files
from tests.conftest import rows_of

# Made-up till lines covering the awkward cases; the comment beside each group says what it pins.
EDGE_LINES = [
    "custId|transactionDate|productSold|unitsSold",
    # units decide, not purchase count; days 10, 11, 14, 15, 16 give a streak of 3
    "0000001|2011-08-10|A|1",
    "0000001|2011-08-11|A|1",
    "0000001|2011-08-14|A|1",
    "0000001|2011-08-15|A|1",
    "0000001|2011-08-16|B|5",
    # a tie gives two rows; a repeated day counts once
    "0000002|2011-08-10|A|2",
    "0000002|2011-08-10|A|3",
    "0000002|2011-08-10|B|5",
    # identical rows both add; the streak crosses a year end
    "0000003|2011-12-31|A|2",
    "0000003|2011-12-31|A|2",
    "0000003|2012-01-01|B|3",
    # returns subtract; leap day; unsorted input
    "0000004|2012-03-01|A|5",
    "0000004|2012-02-28|A|-4",
    "0000004|2012-02-29|B|2",
    # a NULL total loses even to a negative one; the time of day is dropped
    "0000005|2011-08-10 23:59:59|A|abc",
    "0000005|2011-08-11 00:00:01|B|-1",
    # all totals NULL: all products tie; only NULL days: streak 1
    "0000006||A|",
    "0000006|10/08/2011|B|",
    # 3.7 truncates to 3 and ties
    "0000007|2011-08-10|A|3.7",
    "0000007|2011-08-12|B|3",
    # a NULL product can win; a NULL date breaks no streak; 1990 is no lower bound
    "0000008|||9",
    "0000008|1989-12-31|A|1",
    "0000008|1990-01-01|A|1",
    # padding after grouping keeps the two spellings apart
    "42|2011-08-10|A|1",
    "0000042|2011-08-11|B|1",
    # longer ids keep their first seven characters
    "12345678|2011-08-10|A|1",
    # an empty customer is a NULL key that matches nothing
    "|2011-08-10|A|1",
]

EXPECTED = sorted(
    [
        ("0000001", "B", 3),
        ("0000002", "A", 1),
        ("0000002", "B", 1),
        ("0000003", "A", 2),
        ("0000004", "B", 3),
        ("0000005", "B", 2),
        ("0000006", "A", 1),
        ("0000006", "B", 1),
        ("0000007", "A", 1),
        ("0000007", "B", 1),
        ("0000008", None, 2),
        ("0000042", "A", 1),
        ("0000042", "B", 1),
        ("1234567", "A", 1),
        (None, "A", None),
        (None, None, 1),
    ],
    key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
)


def _write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(end.join(lines))


def _reordered(lines: list[str]) -> list[str]:
    """The same rows in the newer layout: date first, then a store column."""
    out = ["transactionDate|custId|productSold|unitsSold|storeId"]
    for line in lines[1:]:
        c, d, p, u = line.split("|")
        out.append("|".join([d, c, p, u, "S0001"]))
    return out


@pytest.fixture
def folder(spark):
    path = fresh_folder(spark, "edge")
    os.makedirs(path)
    return path


def test_edge_summary(spark, folder):
    _write(folder, "till/s0001/2011/08/transactions_20110810.psv", EDGE_LINES)
    assert rows_of(summarise_till_files(spark, folder)) == EXPECTED


def test_layouts_line_ends_and_split_files_give_the_same_summary(spark, folder):
    half = len(EDGE_LINES) // 2
    _write(folder, "till/s0001/a/transactions_20110810.psv", EDGE_LINES[:half], end="\r\n")
    _write(folder, "till/s0002/b/transactions_20110811.psv", _reordered([EDGE_LINES[0]] + EDGE_LINES[half:]))
    assert rows_of(summarise_till_files(spark, folder)) == EXPECTED


def test_line_faults(spark, folder):
    header = EDGE_LINES[0]
    lines = [header, "0000009|2024-01-01|X", "0000009|2024-01-02|X|2|extra", "", header, "0000009|2024-01-03|Y|1"]
    _write(folder, "till/s0001/transactions_20240103.psv", lines, end="\r\n")
    parsed = rows_of(read_till_files(spark, folder).select("line_no", "line"))
    assert len(parsed) == 6 and parsed[3] == (4, "\r")
    # too few fields: units NULL; too many: surplus dropped; empty line and repeated header skipped
    assert rows_of(summarise_till_files(spark, folder)) == [("0000009", "X", 3)]
    store = FolderTables(spark, fresh_folder(spark, "edge-raw"))
    raw = rows_of(land_raw_sales(spark, folder, store, "transactions", "overwrite"))
    assert [(r[1], r[3], r[5]) for r in raw] == [(2, "2024-01-01", None), (3, "2024-01-02", 2), (6, "2024-01-03", 1)]


def test_header_only_file(spark, folder):
    _write(folder, "till/s0001/transactions_20240101.psv", [EDGE_LINES[0]])
    df = summarise_till_files(spark, folder)
    assert df.columns == ["customer_id", "favourite_product", "longest_streak"]
    assert rows_of(df) == []


def test_job_appends_and_overwrites(spark, folder):
    _write(folder, "till/s0001/transactions_20110810.psv", EDGE_LINES)
    store = FolderTables(spark, fresh_folder(spark, "edge-target"))
    once = rows_of(run_file_job(spark, folder, store, "customers", preview=0))
    twice = rows_of(run_file_job(spark, folder, store, "customers", preview=50))
    assert once == EXPECTED and len(twice) == 2 * len(EXPECTED)
    assert rows_of(run_file_job(spark, folder, store, "customers", "overwrite", preview=0)) == EXPECTED


def test_uniform_csv_reader_matches(spark, folder):
    _write(folder, "transactions.psv", EDGE_LINES)
    sales = read_transactions(spark, os.path.join(folder, "transactions.psv"))
    assert rows_of(customer_summary(sales, pad_customer_text)) == EXPECTED


def test_generic_reader_defaults(spark, folder):
    _write(folder, "plain.csv", ["0000042,3", "7,x"])
    df = read_delimited(spark, os.path.join(folder, "plain.csv"), infer_schema=True)
    assert df.columns == ["_c0", "_c1"]
    assert sorted(r[0] for r in df.collect()) == [7, 42]


def test_files_without_units_still_give_streaks(spark, folder):
    # Made-up file of an older till that wrote no units column.
    lines = ["custId|transactionDate|productSold", "0000010|2024-01-01|A", "0000010|2024-01-02|B"]
    _write(folder, "till/s0003/transactions_20240102.psv", lines)
    assert rows_of(summarise_till_files(spark, folder)) == [("0000010", "A", 2), ("0000010", "B", 2)]


def test_folder_names_with_awkward_characters(spark):
    root = fresh_folder(spark, "odd name+'x %")
    lines = [EDGE_LINES[0], "0000011|2024-01-01|A|1"]
    _write(root, "till/s 1+/transactions_20240101.psv", lines)
    names = {r[0] for r in read_till_files(spark, root).select("file_name").collect()}
    assert names == {"till/s 1+/transactions_20240101.psv"}
