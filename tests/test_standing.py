"""The standing of customers before each sale, against a statement that compares all pairs of sales."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from streakwise.operators.standing import with_standing
from streakwise.queries import duckdb_statement, sales
from streakwise.sources.extract import current_sales
from tests.conftest import assert_same_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_query(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same_rows(sales.sales_with_standing(spark, tables), duckdb_statement("sales_with_standing"), tables)


def test_customers_followed_in_parts(spark, sf0001):
    current = current_sales(spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet")))
    assert_same_rows(with_standing(current, part_sales=20), duckdb_statement("sales_with_standing"), sf0001)


def test_parts_give_the_same_for_ties_and_returns(spark):
    """Made-up sales with few products and times, so that totals tie, fall and are unknown."""
    rng, start = random.Random(7), dt.datetime(2024, 5, 1)
    rows = [
        (i, rng.choice([1, 1, 1, 2, None]), start + dt.timedelta(hours=6 * rng.randint(0, 60)), rng.choice(["a", "b", "é", None]),
         rng.choice([-2, -1, 0, 1, 2, None]))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "trans_id long, cust_id long, trans_date timestamp_ntz, product_sold string, units_sold int")
    whole = rows_of(with_standing(df))
    assert whole == rows_of(with_standing(df, part_sales=50)) and len(whole) == 600
    assert with_standing(df.limit(0)).count() == 0
