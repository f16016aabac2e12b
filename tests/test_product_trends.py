"""Repurchase times and lasting shifts of daily sales, and the customer lookup."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from streakwise.operators.product_trends import level_stretches
from streakwise.plans.lookup import CustomerSales
from streakwise.queries import duckdb_statement, jobs, sales
from streakwise.session import fresh_folder
from tests.conftest import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_time_to_next_purchase(spark, request, scale):
    tables = request.getfixturevalue(scale)
    got = sales.time_to_next_purchase(spark, tables).withColumn("not_returned", F.round("not_returned", 9))
    assert_same_rows(got, duckdb_statement("time_to_next_purchase"), tables)


def all_cuts(n: int, least: int):
    """Every way to cut n values into stretches of at least ``least``; a short series stays whole."""
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k == 0 or all(b - a >= least for a, b in itertools.pairwise(edges)):
                yield list(itertools.pairwise(edges))


def test_stretches_equal_trying_all_cuts():
    rng = random.Random(8)

    def spread(values):
        return sum(v * v for v in values) - Fraction(sum(values) ** 2, len(values))

    for _ in range(150):
        n, least = rng.randint(1, 11), rng.randint(1, 4)
        series = [rng.choice([0, 0, 1, 9, 10]) for _ in range(n)]
        price = 2 * math.log(n) * float(spread(series) / n)

        def cost(cuts, series=series, price=price):
            total = float(sum(spread(series[a:b]) for a, b in cuts)) + price * len(cuts)
            return round(total, 7), len(cuts), cuts

        assert level_stretches(np.array(series), least) == min(all_cuts(n, least), key=cost), (series, least)


def test_sales_shifts_cover_all_days(spark, sf001):
    statement = """
        WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1)
        SELECT product_sold, count(*) FROM cur WHERE trans_date IS NOT NULL AND product_sold IS NOT NULL GROUP BY 1"""
    found = sales.product_sales_shifts(spark, sf001).orderBy("product_sold", "first_day").collect()
    products = {p: list(rows) for p, rows in itertools.groupby(found, key=lambda r: r.product_sold)}
    counted = dict(duckdb_rows(statement, sf001)[1])
    assert products.keys() == counted.keys()
    for product, rows in products.items():
        assert all((b.first_day - a.last_day).days == 1 for a, b in itertools.pairwise(rows))
        assert (rows[0].first_day, rows[-1].last_day) == (found[0].first_day, max(r.last_day for r in found))
        assert round(sum(r.mean_sales * ((r.last_day - r.first_day).days + 1) for r in rows), 6) == counted[product]


def test_customer_lookup(spark, sf001):
    assert_same_rows(jobs.customer_sales_lookup(spark, sf001), duckdb_statement("customer_sales_lookup"), sf001)


def test_lookup_finds_every_customer_in_few_files(spark):
    rows = spark.range(40_000).selectExpr("id AS trans_id", "if(id % 10 = 0, 5, if(id % 11 = 0, null, id % 3000)) AS cust_id")
    store = CustomerSales(spark, fresh_folder(spark, "lookup-test"))
    store.write(rows)
    assert store.table.read().count() == 40_000
    known = [r[0] for r in rows.select("cust_id").distinct().collect()]
    assert store.find([*known, 5, -1]).count() == rows.where("cust_id IS NOT NULL").count()
    found = store.find([1234])
    assert found.count() == rows.where("cust_id = 1234").count() > 0
    assert found.select(F.input_file_name()).distinct().count() == 1
