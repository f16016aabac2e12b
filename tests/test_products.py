"""Repaired product codes and product sequences."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from streakwise.models.sequences import product_sequences
from streakwise.operators.code_repairs import code_repairs, with_repairs
from streakwise.queries import duckdb_statement, jobs
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_code_repairs_query(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert_same_rows(jobs.product_code_repairs(spark, tables), duckdb_statement("product_code_repairs"), tables)


def test_code_repairs_and_repaired_rows(spark):
    codes = spark.createDataFrame([("ABCD123",), ("ABCD124",), ("XYZW900",), (None,)], "code string")
    texts = ["ABCD123", " abcd123 a note", "ABCD12", "XYW90", "XW90", "", "  ", None, "X" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, product string")
    repairs = code_repairs(rows.select("product").distinct(), codes)
    found = {r.product: (r.repaired_product, r.distance) for r in repairs.collect()}
    assert found == {
        " abcd123 a note": ("ABCD123", 0), "ABCD12": (None, 1), "XYW90": ("XYZW900", 2), "XW90": (None, None),
        "": (None, None), "  ": (None, None), "X" * 3000: (None, None),
    }
    repaired = dict(with_repairs(rows, repairs).collect())
    assert repaired == dict(enumerate(texts)) | {1: "ABCD123", 3: "XYZW900"}


@pytest.mark.parametrize("one_in", [2, 5])
def test_sequences_equal_trying_all(spark, one_in):
    rng = random.Random(9)
    sales = [(rng.randint(1, 23), rng.choice("abcd"), rng.randint(1, 9)) for _ in range(170)]

    def follows(days: dict[int, set[str]], sequence: tuple[str, ...]) -> bool:
        wanted = list(sequence)
        for day in sorted(days):
            if wanted and wanted[0] in days[day]:
                wanted.pop(0)
        return not wanted

    customers: dict[int, dict[int, set[str]]] = {}
    for customer, product, day in sales:
        customers.setdefault(customer, {}).setdefault(day, set()).add(product)
    expected = {}
    for length in range(2, 10):
        for sequence in itertools.product("abcd", repeat=length):
            if length > 2 and sequence[:-1] not in expected:
                continue
            count = sum(follows(days, sequence) for days in customers.values())
            if count * one_in >= len(customers):
                expected[sequence] = count
    rows = [(c, p, dt.date(2024, 1, d)) for c, p, d in sales] + [(None, "a", dt.date(2024, 1, 1)), (1, None, None)]
    df = spark.createDataFrame(rows, "cust_id long, product_sold string, day date")
    found = product_sequences(df, one_in).collect()
    assert {tuple(r.sequence): r.customers for r in found} == expected and len(found) == len(expected)
    assert product_sequences(df.limit(0)).count() == 0
