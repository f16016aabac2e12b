"""Approximate reports (checked against exact counts), stand-in summaries and SQL forms."""

from __future__ import annotations

import math

import pytest

from streakwise.queries import approx, duckdb_statement, sales
from tests.conftest import assert_same_rows, duckdb_rows, rows_of

CUR = """WITH cur AS (SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1)"""


def _within(est, exact, rel):
    return abs(est - exact) <= max(1, rel * exact)


@pytest.mark.parametrize(
    "name, exact_sql",
    [
        ("approx_customers_per_product",
         f"{CUR} SELECT product_sold, count(DISTINCT cust_id) FROM cur WHERE product_sold IS NOT NULL GROUP BY 1"),
        ("approx_daily_active_customers",
         f"{CUR} SELECT CAST(trans_date AS DATE), count(DISTINCT cust_id) FROM cur WHERE trans_date IS NOT NULL GROUP BY 1"),
    ],
)
def test_distinct_estimates_within_bounds(spark, sf001, name, exact_sql):
    got = dict(rows_of(getattr(approx, name)(spark, sf001)))
    exact = dict(duckdb_rows(exact_sql, sf001)[1])
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k], 0.10) for k in exact)
    assert sum(_within(got[k], exact[k], 0.06) for k in exact) >= 0.99 * len(exact)


def test_units_quantiles_are_close_ranks(spark, sf001):
    got = {r[0]: r[1:] for r in rows_of(approx.approx_units_quantiles(spark, sf001))}
    values = {}
    for p, u in duckdb_rows(f"{CUR} SELECT product_sold, units_sold FROM cur WHERE product_sold IS NOT NULL AND units_sold IS NOT NULL", sf001)[1]:
        values.setdefault(p, []).append(u)
    assert set(got) == set(values)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9, 0.99), got[p]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_products_exact_enough(spark, sf001):
    got = dict(rows_of(approx.approx_top_products(spark, sf001)))
    counts = dict(duckdb_rows(f"{CUR} SELECT product_sold, count(*) FROM cur GROUP BY 1", sf001)[1])
    n = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_streak_quantiles(spark, sf001):
    (p50, p90, p99, top), = rows_of(approx.approx_streak_quantiles(spark, sf001))
    streaks = sorted(r[1] for r in rows_of(sales.longest_streak(spark, sf001)) if r[0] is not None)
    assert top == streaks[-1]
    n = len(streaks)
    for q, est in ((0.5, p50), (0.9, p90), (0.99, p99)):
        ranks = [i + 1 for i, v in enumerate(streaks) if v == est]
        assert min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def test_summary_sql_equals_dataframe_form(spark, sf001):
    assert rows_of(sales.customer_summary_sql(spark, sf001)) == rows_of(sales.customer_summary(spark, sf001))
    one = rows_of(sales.customer_summary_sql(spark, sf001, cust_id=9900001))
    assert one and all(r[0] == "9900001" for r in one)
    assert one == [r for r in rows_of(sales.customer_summary(spark, sf001)) if r[0] == "9900001"]


def test_top_products_statement(spark, sf001):
    assert_same_rows(approx.approx_top_products(spark, sf001), duckdb_statement("approx_top_products"), sf001)


def test_metric_sql_for_one_customer(spark, sf001):
    one = rows_of(sales.longest_streak_sql(spark, sf001, cust_id=9900001))
    assert len(one) == 1 and one[0][0] == 9900001
