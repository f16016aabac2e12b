"""Answers for any period from stored summaries against the sales themselves."""

from __future__ import annotations

import datetime as dt
import random

from streakwise.plans import periods as stored
from streakwise.queries import duckdb_statement, periods
from streakwise.session import fresh_folder
from tests.conftest import assert_same_rows, duckdb_rows


def test_cover_holds_exactly_the_days():
    rng = random.Random(5)
    for _ in range(300):
        first = stored.EPOCH + dt.timedelta(days=rng.randint(-900, 30_000))
        last = first + dt.timedelta(days=rng.randint(0, 3000))
        days = [d for level, block in stored.cover(first, last) for d in range(block * 8**level, (block + 1) * 8**level)]
        assert days == list(range((first - stored.EPOCH).days, (last - stored.EPOCH).days + 1))


def test_streaks_query(spark, sf001, odd):
    for tables in (sf001, odd):
        statement = duckdb_statement("longest_streak_in_any_period")
        assert_same_rows(periods.longest_streak_in_any_period(spark, tables), statement, tables)


def test_streaks_in_random_periods(spark):
    """Made-up dense purchase days around 1970, so that runs cross the borders of all blocks."""
    rng = random.Random(6)
    bought = {c: {d for d in range(-600, 700) if rng.random() < share} for c, share in ((1, 0.6), (2, 0.97), (None, 0.999))}
    day = [stored.EPOCH + dt.timedelta(days=d) for d in range(-600, 700)]
    rows = [(c, day[d + 600]) for c, days in bought.items() for d in days]
    store = stored.streak_summaries(spark, fresh_folder(spark, "streak-test"))
    stored.store_streaks(store, spark.createDataFrame([*rows, *rows[:9], (1, None)], "customer_id int, day date"))
    asked = [tuple(sorted((rng.randint(-700, 800), rng.randint(-700, 800)))) for _ in range(40)]
    expected = set()
    for first, last in asked:
        for customer, days in bought.items():
            best = run = 0
            for d in range(first, last + 1):
                run = run + 1 if d in days else 0
                best = max(best, run)
            if best:
                expected.add((first, last, customer, best))
    dates = [tuple(stored.EPOCH + dt.timedelta(days=d) for d in p) for p in asked]
    got = stored.longest_streaks_in(store, [*dates, dates[0]]).collect()
    assert len(got) == len(expected)
    assert {((r[0] - stored.EPOCH).days, (r[1] - stored.EPOCH).days, r[2], r[3]) for r in got} == expected


def test_distinct_customers_query(spark, sf001):
    exact = {r[:3]: r[3] for r in duckdb_rows(duckdb_statement("distinct_customers_any_period"), sf001)[1]}
    got = {tuple(r)[:3]: r.customers for r in periods.distinct_customers_any_period(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(max(0, abs(got[k] - n) - 1) / n for k, n in exact.items())
    assert errors[int(0.99 * len(errors))] <= 0.06 and errors[-1] <= 0.1
