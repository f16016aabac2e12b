"""Randomised checks: the Spark summary against a brute-force one, and its invariances."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streakwise.functions import pad_customer_number
from streakwise.operators import customer_summary, streak_runs, purchase_days
from tests.conftest import rows_of

SCHEMA = "customer_id BIGINT, transaction_date DATE, product STRING, units INT"
BASE = dt.date(2024, 2, 25)

sale = st.tuples(
    st.one_of(st.none(), st.integers(1, 4), st.just(12345678)),
    st.one_of(st.none(), st.integers(0, 9).map(lambda d: BASE + dt.timedelta(days=d))),
    st.one_of(st.none(), st.sampled_from(["A", "B", "a", "B "])),
    st.one_of(st.none(), st.integers(-3, 5)),
)
sales_lists = st.lists(sale, min_size=0, max_size=30)


def brute_summary(rows):
    """The summary by plain Python: per customer, winners and longest run of distinct days."""
    out = []
    customers = {r[0] for r in rows}
    for c in customers:
        mine = [r for r in rows if r[0] == c]
        totals = {}
        for _, _, p, u in mine:
            t = totals.setdefault(p, None)
            if u is not None:
                totals[p] = (t or 0) + u
        numbers = [t for t in totals.values() if t is not None]
        best = max(numbers) if numbers else None
        winners = [p for p, t in totals.items() if t == best]
        days = sorted({d for _, d, _, _ in mine if d is not None})
        longest, run = (1 if any(d is None for _, d, _, _ in mine) else 0), 0
        for i, d in enumerate(days):
            run = run + 1 if i and (d - days[i - 1]).days == 1 else 1
            longest = max(longest, run)
        pid = None if c is None else str(c).zfill(7)[:7]
        if c is None:
            out += [(None, p, None) for p in winners] + [(None, None, longest)]
        else:
            out += [(pid, p, longest) for p in winners]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales_lists)
def test_summary_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(customer_summary(df, pad_customer_number)) == brute_summary(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales_lists, st.integers(-400, 400))
def test_invariances(spark, rows, shift):
    df = spark.createDataFrame(rows, SCHEMA)
    base = rows_of(customer_summary(df, pad_customer_number))
    # Order and partitioning change nothing.
    assert rows_of(customer_summary(df.repartition(7).orderBy("units"), pad_customer_number)) == base
    # Shifting every date by the same number of days changes neither metric.
    moved = [(c, d + dt.timedelta(days=shift) if d else None, p, u) for c, d, p, u in rows]
    assert rows_of(customer_summary(spark.createDataFrame(moved, SCHEMA), pad_customer_number)) == base
    # Runs of a customer add up to its distinct days.
    runs = rows_of(streak_runs(purchase_days(df)).groupBy("customer_id").sum("days"))
    days = rows_of(purchase_days(df).groupBy("customer_id").count())
    assert runs == days


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sale.filter(lambda r: r[3] is not None), min_size=1, max_size=20))
def test_doubling_changes_no_winner_or_streak(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(customer_summary(df.unionAll(df))) == rows_of(customer_summary(df))


@st.composite
def presence_intervals(draw):
    """Made-up purchase-day intervals for two customers, with days leaving and returning."""
    rows = []
    for cust in (1, None):
        for day in draw(st.lists(st.one_of(st.none(), st.integers(0, 12)), max_size=8, unique=True)):
            t = draw(st.integers(0, 5))
            for _ in range(draw(st.integers(1, 3))):
                start = t + draw(st.integers(0, 3))
                end = draw(st.one_of(st.none(), st.integers(start + 1, start + 6)))
                rows.append((cust, day, start, end))
                if end is None:
                    break
                t = end
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(presence_intervals())
def test_streaks_on_change_days_equal_brute_force(spark, rows):
    from streakwise.plans.backfill import streaks_on_change_days

    def date(n):
        return None if n is None else BASE + dt.timedelta(days=n)

    df = spark.createDataFrame(
        [(c, date(d), date(f), date(t)) for c, d, f, t in rows],
        "customer_id BIGINT, day DATE, valid_from DATE, valid_to DATE",
    )
    changes = {c: sorted({x for r in rows if r[0] == c for x in r[2:] if x is not None}) for c in {r[0] for r in rows}}
    ks = spark.createDataFrame([(c, [date(k) for k in at]) for c, at in changes.items()], "customer_id BIGINT, ks ARRAY<DATE>")
    got = {}
    for f, t, c, n in streaks_on_change_days(df, ks).collect():
        for k in range((f - BASE).days, min((t - BASE).days, 30)):
            got[(c, k)] = n
    want = {}
    for c in {r[0] for r in rows}:
        for k in range(30):
            present = {d for cc, d, f, t in rows if cc == c and f <= k and (t is None or k < t)}
            if not present:
                continue
            days = sorted(d for d in present if d is not None)
            best, run = (1 if None in present else 0), 0
            for i, d in enumerate(days):
                run = run + 1 if i and d - days[i - 1] == 1 else 1
                best = max(best, run)
            want[(c, k)] = best
    assert got == want
