"""Daily snapshots in one pass against every day recomputed from scratch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from streakwise.plans.backfill import backfill, favourites_on_change_days, version_intervals
from streakwise.queries import duckdb_statement, state
from streakwise.session import fresh_folder
from streakwise.sources.tables import read_table
from tests.conftest import assert_same_rows, rows_of


def test_backfill_equals_daily_recompute(spark, sf0001):
    assert_same_rows(state.daily_refresh_backfill(spark, sf0001), duckdb_statement("daily_refresh_backfill"), sf0001)


def test_backfill_resumes_at_first_missing_day(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    path = fresh_folder(spark, "snapshots-resume")
    first, mid, last = dt.date(2024, 3, 1), dt.date(2024, 3, 20), dt.date(2024, 4, 30)
    part = rows_of(backfill(spark, extract, path, first, mid))
    whole = rows_of(backfill(spark, extract, path, first, last))
    fresh = rows_of(backfill(spark, extract, fresh_folder(spark, "snapshots-fresh"), first, last))
    assert whole == fresh
    assert [r for r in whole if r[0] <= mid] == part
    assert {r[0] for r in whole} <= {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}


def test_snapshot_never_changes_before_extract_day(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    cut = dt.date(2024, 6, 1)
    early = extract.where(F.to_date("extracted_at") < F.lit(cut))
    a = rows_of(backfill(spark, extract, fresh_folder(spark, "snap-a"), dt.date(2024, 5, 1), dt.date(2024, 5, 31)))
    b = rows_of(backfill(spark, early, fresh_folder(spark, "snap-b"), dt.date(2024, 5, 1), dt.date(2024, 5, 31)))
    assert a == b


def test_versions_of_a_sale_are_shuffled_once(spark, sf0001):
    plan = version_intervals(read_table(spark, sf0001, "tx_extract"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_is_worked_out_in_one_pass(spark, sf0001):
    """One shuffle by sale, one by changed total or day and one by customer."""
    plan = state.summary_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("FileScan") == 1


def test_favourites_with_unknown_units_ties_and_a_gap(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 6)]
    # Customer 1 has only unknown units first, then a known total, then nothing, then a tie; so has NULL.
    series = [("a", 0, 1, 0, 0), ("b", 0, 2, 0, 0), ("a", 1, 2, -5, 1), ("a", 3, None, 4, 1), ("c", 3, 4, 4, 1), ("c", 4, None, 3, 1)]
    rows = [(c, p, day[a], None if b is None else day[b], u, n) for c in (1, None) for p, a, b, u, n in series]
    names = "customer_id long, product string, valid_from date, valid_to date, units_sum long, units_known long"
    ks = spark.createDataFrame([(1, day), (None, day)], "customer_id long, ks array<date>")
    found = favourites_on_change_days(spark.createDataFrame(rows, names), ks).collect()
    wanted = {(0, "a"), (0, "b"), (1, "a"), (3, "a"), (3, "c"), (4, "a")}
    assert len(found) == 12
    assert {(r.customer_id, day.index(r.k), r.favourite_product) for r in found} == {(c, *w) for c in (1, None) for w in wanted}
    assert all(r.next_k == (day[day.index(r.k) + 1] if r.k < day[4] else dt.date(9999, 12, 31)) for r in found)
