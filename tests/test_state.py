"""Keyed sales table merges and the incremental summary against full recomputation."""

from __future__ import annotations

import os

import pytest

from streakwise.plans.incremental import SummaryState
from streakwise.plans.merge import SalesTable, apply_batches, extract_day_list, extract_days
from streakwise.plans.refresh import summary_as_of
from streakwise.queries import duckdb_statement, sales, state
from streakwise.session import fresh_folder
from streakwise.sources.layers import LayeredTables
from streakwise.sources.versions import VersionedTable
from tests.conftest import assert_same_rows, rows_of


def test_merge_equals_current_sales(spark, sf001):
    assert_same_rows(state.extract_merge_into_sales(spark, sf001), duckdb_statement("extract_current_sales"), sf001)


def test_incremental_summary_matches_each_night(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    days = extract_day_list(extract)
    st = SummaryState(spark, fresh_folder(spark, "state-test"))
    checks = {days[0], days[1], days[4], days[10]}
    for d in days[:11]:
        st.apply(extract_days(extract, d), str(d))
        if d in checks:
            assert rows_of(st.summary()) == rows_of(summary_as_of(extract, d)), d
    st.apply(extract_days(extract, days[11], days[-1]), str(days[-1]))
    assert rows_of(st.summary()) == rows_of(summary_as_of(extract))
    # A repeated batch is skipped; the summary stays.
    st.apply(extract_days(extract, days[3]), str(days[3]))
    assert rows_of(st.summary()) == rows_of(summary_as_of(extract))


def _stop_once(monkeypatch, owner, name, when=lambda *a: True):
    """Make ``owner.name`` raise the first time ``when`` holds, as a stopped job would."""
    original = getattr(owner, name)
    state = {"stopped": False}

    def stopping(*args, **kwargs):
        if not state["stopped"] and when(*args, **kwargs):
            state["stopped"] = True
            raise RuntimeError("stopped")
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, stopping)


def test_restart_after_stop_anywhere(spark, sf0001, monkeypatch):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    days = extract_day_list(extract)
    expected_summary = rows_of(summary_as_of(extract))
    expected_sales = rows_of(sales.extract_current_sales(spark, sf0001))
    stops = [(LayeredTables, "_write", lambda tables, table, rows, n=name: table == n) for name in ("sales", "days", "summary")]
    stops.append((LayeredTables, "_publish", lambda *a: True))
    for owner, name, when in stops:
        with monkeypatch.context() as m:
            st = SummaryState(spark, fresh_folder(spark, "state-restart"))
            st.apply(extract_days(extract, days[0], days[20]), str(days[20]))
            _stop_once(m, owner, name, when)
            batch = extract_days(extract, days[21], days[-1])
            with pytest.raises(RuntimeError):
                st.apply(batch, str(days[-1]))
            assert st.state.label() == str(days[20])
            st.apply(batch, str(days[-1]))
            assert rows_of(st.summary()) == expected_summary, name
            assert rows_of(st.sales()) == expected_sales, name


def test_batches_resume(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    days = extract_day_list(extract)
    table = SalesTable(spark, fresh_folder(spark, "merge-resume"), bucket_width=500)
    apply_batches(table, extract, [(d, d) for d in days[:5]])
    assert table.table.label() == str(days[4])
    apply_batches(table, extract, [(d, d) for d in days[:5]] + [(days[5], days[-1])])
    assert rows_of(table.read()) == rows_of(sales.extract_current_sales(spark, sf0001))


def test_daily_units_close_days_once_and_in_order(spark, sf0001):
    from streakwise.streaming.extract_stream import DailyUnits

    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    days = extract_day_list(extract)
    daily = DailyUnits(spark, fresh_folder(spark, "daily-units-test"))
    daily.fold(extract_days(extract, days[0], days[40]), "b1")
    closed = daily.log.last()[2]
    emitted = {r[0] for r in daily.read().select("day").distinct().collect()}
    assert emitted and max(emitted).isoformat() <= closed
    # An older batch arriving later cannot move the closed day back.
    daily.fold(extract_days(extract, days[0], days[5]), "b2")
    assert daily.log.last()[2] == closed
    daily.fold(extract_days(extract, days[41], days[-1]), "b3")
    daily.finish()
    assert daily.read().count() > len(emitted)


def test_stop_inside_a_write_leaves_the_table_as_it_was(spark, monkeypatch):
    """A write that fails before it is published loses nothing, and the repeated write is complete."""
    from pyspark.sql import functions as F

    from streakwise.sources.stores import FolderTables

    store = FolderTables(spark, fresh_folder(spark, "stopped"))
    store.write(spark.range(5), "t", "overwrite")

    def stop(self, state):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(InterruptedError):
            store.write(spark.range(100, 103), "t", "overwrite")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    with pytest.raises(Exception, match="made to fail"):  # inside a task, with some files written
        fail = F.when(F.col("id") == 90, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id"))
        store.write(spark.range(0, 100, 1, 8).select(fail.alias("id")), "t", "overwrite")
    assert store.read("t").count() == 5
    store.write(store.read("t").where("id < 2"), "t", "overwrite")
    assert store.read("t").count() == 2


def test_empty_first_batch_then_rows(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    table = SalesTable(spark, fresh_folder(spark, "empty-first"))
    table.apply(extract.limit(0))
    assert table.read().count() == 0
    table.apply(extract.limit(50))
    assert table.read().count() == extract.limit(50).select("trans_id").distinct().count()


def test_sale_moved_from_a_closed_day_counts_once(spark):
    """Made-up sale of 1 January that is corrected to 9 January: the same result in one batch and in two."""
    import datetime as dt

    from streakwise.streaming.extract_stream import EXTRACT_SCHEMA, DailyUnits

    at = dt.datetime
    rows = [
        (1, 7, at(2024, 1, 1, 9), "AAAA111", 2, at(2024, 1, 2)),
        (2, 7, at(2024, 1, 1, 9), "BBBB111", 1, at(2024, 1, 2)),
        (3, 8, at(2024, 1, 8, 9), "AAAA111", 1, at(2024, 1, 9)),
        (1, 7, at(2024, 1, 9, 9), "AAAA111", 2, at(2024, 1, 10)),
    ]
    results = []
    for batches in ([rows], [rows[:3], rows[3:]]):
        daily = DailyUnits(spark, fresh_folder(spark, "moved"))
        for i, batch in enumerate(batches):
            daily.fold(spark.createDataFrame(batch, EXTRACT_SCHEMA), f"{i:03d}")
        daily.finish()
        results.append(sorted((str(r.day), r.product_sold, r.units) for r in daily.read().collect()))
    assert results[0] == results[1] == [("2024-01-01", "BBBB111", 1), ("2024-01-08", "AAAA111", 1), ("2024-01-09", "AAAA111", 2)]


def test_batch_writes_only_what_it_changes(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    days = extract_day_list(extract)
    st = SummaryState(spark, fresh_folder(spark, "one-customer"))
    most = extract_days(extract, days[0], days[-2])
    st.apply(most, "1")
    before = st.state.state()["tables"]
    customer = extract.agg({"cust_id": "min"}).first()[0]
    late = most.where(f"cust_id = {customer}").limit(1)
    late = late.selectExpr(
        "trans_id + 1000000000 AS trans_id", "cust_id", "trans_date", "product_sold", "units_sold", "extracted_at"
    )
    st.apply(late, "2")
    after = st.state.state()["tables"]
    for name, most_rows in {"sales": 1, "totals": 1, "days": 1, "summary": 2}.items():
        assert after[name]["layers"][:-1] == before[name]["layers"]
        assert spark.read.parquet(f"{st.state.path}/{after[name]['layers'][-1]['folder']}").count() <= most_rows
    assert rows_of(st.summary()) == rows_of(summary_as_of(most.unionByName(late)))


def test_resent_rows_change_nothing(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    st = SummaryState(spark, fresh_folder(spark, "resent"))
    assert st.summary().isEmpty() and st.totals().isEmpty() and st.days().isEmpty()
    st.apply(extract, "1")
    st.apply(extract, "2")
    for name in ("totals", "days", "summary"):
        layer = st.state.state()["tables"][name]["layers"][-1]["folder"]
        assert spark.read.schema("customer_id long").parquet(f"{st.state.path}/{layer}").count() == 0
    assert rows_of(st.summary()) == rows_of(summary_as_of(extract))


def test_sales_of_a_batch_are_kept_without_a_shuffle(spark, sf0001, monkeypatch):
    kept = {}
    state = SummaryState(spark, fresh_folder(spark, "kept-sales"))
    monkeypatch.setattr(state.state, "add", lambda tables, label: kept.update(tables))
    state.apply(spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet")), "1")
    assert "Exchange" not in kept["sales"]._jdf.queryExecution().executedPlan().toString()
