"""Alerts for ended streaks, whatever way the extract rows are cut into batches."""

from __future__ import annotations

import datetime as dt

import pytest

from streakwise.session import fresh_folder
from streakwise.sources.versions import VersionedTable
from streakwise.streaming.extract_stream import EXTRACT_SCHEMA
from streakwise.streaming.streak_alerts import alert_stream, follow_streaks, join_days, read_alerts


def test_join_days():
    assert join_days([(5, 6)], [8, 7, 1, 7]) == [(1, 1), (5, 8)]
    assert join_days([(1, 9)], [3, 11]) == [(1, 9), (11, 11)]


def night(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


@pytest.mark.parametrize("cuts", [[99], [3, 99], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99]])
def test_alerts_in_any_batches(spark, cuts):
    """Made-up sales: streaks of 3 days; the last row, of no customer, moves the clock to the alert's midnight."""
    rows = [(i, 1, night(i), night(i + 1)) for i in range(3)]  # ends on day 2, so it is due on day 6
    rows += [(10 + i, 2, night(i), night(i + 1)) for i in range(4)]  # one day longer: not due yet
    rows += [(20, 3, night(0), night(1)), (21, 3, night(1), night(4)), (22, 3, night(2), night(3))]  # day 1 came too late
    rows += [(30, None, night(0), night(1)), (31, None, None, night(6))]
    rows = [(i, c, sold, "AAAA111", 1, seen) for i, c, sold, seen in sorted(rows, key=lambda r: r[3])]
    work = fresh_folder(spark, "alerts-test")
    first = 0
    for number, last in enumerate(cuts):
        part = rows[first:last]
        first = last
        spark.createDataFrame(part, EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        alert_stream(spark, f"{work}/landing", f"{work}/alerts", f"{work}/checkpoint", least_days=3).awaitTermination()
        assert read_alerts(spark, f"{work}/alerts").count() == (number == len(cuts) - 1)
    day = [night(i).date() for i in range(7)]
    assert [tuple(r) for r in read_alerts(spark, f"{work}/alerts").collect()] == [(1, day[0], day[2], 3, day[6])]


def test_only_open_streaks_are_kept_and_a_repeated_batch_changes_nothing(spark):
    """Made-up sales: one streak of 3 days that is over, one day that is too short, and one that may go on."""
    rows = [(i, 1, night(i), "AAAA111", 1, night(i + 1)) for i in range(3)]
    rows += [(10, 2, night(1), "AAAA111", 1, night(2)), (11, 3, night(8), "AAAA111", 1, night(9))]
    streaks = VersionedTable(spark, fresh_folder(spark, "streaks-test"))
    for label in ("1", "1"):
        follow_streaks(streaks, spark.createDataFrame(rows, EXTRACT_SCHEMA), label, least_days=3)
        assert [r.cust_id for r in streaks.read({"part=open"}).collect()] == [3]
        assert [r.cust_id for r in read_alerts(spark, streaks.path).collect()] == [1]
