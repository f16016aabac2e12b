"""The summary history kept night by night, and the layered tables it is stored in."""

from __future__ import annotations

import os

import pytest

from streakwise.plans.history import SummaryHistory
from streakwise.plans.merge import extract_day_list
from streakwise.plans.refresh import summary_as_of
from streakwise.queries import state
from streakwise.session import fresh_folder
from streakwise.sources.layers import LayeredTables
from streakwise.sources.versions import VersionedTable
from tests.conftest import rows_of


def test_history_after_single_nights_and_catch_up(spark, odd, monkeypatch):
    """Layers are merged often, a night is stopped before it is published, and nights are repeated."""
    extract = spark.read.parquet(os.path.join(odd, "tx_extract.parquet"))
    days = extract_day_list(extract)
    kept = SummaryHistory(spark, fresh_folder(spark, "history-test"), bucket_width=50, fan_in=2)
    for day in days[:3]:
        kept.apply(extract, day)
        assert rows_of(kept.summary()) == rows_of(summary_as_of(extract, day))
    with monkeypatch.context() as stopped:

        def stop(self, state):
            raise InterruptedError("stopped by the test")

        stopped.setattr(LayeredTables, "_publish", stop)
        with pytest.raises(InterruptedError):
            kept.apply(extract, days[60])
    assert kept.last_night() == days[2]
    for day in (days[60], days[10], days[-1], days[-1]):
        kept.apply(extract, day)
    history = kept.history().cache()
    for day in (days[1], days[30], days[-1]):
        held = history.where(f"valid_from <= '{day}' AND coalesce(valid_to > '{day}', true)")
        assert rows_of(held.drop("valid_from", "valid_to")) == rows_of(summary_as_of(extract, day)), day


def test_a_night_writes_only_its_own_layers(spark, sf0001):
    extract = spark.read.parquet(os.path.join(sf0001, "tx_extract.parquet"))
    days = extract_day_list(extract)
    kept = SummaryHistory(spark, fresh_folder(spark, "history-layers"))
    kept.apply(extract, days[-2])
    before = kept.state.state()["tables"]
    kept.apply(extract, days[-1])
    for name, table in kept.state.state()["tables"].items():
        assert table["layers"][:-1] == before[name]["layers"]
    night = extract.where(f"extracted_at >= '{days[-1]}'").count()
    written = kept.state.state()["tables"]["totals"]["layers"][-1]["folder"]
    assert spark.read.parquet(f"{kept.state.path}/{written}").count() <= 2 * night


def test_layers_merge_by_level(spark):
    tables = LayeredTables(spark, fresh_folder(spark, "layers"), {"t": lambda rows: rows.distinct()}, fan_in=3)
    for i in range(10):
        tables.add({"t": spark.range(i % 2, 3)}, str(i))
    assert [x["level"] for x in tables.state()["tables"]["t"]["layers"]] == [2, 0]
    assert sorted(r.id for r in tables.read("t").collect()) == [0, 1, 1, 2, 2]
    assert tables.label() == "9"


def test_second_writer_is_noticed(spark):
    """A table that changed after it was read isn't overwritten; added rows keep both writers' rows."""
    first, second = (VersionedTable(spark, path) for path in [fresh_folder(spark, "writers")] * 2)
    first.write(spark.range(3))
    rows = first.read()
    second.write(spark.range(10, 12))
    with pytest.raises(RuntimeError, match="after it was read"):
        first.write(rows.where("id > 0"), replace_all=True)
    first.write(spark.range(20, 21))
    assert sorted(r.id for r in second.read().collect()) == [0, 1, 2, 10, 11, 20]


def test_a_layer_written_beforehand_is_worked_out_once(spark):
    tables = LayeredTables(spark, fresh_folder(spark, "layers"), {"t": lambda rows: rows.distinct()})
    layer = tables.write("t", spark.range(3).selectExpr("uuid() AS name"))  # every new evaluation gives other names
    assert tables.read("t") is None
    used = sorted(r[0] for r in layer.rows.collect())
    tables.add({"t": layer}, "1")
    assert sorted(r[0] for r in tables.read("t").collect()) == used
