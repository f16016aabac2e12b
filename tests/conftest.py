"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="streakwise-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("streakwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as normalised tuples, sorted."""
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return sorted(rows, key=_sort_key)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL with every Parquet table of a folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return cols, sorted(rows, key=_sort_key)


def assert_same_rows(df, sql: str, tables_dir: str):
    """The Spark result and the DuckDB statement give the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
