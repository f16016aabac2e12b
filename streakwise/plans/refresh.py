"""The daily database refresh: the customer summary from the sales table's current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from streakwise.functions import pad_customer_number
from streakwise.operators import customer_summary
from streakwise.plans.merge import SalesTable
from streakwise.sources.extract import canonical_sales, current_sales, extract_as_of
from streakwise.sources.stores import FolderTables, JdbcTables


def summary_as_of(extract: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer summary over current sales built from rows extracted up to ``as_of``.

    ``as_of`` defaults to the day of the latest extract, which keeps every
    row, so the default needs no filter and no extra pass over the data.
    """
    sales = canonical_sales(current_sales(extract_as_of(extract, as_of)))
    return customer_summary(sales, pad_customer_number)


def refresh_served_table(
    extract: DataFrame,
    store: FolderTables | JdbcTables,
    table: str = "customers",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Replace the served customers table with the summary as of ``as_of``.

    Overwriting makes the refresh repeatable: rerunning the same day gives
    the same table.
    """
    store.write(summary_as_of(extract, as_of), table, "overwrite")
    return store.read(table)


def refresh_without_removed(
    extract: DataFrame,
    removals: DataFrame,
    sales: SalesTable,
    store: FolderTables | JdbcTables,
    table: str = "customers",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Bring the kept sales up to ``as_of``, drop removed sales and replace the served table.

    ``removals`` has ``trans_id`` and ``removed_at``.  ``as_of`` defaults to the
    day of the latest extract or removal, which keeps every row of both.
    """
    sales.apply(extract_as_of(extract, as_of))
    sales.remove(extract_as_of(removals, as_of, "removed_at"))
    summary = customer_summary(canonical_sales(sales.read()), pad_customer_number)
    store.write(summary, table, "overwrite")
    return store.read(table)
