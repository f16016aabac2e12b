"""Nightly jobs that keep state: the keyed sales table, and the summary with its history.

They replay the extract table from its first extract day: the first nights one
by one, then the others as catch-up batches, which end in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakwise.plans.history import SummaryHistory
from streakwise.plans.merge import SalesTable, apply_batches, extract_day_list, extract_days
from streakwise.session import fresh_folder
from streakwise.sources.tables import read_table


def nightly_batches(days: list, single_nights: int = 3) -> list[tuple]:
    """The first ``single_nights`` days one by one, then the rest as one range."""
    batches = [(d, d) for d in days[:single_nights]]
    if len(days) > single_nights:
        batches.append((days[single_nights], days[-1]))
    return batches


def extract_merge_into_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each night's extract to a keyed sales table; re-applying a night changes nothing."""
    extract = read_table(spark, tables_dir, "tx_extract")
    table = SalesTable(spark, fresh_folder(spark, "sales-table"))
    batches = nightly_batches(extract_day_list(extract))
    apply_batches(table, extract, batches[:2])
    # A repeated night, as after a failure: harmless.
    table.apply(extract_days(extract, *batches[1]))
    return apply_batches(table, extract, batches)


def _replayed_history(spark: SparkSession, tables_dir: str) -> SummaryHistory:
    """The kept history after the first nights one by one, then the others a half-year at a time.

    Nights taken in together still leave their own summaries in the history.
    """
    extract = read_table(spark, tables_dir, "tx_extract")
    history = SummaryHistory(spark, fresh_folder(spark, "summary-history"))
    days = extract_day_list(extract)
    for through in [*days[:3], *days[182::182], *days[-1:]]:
        history.apply(extract, through)
    return history


def incremental_summary_from_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer summary after the last night, from state that each night adds to."""
    return _replayed_history(spark, tables_dir).summary()


def summary_history_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summary row with the nights it held, kept up to date night by night."""
    return _replayed_history(spark, tables_dir).history()


def daily_refresh_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dated summary snapshot per as-of day, from the first to the last extract day."""
    from streakwise.plans.backfill import backfill

    extract = read_table(spark, tables_dir, "tx_extract")
    return backfill(spark, extract, fresh_folder(spark, "snapshots"))


def summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's summary rows with the extract days they held, from first to current."""
    from streakwise.plans.backfill import summary_history as history

    return history(read_table(spark, tables_dir, "tx_extract"))
