"""A stored copy of the current sales for looking up customers.

Sales lie in customer order, and each file carries a Bloom filter of its customers, so
a lookup reads the few row groups that can hold the customers asked for.  A customer
with very many sales is spread over several files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.sources.extract import KEY
from streakwise.sources.versions import VersionedTable

CUSTOMER = "cust_id"
#: Customers that a file's Bloom filter is made for.
CUSTOMERS_PER_FILE = 1_000_000


class CustomerSales:
    """The lookup table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def write(self, sales: DataFrame) -> None:
        """Replace the table with these sales."""
        placed = sales.repartitionByRange(CUSTOMER, KEY).sortWithinPartitions(CUSTOMER, KEY)
        bloom = {
            f"parquet.bloom.filter.enabled#{CUSTOMER}": "true",
            f"parquet.bloom.filter.expected.ndv#{CUSTOMER}": str(CUSTOMERS_PER_FILE),
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        self.table.write(placed, replace_all=True, options=bloom)

    def find(self, customers: Iterable[int]) -> DataFrame:
        """All sales of the given customers; repeated and unknown numbers don't matter."""
        return self.table.read().where(F.col(CUSTOMER).isin(sorted({c for c in customers if c is not None})))
