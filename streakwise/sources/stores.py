"""Where summaries are written and read back: database tables or folders of files.

``JdbcTables`` writes and reads tables of a relational database through
Spark's JDBC data source (PostgreSQL in production).  ``FolderTables`` keeps
each table as a folder of Parquet files under one root on a shared file
system.  Both accept the save modes ``append`` (the default; creates the
table when absent) and ``overwrite`` (replaces every earlier row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streakwise.sources.versions import VersionedTable

SAVE_MODES = ("append", "overwrite")


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    return mode


class FolderTables:
    """Tables stored as folders of Parquet files under ``root``.

    New rows are written beside the old ones and published in one last step,
    so a write stopped at any moment leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _table(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(table))

    def exists(self, table: str) -> bool:
        return self._table(table).exists()

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        self._table(table).write(df, replace_all=_check_mode(mode) == "overwrite")

    def read(self, table: str) -> DataFrame:
        return self._table(table).read()


class JdbcTables:
    """Tables of a relational database reached through JDBC.

    Writes go out from every partition in parallel, each partition holding
    one connection and sending ``batch_size`` rows per round trip; pass
    ``connections`` to cap the number of concurrent connections.  Reads are
    split into parallel queries either by a numeric column's range or by
    explicit predicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        driver: str | None = None,
        **options: str,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options)
        if user is not None:
            self.options["user"] = user
        if password is not None:
            self.options["password"] = password
        if driver is not None:
            self.options["driver"] = driver

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "append",
        batch_size: int = 10000,
        connections: int | None = None,
        truncate: bool = True,
    ) -> None:
        """Append to ``table`` (created when absent) or replace its rows.

        With ``truncate`` an overwrite empties the existing table and keeps
        its definition, indexes and grants instead of dropping it.
        """
        out = df.coalesce(connections) if connections else df
        (
            out.write.mode(_check_mode(mode))
            .format("jdbc")
            .options(**self.options)
            .option("url", self.url)
            .option("dbtable", table)
            .option("batchsize", str(batch_size))
            .option("truncate", str(truncate).lower())
            .save()
        )

    def read(
        self,
        table: str,
        column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        parts: int | None = None,
        predicates: Sequence[str] | None = None,
        fetch_size: int = 10000,
    ) -> DataFrame:
        """Read ``table`` in parallel parts.

        Give ``column`` with ``lower``, ``upper`` and ``parts`` to split a
        numeric column's range (rows outside the bounds still land in the
        first and last parts), or ``predicates`` whose WHERE clauses cover
        every row exactly once.
        """
        reader = self.spark.read.options(**self.options).option("fetchsize", str(fetch_size))
        props = dict(self.options)
        if predicates:
            return reader.jdbc(self.url, table, predicates=list(predicates), properties=props)
        if column is not None:
            return reader.jdbc(
                self.url,
                table,
                column=column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=parts,
                properties=props,
            )
        return reader.jdbc(self.url, table, properties=props)


def hash_predicates(expression: str, parts: int) -> list[str]:
    """WHERE clauses splitting rows by ``expression`` modulo ``parts``.

    ``expression`` must be a non-negative integer expression in the database's
    dialect (for example a hash of the key).  Rows where it is NULL go to the
    first part, so every row is read exactly once.
    """
    clauses = [f"MOD({expression}, {parts}) = {i}" for i in range(parts)]
    clauses[0] = f"({clauses[0]} OR ({expression}) IS NULL)"
    return clauses


def open_tables(spark: SparkSession, database: str, **options: str) -> FolderTables | JdbcTables:
    """A JDBC database for a ``jdbc:`` URL, otherwise a folder of tables."""
    if database.startswith("jdbc:"):
        return JdbcTables(spark, database, **options)
    return FolderTables(spark, database)
