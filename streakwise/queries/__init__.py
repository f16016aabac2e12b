"""Ready-made jobs over a folder of tables, one function per report.

Each function takes ``(spark, tables_dir)``: ``tables_dir`` holds the input
tables as ``<name>.parquet``.  Functions return lazy DataFrames; nothing is
collected.  Next to each module lie ``.sql`` files: DuckDB statements over the
same tables, registered as views under their names, that state what a report
returns in a second, independent way.  The tests compare the two.
"""

import os

_HERE = os.path.dirname(__file__)


def duckdb_statement(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` kept beside the report code."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
