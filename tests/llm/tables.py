"""Small tables for the tests, in Spark and in DuckDB."""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame


def in_duckdb(**tables: DataFrame) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return con
