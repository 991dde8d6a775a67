"""Stored tables that grow in passes, each of which counts as a whole or not at all."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import join_path, path_exists

COMMITS = "pass string, committed_at timestamp, facts map<string,string>"


class PassStore:
    """Tables in one folder, to which every pass of a job adds a folder of its own.

    A pass writes all its tables and then a commit record. Readers see only
    committed passes, so what an interrupted one left behind changes nothing, and no
    pass ever replaces what another one stored. One job at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def commits(self) -> list[Row]:
        """Commit records, oldest first: one row per pass ever made."""
        path = join_path(self.root, "commits")
        if not path_exists(self.spark, path):
            return []
        return sorted(self.spark.read.schema(COMMITS).json(path).collect(), key=lambda row: row["pass"])

    def last(self) -> Row | None:
        return (self.commits() or [None])[-1]

    def new_pass(self) -> str:
        """A name for the next pass. It sorts after those before it and is never given twice."""
        last = self.last()
        number = int(last["pass"].split("-")[0]) + 1 if last else 1
        return f"{number:08d}-{uuid.uuid4().hex[:8]}"

    def folder(self, table: str, name: str) -> str:
        return join_path(self.root, table, f"pass={name}")

    def write(self, rows: DataFrame, table: str, name: str) -> None:
        rows.write.parquet(self.folder(table, name))

    def commit(self, name: str, **facts) -> None:
        record = [(name, dt.datetime.now(dt.timezone.utc), {k: str(v) for k, v in facts.items()})]
        self.spark.createDataFrame(record, COMMITS).coalesce(1).write.mode("append").json(join_path(self.root, "commits"))

    def committed(self, rows: DataFrame) -> DataFrame:
        """Those rows of a table's folder that belong to committed passes. Other folders aren't read."""
        return rows.where(F.col("pass").isin([row["pass"] for row in self.commits()]))

    def read(self, table: str, schema: str, name: str | None = None) -> DataFrame:
        """What all committed passes, or the named one, added to a table."""
        full = T.StructType([*T.StructType.fromDDL(schema).fields, T.StructField("pass", T.StringType())])
        path = join_path(self.root, table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full).drop("pass")
        rows = self.committed(self.spark.read.schema(full).parquet(path))
        return (rows.where(F.col("pass") == name) if name else rows).drop("pass")
