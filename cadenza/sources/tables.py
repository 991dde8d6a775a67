"""Named Parquet tables: read (optionally tolerating a missing table) and overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.session import path_exists


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               optional: bool = False) -> DataFrame:
    """Scan a Parquet table.  A missing optional table is an empty typed frame;
    a missing required table raises."""
    if optional and schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, table_name: str | None = None) -> str:
    """Overwrite a Parquet table; with ``table_name`` also register it in the catalog."""
    if table_name:
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table_name)
    else:
        df.write.mode("overwrite").parquet(path)
    return path
