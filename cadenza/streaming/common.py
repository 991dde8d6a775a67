"""Shared pieces of the streaming jobs: sources, the epoch sink, and runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import join_path, path_exists

EPOCH = "epoch"


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` (or match that pattern), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_epoch(df: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch as partition ``epoch=<id>``, replacing a retried epoch."""
    (df.withColumn(EPOCH, F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Everything the epoch sink holds, with its ``epoch``."""
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = T.StructType([*declared.fields, T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def run_available(query_builder, checkpoint: str, name: str):
    """Start a query that consumes everything pending and stops (``availableNow``)."""
    query = query_builder.option("checkpointLocation", join_path(checkpoint, name)).trigger(
        availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
