"""Versions of each track's name and popularity over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.ordering import first_per_key
from cadenza.operators.cleaning import valid_tracks
from cadenza.session import ensure_checkpoint_dir

OBSERVATIONS = "track_id string, fetched_at timestamp, file_path string, pos int, name string, popularity bigint"


def observations(track_records: DataFrame) -> DataFrame:
    """What valid track records say, one row per track and fetch time."""
    return last_observations(valid_tracks(track_records).select(
        F.col("id").alias("track_id"), "fetched_at", "file_path", "pos", "name", "popularity"))


def last_observations(rows: DataFrame) -> DataFrame:
    """Of observations made at the same time, the one that landed last counts."""
    return first_per_key(rows, ["track_id", "fetched_at"], [F.col("file_path").desc(), F.col("pos").desc()])


def _beside(rows: DataFrame, value: Column, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: ``value``, which is never null, from the track's row before this one (or after it).

    ``rows`` are range-partitioned by track and time, and ``_part`` numbers the ranges. A
    track that fills many ranges is compared range by range; only one row per range
    then closes the gaps between them.
    """
    time, part = (F.col(c).desc() if after else F.col(c).asc() for c in ("fetched_at", "_part"))
    rows = rows.withColumn("_value", value)
    edge = (F.min_by if after else F.max_by)("_value", "fetched_at")
    edges = rows.groupBy("track_id", "_part").agg(edge.alias("_edge")).withColumn(
        "_edge", F.lag("_edge").over(Window.partitionBy("track_id").orderBy(part))).where("_edge IS NOT NULL")
    inside = F.lag("_value").over(Window.partitionBy("track_id", "_part").orderBy(time))
    return (rows.withColumn("_inside", inside).join(edges, ["track_id", "_part"], "left")
            .withColumn(name, F.coalesce("_inside", "_edge")).drop("_value", "_inside", "_edge"))


def track_versions(observed: DataFrame) -> DataFrame:
    """Runs of observations with equal name and popularity: track_id, valid_from, valid_to, name, popularity.

    ``observed`` has one row per track and time. Nulls equal each other, and values that
    return start a new version. The latest version of a track has no ``valid_to``.
    """
    ensure_checkpoint_dir(observed.sparkSession)
    rows = (observed.select("track_id", "fetched_at", "name", "popularity").repartitionByRange("track_id", "fetched_at")
            .withColumn("_part", F.spark_partition_id()).checkpoint())
    told = F.struct("name", "popularity")
    starts = _beside(rows, told, "_before").where(F.col("_before").isNull() | ~told.eqNullSafe(F.col("_before"))).drop("_before")
    return _beside(starts, F.col("fetched_at"), "valid_to", after=True).select(
        "track_id", F.col("fetched_at").alias("valid_from"), "valid_to", "name", "popularity")


TRACK_VERSIONS_SQL = """
WITH o AS (
  SELECT id AS track_id, fetched_at, name, popularity FROM track_records WHERE id <> '' AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY file_path DESC, pos DESC) = 1),
s AS (
  SELECT * FROM o WINDOW w AS (PARTITION BY track_id ORDER BY fetched_at)
  QUALIFY lag(fetched_at) OVER w IS NULL OR lag(name) OVER w <> name OR lag(popularity) OVER w IS DISTINCT FROM popularity)
SELECT track_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY track_id ORDER BY fetched_at) AS valid_to, name, popularity FROM s
"""
