"""Places of rows in a sorted order, found without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``rank``, their place from 0 in their group by ``order``, and ``size``, the group's rows.

    Rows are dealt by ranges, so that a group may span many tasks. Each task counts
    its own share of a group, and one number per task and group says where that share
    begins. ``group`` holds no nulls; rows that are equal in ``order`` come in any order.
    """
    part = F.shiftright("_at", 33)  # a monotonically increasing id is the task's number and a count inside it
    sorted_rows = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", part).checkpoint())
    shares = sorted_rows.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    all_shares = Window.partitionBy(group)
    earlier = all_shares.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_start"),
                           F.sum("_n").over(all_shares).alias("size"))
    return (sorted_rows.join(starts, [group, "_part"]).withColumn("rank", F.col("_at") + F.col("_start"))
            .drop("_at", "_part", "_start"))
