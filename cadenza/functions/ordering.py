"""Deterministic "first per key" and ranking helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_DIGITS = 9


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under an explicit order.

    ``row_number() = 1`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle, so every map task forwards at most one row per key: a key that holds
    a large share of all rows is reduced before it reaches a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  limit: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..limit`` per group (partial limits run before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(limit))


def rank_score(col: Column) -> Column:
    """Scores are ranked after rounding to nine places, so that summation order
    (which differs between partitionings) cannot flip near-ties."""
    return F.round(col, RANK_DIGITS)


def ordered_offsets(counts: DataFrame, order_cols: str | Sequence[str], count_col: str, name: str = "offset",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the sum of ``count_col`` over all rows ordered before each row.

    A running sum in global order without funnelling the rows through one
    task: rows are range-partitioned on the ordering columns and checkpointed
    (so both passes see the same partitioning), each range partition gets the
    total of all earlier partitions -- one number per partition goes through
    the only single ordered sum -- and rows add the running sum within their
    partition.  A run of rows sharing a leading ordering value (one large file,
    say) is split across range partitions by the later columns.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    # Without a number, Spark sizes the range partitions by their data.
    number = [partitions] if partitions else []
    tagged = (counts.repartitionByRange(*number, *[F.col(c) for c in cols])
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    totals = tagged.groupBy("_part").agg(F.sum(count_col).alias("_pn"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = totals.select("_part", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_poff"))
    within = (Window.partitionBy("_part").orderBy(*[F.col(c) for c in cols])
              .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.withColumn("_woff", F.coalesce(F.sum(count_col).over(within), F.lit(0)))
            .join(part_offsets, "_part")
            .withColumn(name, (F.col("_poff") + F.col("_woff")).cast("bigint"))
            .drop("_part", "_poff", "_woff"))


def global_positions(df: DataFrame, order_cols: str | Sequence[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ascending order of ``order_cols`` (a unique ordering)."""
    ones = df.withColumn("_one", F.lit(1))
    return (ordered_offsets(ones, order_cols, "_one", "_offset", partitions)
            .withColumn(name, (F.col("_offset") + 1).cast("bigint")).drop("_one", "_offset"))
