"""A stored table with one row per key, updated in place bucket by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ordering import first_per_key
from cadenza.session import ensure_checkpoint_dir, join_path, path_exists

BUCKETS = 64
COMMITS = "version bigint, bucket int, slot int"


class BucketTable:
    """The first row of every key by ``order``, in hashed buckets of which only changed ones are rewritten.

    Each bucket has two slots. An update writes the slot that is not in use, and its
    commit record then switches the bucket over; so an interrupted update changes
    nothing, a repeated one changes nothing more, and the table never takes up more
    than twice its size. Choose ``buckets`` so that one of them fits a few tasks. One
    job at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: list[str], buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.order, self.buckets = spark, root, key, order, buckets

    def _commits(self) -> DataFrame:
        path = join_path(self.root, "commits")
        return self.spark.read.schema(COMMITS).json(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], COMMITS)

    def _current(self) -> dict[int, tuple[int, int]]:
        """bucket -> (version, slot in use)."""
        rows = self._commits().groupBy("bucket").agg(F.max(F.struct("version", "slot")).alias("last")).collect()
        return {row["bucket"]: (row["last"]["version"], row["last"]["slot"]) for row in rows}

    def _stored(self, slots: dict[int, int]) -> DataFrame | None:
        """Rows of the given buckets, read from the given slots only."""
        if not slots:
            return None
        rows = self.spark.read.parquet(join_path(self.root, "rows"))
        wanted = [(F.col("slot") == s) & F.col("bucket").isin([b for b in slots if slots[b] == s]) for s in (0, 1)]
        return rows.where(wanted[0] | wanted[1]).drop("slot")

    def read(self) -> DataFrame | None:
        """The whole table with its order columns, or None before the first update."""
        rows = self._stored({bucket: slot for bucket, (_, slot) in self._current().items()})
        return None if rows is None else rows.drop("bucket")

    def update(self, rows: DataFrame) -> int:
        """Take in rows, of which the first of each key may replace the stored one: the number of buckets rewritten."""
        ensure_checkpoint_dir(self.spark)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = first_per_key(rows, [self.key], self.order).withColumn("bucket", bucket).checkpoint()
        touched = {row["bucket"] for row in new.select("bucket").distinct().collect()}
        current = self._current()
        old = self._stored({b: slot for b, (_, slot) in current.items() if b in touched})
        if old is not None:
            place = F.struct(*self.order)
            better = new.join(old.select(self.key, place.alias("_old")), self.key, "left").where(F.col("_old").isNull() | (place < F.col("_old")))
            changed = {row["bucket"] for row in better.select("bucket").distinct().collect()}
            old = old.where(F.col("bucket").isin(sorted(changed)))
            new = first_per_key(new.where(F.col("bucket").isin(sorted(changed))).unionByName(old), [self.key], self.order)
            touched = changed
        if not touched:
            return 0
        version = max([v for v, _ in current.values()], default=0) + 1
        switched = [(version, b, 1 - current[b][1] if b in current else 0) for b in sorted(touched)]
        slots = self.spark.createDataFrame(switched, COMMITS)
        (new.join(F.broadcast(slots.drop("version")), "bucket").repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("slot", "bucket").parquet(join_path(self.root, "rows")))
        slots.coalesce(1).write.mode("append").json(join_path(self.root, "commits"))
        return len(touched)
