"""Bronze files: landing records as raw JSON by type, partition and UTC date,
and reading landed JSON-array files in arrival order."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import join_path, path_exists
from cadenza.sources.landed import SCHEMAS
from cadenza.sources.passes import PassStore

# A partition name must be entirely letters, digits, '_' or '-'.
SAFE_PARTITION = re.compile(r"[a-zA-Z0-9_-]+")
PARTITION_COLUMNS = ["data_type", "partition", "day", "batch_id"]
CATALOG_TYPES = ("tracks", "audio_features", "artists")
LANDED_TYPES = (*CATALOG_TYPES, "user_top_tracks", "user_top_artists", "followed_artists", "user_profile")


class UnsafePartition(ValueError):
    """A partition name that could escape or confuse the folder layout."""


def check_partition(name: str | None) -> None:
    if name is not None and not SAFE_PARTITION.fullmatch(name):
        raise UnsafePartition(f"unsafe partition name: {name!r}")


def write_bronze(records: DataFrame, root: str, data_type, partition: str | None = None,
                 time_col: str = "fetched_at", batch_col: str = "batch_id") -> int:
    """Land records under ``root/data_type=../partition=../day=../batch_id=..``.

    ``data_type`` is a column name or a fixed name; ``partition`` an optional
    column.  Every partition value is checked before anything is written.  The
    write replaces only the folders of the batches it contains, so retrying a
    batch overwrites it instead of appending a second copy.  Returns the number
    of records written (0 writes nothing).
    """
    dt_col = F.col(data_type) if data_type in records.columns else F.lit(data_type)
    part_col = F.col(partition) if partition else F.lit(None).cast("string")
    staged = records.withColumns({
        "_data_type": dt_col, "_partition": part_col,
        "_day": F.to_date(F.col(time_col)), "_batch": F.col(batch_col),
    })
    # One small aggregate gives both the names to validate and the row count.
    groups = staged.groupBy("_data_type", "_partition").agg(F.count(F.lit(1)).alias("_n")).collect()
    for g in groups:
        check_partition(g["_data_type"])
        check_partition(g["_partition"])
    if isinstance(data_type, str) and data_type not in records.columns:
        check_partition(data_type)
    # Layout columns replace any payload column of the same name.
    dropped = {c for c in (data_type, partition, batch_col) if c and c in records.columns} | set(PARTITION_COLUMNS)
    payload = [c for c in records.columns if c not in dropped]
    out = staged.select(*payload, F.col("_data_type").alias("data_type"), F.col("_partition").alias("partition"),
                        F.col("_day").alias("day"), F.col("_batch").alias("batch_id"))
    count = sum(g["_n"] for g in groups)
    if count == 0:
        return 0
    # Rows of one output folder meet, so a batch gets few files; rebalancing sizes
    # the tasks by their data and splits a folder too large for one.
    (out.hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).json(root))
    return count


def write_pass(records: DataFrame, folder: str) -> dict[str, int]:
    """Land what one ingest pass brings under ``folder/data_type=../partition=../day=..``: records per type.

    ``records`` has data_type, time_range (the partition), fetched_at and batch_id; runs
    stay apart by that column, not by folders. The rows are computed once: names are
    checked and records counted while they are written. A bad name stops the write
    before any file appears.
    """
    name = F.col("time_range")
    checked = F.when(name.isNull() | name.rlike(rf"^{SAFE_PARTITION.pattern}\z"), name).otherwise(
        F.raise_error(F.concat(F.lit("unsafe partition name: "), name)).cast("string"))
    counts = Observation()
    (records.withColumns({"partition": checked, "day": F.to_date("fetched_at")}).drop("time_range")
     .hint("rebalance", "data_type", "partition", "day")
     .observe(counts, *[F.count_if(F.col("data_type") == t).alias(t) for t in LANDED_TYPES])
     .write.partitionBy("data_type", "partition", "day").json(folder))
    return counts.get


def read_bronze_files(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read landed JSON-lines records back, with the folder layout as columns."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("data_type", T.StringType()), T.StructField("partition", T.StringType()),
        T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).json(root)


class BronzeRecords:
    """The record tables that silver cleans, read from what committed ingest passes landed.

    Only the folders of the record types in question are read. With ``catalog_only``,
    these are the new tracks, features and artists of each pass, without listeners' lists.
    """

    TYPES = {"track_records": ("tracks", "user_top_tracks"),
             "artist_records": ("artists", "user_top_artists", "followed_artists"),
             "feature_records": ("audio_features",)}

    def __init__(self, store: PassStore, catalog_only: bool = False):
        self.store, self.catalog_only = store, catalog_only

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.TYPES:
            raise AttributeError(name)
        types = [t for t in self.TYPES[name] if t in CATALOG_TYPES or not self.catalog_only]
        layout = {"data_type", "time_range", "batch_id"}
        payload = T.StructType([*[f for f in SCHEMAS[name].fields if f.name not in layout], T.StructField("pass", T.StringType())])
        folder = join_path(self.store.root, "bronze")
        if not path_exists(self.store.spark, folder):
            return self.store.spark.createDataFrame([], SCHEMAS[name])
        rows = self.store.committed(read_bronze_files(self.store.spark, folder, payload))
        rows = rows.where(F.col("data_type").isin(types)).withColumnRenamed("partition", "time_range")
        return rows.select(*[c for c in SCHEMAS[name].names if c in rows.columns])


def landed_summary(landed: DataFrame) -> DataFrame:
    """Records per (data_type, partition, day) as a reader finds them."""
    return landed.groupBy("data_type", "partition", "day").agg(F.count(F.lit(1)).alias("records"))


def read_json_arrays(spark: SparkSession, path: str, element_schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of records, in arrival order.

    Files are read whole (one value per file); a file that is not a JSON array
    or is malformed is skipped, and null array elements are dropped.  The
    result keeps ``file_path`` and ``pos`` (position in the array), so sorting
    by them gives the arrival order.  Suited to the small response files an
    API client lands; large exports should be JSON lines.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
           .text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    arrays = raw.where(F.json_array_length("value").isNotNull())
    parsed = arrays.select("file_path", F.from_json("value", T.ArrayType(element_schema)).alias("items"))
    return (parsed.select("file_path", F.posexplode("items").alias("pos", "r"))
            .where(F.col("r").isNotNull())
            .select("file_path", F.col("pos").cast("int"), "r.*"))


# What a reader finds after landing the personal top-track lists (DuckDB form).
WRITE_BRONZE_SQL = """
SELECT data_type, time_range AS partition, CAST(fetched_at AS DATE) AS day, count(*) AS records
FROM track_records WHERE data_type = 'user_top_tracks' GROUP BY ALL
"""


# Response envelopes of the ingest client: where the records sit in each response.
ENVELOPES = {
    "top_items": "items",
    "followed_artists": "artists.items",
    "search": "tracks.items",
    "artist_lookup": "artists",
    "provider_lookup": "content",
}


def unwrap_responses(responses: DataFrame, envelope: str, element_schema: T.StructType,
                     body_col: str = "body") -> DataFrame:
    """Pull the records out of raw JSON response bodies, one row per record.

    ``envelope`` names where the array sits (for example ``tracks.items``).
    Null entries are dropped; ``pos`` is the record's position in its array.
    """
    path = ENVELOPES.get(envelope, envelope)
    schema: T.DataType = T.ArrayType(element_schema)
    for part in reversed(path.split(".")):
        schema = T.StructType([T.StructField(part, schema)])
    parsed = responses.withColumn("_body", F.from_json(F.col(body_col), schema))
    items = F.col("_body")
    for part in path.split("."):
        items = items.getField(part)
    return (parsed.select(*[c for c in responses.columns if c != body_col],
                          F.posexplode_outer(items).alias("pos", "_r"))
            .where(F.col("_r").isNotNull()).select("*", "_r.*").drop("_r"))
