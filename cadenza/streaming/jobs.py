"""Streaming jobs over landing folders: landing lag per day, incremental silver
tables, and the incremental ingest.

Each job reads a folder of landed Parquet files as a file stream, consumes
everything pending (``availableNow``) and keeps its progress in a checkpoint
folder; calling it again later processes only files that arrived since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ordering import first_per_key
from cadenza.operators import cleaning, ingest
from cadenza.session import ensure_checkpoint_dir, join_path
from cadenza.sources.buckets import BucketTable
from cadenza.sources.landed import SCHEMAS
from cadenza.streaming.common import EPOCH, read_epochs, read_landing, run_available, write_epoch

LATE_AFTER_SECONDS = 86400

LAG_SCHEMA = "day date, records bigint, late bigint, max_lag_seconds bigint"


def landing_lag_rows(track_records: DataFrame) -> DataFrame:
    """Per landed row: landing day and fetch-to-landing lag in whole seconds (rounded down)."""
    landed_at = ingest.landing_time(F.col("file_path"))
    lag = F.floor((F.unix_micros(landed_at) - F.unix_micros(F.col("fetched_at"))) / F.lit(1_000_000))
    return track_records.select(F.to_date(landed_at).alias("day"), lag.cast("bigint").alias("lag_seconds"))


def lag_aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_seconds") > LATE_AFTER_SECONDS).alias("late"),
        F.max("lag_seconds").alias("max_lag_seconds"))


def landing_lag_daily(spark: SparkSession, landing: str, state: str, files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Streaming count of landed track records per landing day.

    No watermark is used: a late row still counts toward the day it landed, and
    the state is one row per day.  The aggregate runs in update mode; each
    epoch writes the days it changed, and the current value of a day is its
    row from the latest epoch.
    """
    ensure_checkpoint_dir(spark)
    sink = join_path(state, "lag_by_day")
    counts = lag_aggregate(landing_lag_rows(read_landing(spark, landing, SCHEMAS["track_records"],
                                                         files_per_trigger)))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, e: write_epoch(df, e, sink))
    run_available(writer, join_path(state, "checkpoints"), "landing_lag")
    return current_lag_by_day(spark, sink)


def current_lag_by_day(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_epochs(spark, sink, LAG_SCHEMA)
    return first_per_key(rows, ["day"], [F.col(EPOCH).desc()]).drop(EPOCH)


# --- incremental silver tables ------------------------------------------------------------

_SILVER = {
    "tracks": ("track_records", "track_id", cleaning.valid_tracks, cleaning.project_tracks,
               cleaning.SILVER_TRACK_COLUMNS),
    "audio_features": ("feature_records", "track_id", cleaning.valid_features, cleaning.project_features,
                       cleaning.SILVER_FEATURE_COLUMNS),
    "artists": ("artist_records", "artist_id", cleaning.valid_artists, cleaning.project_artists,
                cleaning.SILVER_ARTIST_COLUMNS),
}


def silver_incremental(spark: SparkSession, landing: dict[str, str], state: str,
                       files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Keep the three silver tables current as landed files arrive.

    Each trigger cleans its rows and upserts the earliest valid record per id into
    the stored table, of which only the buckets with changed ids are rewritten.
    Because the earliest record wins, the result does not depend on the order in
    which files arrive, and a trigger that is repeated changes nothing.
    """
    ensure_checkpoint_dir(spark)
    out = {}
    for name, (source, key, valid, project, columns) in _SILVER.items():
        if source not in landing:
            continue
        table = BucketTable(spark, join_path(state, name), key, ["file_path", "pos"])

        def upsert(rows: DataFrame, epoch_id: int, table=table, valid=valid, project=project) -> None:
            table.update(project(valid(rows), "file_path", "pos"))

        stream = read_landing(spark, landing[source], SCHEMAS[source], files_per_trigger)
        run_available(stream.writeStream.foreachBatch(upsert), join_path(state, "checkpoints"), name)
        rows = table.read()
        if rows is None:
            rows = project(valid(spark.createDataFrame([], SCHEMAS[source])))
        out[name] = rows.select(*columns)
    return out


# --- incremental ingest ---------------------------------------------------------------------

LEDGER_SCHEMA = "data_type string, id string, batch_id bigint"
MANIFEST_SCHEMA = "data_type string, id string, updated_at timestamp"
INGEST_SOURCES = ("track_records", "artist_records", "provider_matches", "provider_features")


def records_of_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of ``records`` whose ``batch_id`` is one of ``runs``."""
    return records.join(runs.select("batch_id"), "batch_id", "left_semi")


def complete_runs(track_records: DataFrame, artist_records: DataFrame, longest_run: dt.timedelta | None) -> DataFrame:
    """Runs that no further file can join, with the version (run and record count) seen: batch_id, version.

    Files land in time order, so a run is complete once the newest landing stamp
    lies ``longest_run`` after its first one; with None every run is complete.
    Runs are taken in the order of their first stamps, so complete runs always
    come before those still open.
    """
    files = track_records.select("batch_id", "file_path").unionByName(artist_records.select("batch_id", "file_path"))
    runs = files.groupBy("batch_id").agg(
        F.min(ingest.landing_time(F.col("file_path"))).alias("first"),
        F.max(ingest.landing_time(F.col("file_path"))).alias("last"), F.count(F.lit(1)).alias("records"))
    if longest_run is not None:
        newest = runs.agg(F.max("last")).first()[0]
        runs = runs.where(F.col("first") + F.lit(longest_run) < F.lit(newest))
    return runs.select("batch_id", F.concat_ws(":", "batch_id", "records").alias("version"))


def ingest_stream(spark: SparkSession, landing: dict[str, str], manifest: DataFrame, state: str,
                  run_time: dt.datetime, longest_run: dt.timedelta | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """The incremental ingest over landed files, all four record types read as streams.

    ``landing`` names the folder of each of ``INGEST_SOURCES``. Everything pending is
    taken in first; then the runs that are complete (see ``complete_runs``) and not
    ingested yet go through the ingest plan together, with the manifest as earlier
    passes left it. A run whose files are still landing waits for a later call. Pass
    ``longest_run`` while files keep landing, and None once they have all arrived.
    Audio features whose provider responses come late join their track's run.

    A pass writes the landed ids first (the ledger) and then its manifest rows, which
    make it count: what an interrupted pass left in the ledger is ignored, and the
    next call does its work again. So a restart lands no id twice and loses none.
    """
    ensure_checkpoint_dir(spark)
    arrived = {}
    for name in INGEST_SOURCES:
        sink = join_path(state, "arrived", name)
        stream = read_landing(spark, landing[name], SCHEMAS[name], files_per_trigger)
        writer = stream.writeStream.foreachBatch(lambda df, e, path=sink: write_epoch(df, e, path))
        run_available(writer, join_path(state, "checkpoints"), name)
        arrived[name] = read_epochs(spark, sink, SCHEMAS[name]).drop(EPOCH)
    _ingest_complete_runs(spark, arrived, manifest, state, run_time, longest_run)
    return _ledger(spark, state).drop(EPOCH)


def _ledger(spark: SparkSession, state: str) -> DataFrame:
    """Landed ids of every finished pass."""
    finished = read_epochs(spark, join_path(state, "manifest"), MANIFEST_SCHEMA).select(EPOCH).distinct()
    return read_epochs(spark, join_path(state, "ledger"), LEDGER_SCHEMA).join(finished, EPOCH, "left_semi")


def _ingest_complete_runs(spark: SparkSession, arrived: dict[str, DataFrame], manifest: DataFrame, state: str,
                          run_time: dt.datetime, longest_run: dt.timedelta | None) -> None:
    ledger_path, manifest_path = join_path(state, "ledger"), join_path(state, "manifest")
    stored = read_epochs(spark, manifest_path, MANIFEST_SCHEMA)
    done = stored.where("data_type = 'runs'").select(F.col("id").alias("version"))
    runs = complete_runs(arrived["track_records"], arrived["artist_records"], longest_run).join(
        done, "version", "left_anti").checkpoint()
    known = manifest.select("data_type", "id", "updated_at").unionByName(stored.drop(EPOCH))
    plan = ingest.ingest_plan(records_of_runs(arrived["track_records"], runs),
                              records_of_runs(arrived["artist_records"], runs), known,
                              arrived["provider_matches"], arrived["provider_features"])
    catalog = plan["landed"].where("data_type <> 'audio_features'").checkpoint()
    before = _ledger(spark, state).drop(EPOCH)
    tracks = before.unionByName(catalog).where("data_type = 'tracks'").select(F.col("id").alias("track_id"), "batch_id")
    waiting = tracks.join(before.where("data_type = 'audio_features'").select(F.col("id").alias("track_id")),
                          "track_id", "left_anti")
    features = ingest.resolve_features(waiting, arrived["provider_matches"], arrived["provider_features"]).join(
        waiting, "track_id").select(F.lit("audio_features").alias("data_type"), F.col("track_id").alias("id"), "batch_id")
    landed = catalog.unionByName(features).checkpoint()
    if runs.isEmpty() and landed.isEmpty():
        return
    used = read_epochs(spark, ledger_path, LEDGER_SCHEMA).select(EPOCH).unionByName(stored.select(EPOCH))
    this_pass = (used.agg(F.max(EPOCH)).first()[0] or 0) + 1
    write_epoch(landed, this_pass, ledger_path)
    marks = (catalog.select("data_type", "id")
             .unionByName(runs.select(F.lit("runs").alias("data_type"), F.col("version").alias("id")))
             .unionByName(spark.range(1).select(F.lit("passes").alias("data_type"), F.lit(str(this_pass)).alias("id"))))
    write_epoch(marks.withColumn("updated_at", F.lit(run_time).cast("timestamp")), this_pass, manifest_path)


# --- DuckDB form used to cross-check the landing lag -----------------------------------------

LANDING_LAG_DAILY_SQL = r"""
WITH r AS (
  SELECT CAST(strptime(regexp_extract(file_path, '(\d{8}T\d{6}Z)\.json$', 1), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AS l,
         fetched_at FROM track_records)
SELECT CAST(l AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE floor((epoch_us(l) - epoch_us(fetched_at)) / 1000000) > 86400) AS late,
       CAST(max(floor((epoch_us(l) - epoch_us(fetched_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM r GROUP BY ALL
"""
