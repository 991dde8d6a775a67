"""Ingest jobs: land new catalog records per listener run and grow the manifest.

Everything goes to one store of passes (see ``sources/passes.py``): the landed
records as bronze files, then the ledger and counts, then the manifest. A pass
counts once its commit record is there, so a run that dies midway has landed
nothing, and the next one does its work again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.ordering import first_per_key
from cadenza.operators import ingest
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources import bronze
from cadenza.sources.landed import Landed
from cadenza.sources.passes import PassStore

LEDGER = "data_type string, id string, batch_id bigint"
MANIFEST = "data_type string, id string, updated_at timestamp"
RUN_COUNTS = "batch_id bigint, tracks bigint, audio_features bigint, artists bigint"
FILES = "file_path string"


def known_ids(store: PassStore, manifest: DataFrame | None) -> DataFrame:
    """The given manifest and what passes added to it."""
    stored = store.read("manifest", MANIFEST)
    return stored if manifest is None else manifest.select("data_type", "id", "updated_at").unionByName(stored)


def _typed(rows: DataFrame, data_type: str, now) -> DataFrame:
    return rows.withColumns({"data_type": F.lit(data_type), "time_range": F.lit(None).cast("string"), "fetched_at": now})


def landed_records(landed: Landed, plan: dict[str, DataFrame], artists: DataFrame, fresh_files: DataFrame,
                   run_time: dt.datetime) -> DataFrame:
    """Everything one pass lands, of all types: JSON omits the fields that a type does not have.

    New tracks (their chosen landed rows), resolved features and new artists; and, from
    files that no pass has seen, listener profiles and personal lists.
    """
    now = F.lit(run_time).cast("timestamp")
    tracks = (landed.track_records.drop("batch_id", "data_type", "time_range")
              .join(plan["tracks"].select("file_path", "pos", "batch_id"), ["file_path", "pos"])
              .withColumns({"data_type": F.lit("tracks"), "time_range": F.lit(None).cast("string")}))
    features = _typed(plan["features"].withColumnRenamed("track_id", "id"), "audio_features", now)
    looked_up = _typed(artists.select(F.col("artist_id").alias("id"), "batch_id", "name", "popularity",
                                      F.struct(F.col("followers").alias("total")).alias("followers"), "genres"), "artists", now)
    personal = [landed.track_records.where("data_type = 'user_top_tracks'"),
                landed.artist_records.where("data_type IN ('user_top_artists', 'followed_artists')"),
                landed.listener_profiles.withColumns({"data_type": F.lit("user_profile"), "time_range": F.lit(None).cast("string")})]
    everything = tracks
    for part in (features, looked_up, *[rows.join(fresh_files, "file_path", "left_semi") for rows in personal]):
        everything = everything.unionByName(part, allowMissingColumns=True)
    return everything


def run_ingest(spark: SparkSession, landed: Landed, store: PassStore, run_time: dt.datetime, manifest: DataFrame | None = None,
               genres: list[str] | None = None, tracks_per_genre: int = ingest.TRACKS_PER_GENRE) -> DataFrame:
    """Plan, land and record one ingest pass: the landed (data_type, id, batch_id) rows.

    ``manifest`` holds ids known from elsewhere. Runs of which no file is new have
    nothing left to land and are left out, so a pass costs what has arrived since the
    last one. A file that comes late for an old run adds to what that run landed.
    ``genres`` and ``tracks_per_genre`` choose the search hits (see ``ingest_plan``).
    """
    ensure_checkpoint_dir(spark)
    sources = [landed.track_records, landed.artist_records, landed.listener_profiles]
    files = sources[0].select("file_path", "batch_id")
    for rows in sources[1:]:
        files = files.union(rows.select("file_path", "batch_id"))
    fresh = files.distinct().join(store.read("files", FILES), "file_path", "left_anti").checkpoint()
    runs, fresh_files = fresh.select("batch_id").distinct(), fresh.select("file_path").distinct()
    if fresh.isEmpty():
        return spark.createDataFrame([], LEDGER)
    track_records, artist_records = (rows.join(runs, "batch_id", "left_semi") for rows in sources[:2])
    # Several writes read the parts of the plan, so each is computed once.
    # Lookups serve every run, so they are taken from all artist records.
    plan = ingest.ingest_plan(track_records, artist_records, known_ids(store, manifest), landed.provider_matches,
                              landed.provider_features, lambda df: df.checkpoint(), genres, tracks_per_genre)
    artists = ingest.land_artists(plan["artists"], plan["listener"], landed.artist_records).checkpoint()
    name = store.new_pass()
    counts = bronze.write_pass(landed_records(landed, plan, artists, fresh_files, run_time), store.folder("bronze", name))
    store.write(plan["landed"], "ledger", name)
    with_payload = plan["landed"].where("data_type <> 'artists'").select("data_type", "batch_id").union(
        artists.select(F.lit("artists"), "batch_id"))
    store.write(ingest.batch_counts(with_payload, ingest.run_order(track_records, artist_records)), "run_counts", name)
    store.write(fresh_files, "files", name)
    _add_to_manifest(store, plan["landed"].where("data_type <> 'audio_features'"), name, run_time)
    store.commit(name, **counts)
    return store.read("ledger", LEDGER, name)


def _add_to_manifest(store: PassStore, ids: DataFrame, name: str, run_time: dt.datetime) -> None:
    store.write(ids.select("data_type", "id").withColumn("updated_at", F.lit(run_time).cast("timestamp")), "manifest", name)


def run_backfill(spark: SparkSession, landed: Landed, store: PassStore, run_time: dt.datetime) -> DataFrame:
    """Resolve and land features of known tracks for which none were ever landed; the commit record has their number."""
    ensure_checkpoint_dir(spark)
    have = landed.feature_records.select("id").union(store.read("ledger", LEDGER).where("data_type = 'audio_features'").select("id"))
    missing = ingest.missing_feature_ids(known_ids(store, landed.catalog_manifest), have)
    resolved = ingest.resolve_features(missing, landed.provider_matches, landed.provider_features).checkpoint()
    if not resolved.isEmpty():
        name = store.new_pass()
        records = resolved.withColumnRenamed("track_id", "id").withColumn("batch_id", F.lit(None).cast("bigint"))
        counts = bronze.write_pass(_typed(records, "audio_features", F.lit(run_time).cast("timestamp")), store.folder("bronze", name))
        store.write(records.select(F.lit("audio_features").alias("data_type"), "id", "batch_id"), "ledger", name)
        store.commit(name, **counts)
    return resolved


def grow_manifest(spark: SparkSession, landed: Landed, store: PassStore, run_time: dt.datetime) -> DataFrame:
    """Land the first record of every new id, then add the ids to the manifest: the whole manifest."""
    ensure_checkpoint_dir(spark)
    before = known_ids(store, landed.catalog_manifest).checkpoint()
    fresh = ingest.new_ids(landed.track_records, landed.artist_records, before).checkpoint()
    if not fresh.isEmpty():
        name, records = store.new_pass(), None
        for data_type, rows in (("tracks", landed.track_records), ("artists", landed.artist_records)):
            new = rows.join(fresh.where(F.col("data_type") == data_type).select("id"), "id", "left_semi")
            first = first_per_key(new, ["id"], ["file_path", "pos"]).withColumns(
                {"data_type": F.lit(data_type), "time_range": F.lit(None).cast("string")})
            records = first if records is None else records.unionByName(first, allowMissingColumns=True)
        counts = bronze.write_pass(records, store.folder("bronze", name))
        _add_to_manifest(store, fresh, name, run_time)
        store.commit(name, **counts)
    return ingest.update_manifest(before, fresh, run_time)
