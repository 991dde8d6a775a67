"""Streaming jobs: final tables equal the batch results, also across a restart."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import cleaning, ingest
from cadenza.sources.landed import SCHEMAS, Landed
from cadenza.streaming import jobs as streaming
from tests.compare import assert_same, spark_rows


def _land(df, folder, stamp, chunks):
    """Append rows in ``chunks`` files, oldest landing stamps first (made for the test)."""
    ranked = df.select(stamp.alias("_s")).distinct().withColumn("_c", F.ntile(chunks).over(Window.orderBy("_s")))
    tagged = df.withColumn("_s", stamp).join(ranked, "_s").drop("_s")
    for c in range(1, chunks + 1):
        tagged.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def _file_stamp():
    return ingest.landing_stamp(F.col("file_path"))


def test_landing_lag_survives_restart(spark, sf001, tmp_path):
    tr = Landed(spark, sf001).track_records
    rest = str(tmp_path / "landing")
    _land(tr, rest, _file_stamp(), 4)
    state = str(tmp_path / "state")
    # first run sees only part of the files, the restart picks up the rest
    streaming.landing_lag_daily(spark, rest, state, files_per_trigger=1)
    got = streaming.landing_lag_daily(spark, rest, state, files_per_trigger=1)
    want = streaming.lag_aggregate(streaming.landing_lag_rows(tr))
    assert spark_rows(got) == spark_rows(want)


def test_landing_lag_restart_after_partial_input(spark, sf001, tmp_path):
    tr = Landed(spark, sf001).track_records
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    stamp = _file_stamp()
    stamps = sorted(r[0] for r in tr.select(stamp).distinct().collect())
    cut = stamps[len(stamps) // 2]
    _land(tr.where(stamp <= cut), landing, stamp, 2)
    streaming.landing_lag_daily(spark, landing, state, files_per_trigger=1)
    _land(tr.where(stamp > cut), landing, stamp, 2)
    got = streaming.landing_lag_daily(spark, landing, state)
    want = streaming.lag_aggregate(streaming.landing_lag_rows(tr))
    assert spark_rows(got) == spark_rows(want)


def test_silver_incremental_equals_rebuild_even_out_of_order(spark, sf001, tmp_path):
    landed = Landed(spark, sf001)
    folders = {}
    for name in ("track_records", "feature_records", "artist_records"):
        folder = str(tmp_path / name)
        # newest files land first here, so earlier records arrive in later triggers
        _land(getattr(landed, name), folder, F.concat(F.lit("~"), F.reverse(_file_stamp())), 3)
        folders[name] = folder
    tables = streaming.silver_incremental(spark, folders, str(tmp_path / "state"), files_per_trigger=1)
    assert spark_rows(tables["tracks"]) == spark_rows(cleaning.clean_tracks(landed.track_records))
    assert spark_rows(tables["audio_features"]) == spark_rows(cleaning.clean_audio_features(landed.feature_records))
    assert spark_rows(tables["artists"]) == spark_rows(cleaning.clean_artists(landed.artist_records))


RUN_TIME = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _batch(landed):
    return spark_rows(ingest.ingest_plan(landed.track_records, landed.artist_records, landed.catalog_manifest,
                                         landed.provider_matches, landed.provider_features)["landed"])


def test_ingest_stream_equals_batch_ingest_over_several_calls(spark, sf001, tmp_path):
    landed = Landed(spark, sf001)
    stamps = sorted(r[0] for r in landed.track_records.select(_file_stamp()).distinct().collect())
    cut = stamps[len(stamps) // 2]
    folders = {name: str(tmp_path / name) for name in streaming.INGEST_SOURCES}
    state = str(tmp_path / "state")
    runs = ingest.run_order(landed.track_records, landed.artist_records)
    early = runs.where(F.col("stamp") <= cut).select("batch_id")
    for part in ("left_semi", "left_anti"):
        for name, folder in folders.items():
            getattr(landed, name).join(early, "batch_id", part).write.mode("append").parquet(folder)
        got = streaming.ingest_stream(spark, folders, landed.catalog_manifest, state, RUN_TIME, files_per_trigger=2)
    assert spark_rows(got) == _batch(landed)
    # a further start with nothing new lands nothing more
    again = streaming.ingest_stream(spark, folders, landed.catalog_manifest, state, RUN_TIME)
    assert spark_rows(again) == _batch(landed)


def test_open_run_waits_for_its_last_file(spark, tmp_path):
    """Run 1 has files 1 and 3, run 2 has file 2; the track of files 2 and 3 belongs to run 1."""
    folders = {name: str(tmp_path / name) for name in streaming.INGEST_SOURCES}
    for name, folder in folders.items():
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(folder)
    manifest = spark.createDataFrame([], SCHEMAS["catalog_manifest"])

    def land(minute, run, track):
        row = {"file_path": f"top_20260301T00{minute:02d}00Z.json", "pos": 0, "data_type": "user_top_tracks",
               "time_range": "short_term", "list_rank": 0, "user_id": "u", "batch_id": run, "fetched_at": RUN_TIME,
               "id": track, "name": track}
        values = tuple(row.get(f.name) for f in SCHEMAS["track_records"].fields)
        spark.createDataFrame([values], SCHEMAS["track_records"]).write.mode("append").parquet(folders["track_records"])

    def call(longest=dt.timedelta(minutes=10)):
        got = streaming.ingest_stream(spark, folders, manifest, str(tmp_path / "state"), RUN_TIME, longest)
        return spark_rows(got)

    for minute, run, track in ((1, 1, "a"), (2, 2, "x"), (3, 1, "x")):
        land(minute, run, track)
        assert call() == []
    land(12, 3, "c")
    assert call() == [("tracks", "a", 1), ("tracks", "x", 1)]
    assert call(None) == [("tracks", "a", 1), ("tracks", "c", 3), ("tracks", "x", 1)]


def test_features_land_when_their_responses_come_late(spark, sf001, tmp_path):
    landed = Landed(spark, sf001)
    folders = {name: str(tmp_path / name) for name in streaming.INGEST_SOURCES}
    for name, folder in folders.items():
        getattr(landed, name).where(F.lit(not name.startswith("provider"))).write.parquet(folder)
    args = (folders, landed.catalog_manifest, str(tmp_path / "state"), RUN_TIME)
    first = spark_rows(streaming.ingest_stream(spark, *args))
    assert first == [r for r in _batch(landed) if r[0] != "audio_features"]
    for name in ("provider_matches", "provider_features"):
        getattr(landed, name).write.mode("append").parquet(folders[name])
    assert spark_rows(streaming.ingest_stream(spark, *args)) == _batch(landed)


@pytest.mark.parametrize("name,sql", [
    ("landing_lag_daily", streaming.LANDING_LAG_DAILY_SQL), ("silver_incremental", cleaning.CLEAN_TRACKS_SQL),
    ("ingest_stream", ingest.INGEST_RUN_SQL)])
def test_streaming_queries_match_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck001, sql)


def test_records_of_runs(spark):
    stored = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (4, "f")], "batch_id bigint, id string")
    runs = spark.createDataFrame([(1,), (3,), (None,), (9,)], "batch_id bigint")
    assert spark_rows(streaming.records_of_runs(stored, runs)) == [(1, "a"), (1, "b"), (3, "d")]
    none = streaming.records_of_runs(stored, runs.where("batch_id > 100"))
    assert none.count() == 0
