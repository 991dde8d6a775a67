"""Ingest passes that add to each other, and the whole refresh on top of them."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import gold, ingest
from cadenza.plans.checks import CONTRACT_VIOLATIONS_SQL
from cadenza.plans.ingest import MANIFEST, RUN_COUNTS, run_backfill, run_ingest
from cadenza.plans.refresh import refresh_catalog
from cadenza.sources.bronze import BronzeRecords
from cadenza.sources.landed import SCHEMAS, Landed
from cadenza.sources.passes import PassStore
from tests.compare import duck_for

AT = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


class Given:
    """Landed tables made up for a test; those not given are empty."""

    def __init__(self, spark, **tables):
        self.spark, self.tables = spark, tables

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = [{f: row.get(f) for f in SCHEMAS[name].names} for row in self.tables.get(name, [])]
        return self.spark.createDataFrame(rows, SCHEMAS[name])


def track(run, stamp, name, pos=0, genre="rock"):
    return {"file_path": f"bronze/search_results/2026-03-01/search_results_{stamp}.json", "pos": pos, "data_type": "search_results",
            "seed_genre": genre, "list_rank": pos, "user_id": f"u{run}", "batch_id": run, "fetched_at": AT, "id": name, "name": name,
            "popularity": 50, "duration_ms": 1000, "explicit": False, "artists": [{"id": f"by-{name}", "name": "x"}],
            "album": {"id": "al", "name": "Album", "release_date": "2020"}}


def test_late_file_adds_to_its_run(spark, tmp_path):
    store = PassStore(spark, str(tmp_path))
    first, late = track(1, "20260301T000000Z", "a"), track(1, "20260302T000000Z", "b")
    assert {tuple(r) for r in run_ingest(spark, Given(spark, track_records=[first]), store, AT).collect()} == {
        ("tracks", "a", 1), ("artists", "by-a", 1)}
    both = Given(spark, track_records=[first, late])
    assert {r.id for r in run_ingest(spark, both, store, AT).collect()} == {"b", "by-b"}
    assert run_ingest(spark, both, store, AT).collect() == []
    assert {r.id for r in BronzeRecords(store).track_records.collect()} == {"a", "b"}
    assert {r.id for r in store.read("manifest", MANIFEST).collect()} == {"a", "b", "by-a", "by-b"}
    assert [tuple(r) for r in store.read("run_counts", RUN_COUNTS).collect()] == [(1, 1, 0, 0)] * 2
    assert [c["facts"]["tracks"] for c in store.commits()] == ["1", "1"]


def test_interrupted_pass_counts_for_nothing(spark, tmp_path, monkeypatch):
    store, given = PassStore(spark, str(tmp_path)), Given(spark, track_records=[track(1, "20260301T000000Z", "a")])

    def stop(*args, **facts):
        raise KeyboardInterrupt

    monkeypatch.setattr(PassStore, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        run_ingest(spark, given, store, AT)
    monkeypatch.undo()
    assert BronzeRecords(store).track_records.count() == 0
    assert run_ingest(spark, given, store, AT).count() == 2
    assert BronzeRecords(store).track_records.count() == 1


def test_unsafe_list_name_stops_the_pass(spark, tmp_path):
    bad = track(1, "20260301T000000Z", "a") | {"data_type": "user_top_tracks", "time_range": "../up"}
    store = PassStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="unsafe partition name"):
        run_ingest(spark, Given(spark, track_records=[bad]), store, AT)
    assert store.commits() == []


def test_repeats_land_nothing(spark, sf001, tmp_path):
    landed, store = Landed(spark, sf001), PassStore(spark, str(tmp_path))
    assert run_backfill(spark, landed, store, AT).count() > 0
    assert run_backfill(spark, landed, store, AT).count() == 0
    assert run_ingest(spark, landed, store, AT, landed.catalog_manifest).count() > 0
    assert run_ingest(spark, landed, store, AT, landed.catalog_manifest).count() == 0


def test_chosen_genres(spark, tmp_path):
    rows = [track(1, "20260301T000000Z", f"{genre}{k}", k, genre) for genre in ("rock", "Rock", "jazz") for k in range(3)]
    top = track(1, "20260301T000001Z", "top", 0, None) | {"data_type": "user_top_tracks", "time_range": "short_term"}
    given = Given(spark, track_records=[*rows, top])

    def landed(name, **choice):
        found = run_ingest(spark, given, PassStore(spark, str(tmp_path / name)), AT, **choice)
        return {r.id for r in found.where("data_type = 'tracks'").collect()}

    assert landed("none", genres=[]) == {"top"}
    assert landed("some", genres=["rock", "none", "rock"], tracks_per_genre=2) == {"top", "rock0", "rock1"}
    assert landed("all") == {"top", *[r["id"] for r in rows]}


def stored_by_sql(folder):
    """The refreshed track dimension in DuckDB: lands what the ingest SQL names, drops violating rows, builds gold."""
    con = duck_for(folder)
    con.execute("CREATE OR REPLACE TEMP VIEW catalog_manifest AS SELECT '' AS data_type, '' AS id, now() AS updated_at WHERE false")
    con.execute(f"CREATE TEMP TABLE ids AS {ingest.INGEST_RUN_SQL}")
    con.execute(f"""CREATE TEMP TABLE t AS SELECT tr.* FROM ids JOIN ({ingest.MERGE_TRACKS_SQL}) m
                    ON ids.data_type = 'tracks' AND m.track_id = ids.id AND m.batch_id = ids.batch_id JOIN track_records tr USING (file_path, pos)""")
    con.execute(f"CREATE TEMP TABLE a AS SELECT *, struct_pack(total := followers) AS f FROM ({ingest.LAND_ARTISTS_SQL})")
    wanted = "SELECT id AS track_id FROM ids WHERE data_type = 'audio_features'"
    con.execute(f"CREATE TEMP TABLE f AS {ingest.RESOLVE_FEATURES_SQL_TEMPLATE.format(requested=wanted)}")
    landed = duckdb.connect()
    landed.execute("SET TimeZone='UTC'")
    for name, sql in {"track_records": "SELECT * FROM t", "artist_records": """SELECT '' AS file_path, 0 AS pos, artist_id AS id, name,
                          popularity, f AS followers, genres FROM a""", "feature_records": """SELECT '' AS file_path, 0 AS pos, track_id AS id,
                          * EXCLUDE (track_id, provider_id), CAST(NULL AS BIGINT) AS duration_ms, CAST(NULL AS INT) AS time_signature FROM f"""}.items():
        rows = con.execute(sql).to_arrow_table()
        landed.register(f"_{name}", rows)
        landed.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}")
    landed.execute(f"CREATE TABLE bad AS {CONTRACT_VIOLATIONS_SQL}")
    for name, table in {"track_records": "tracks", "artist_records": "artists", "feature_records": "audio_features"}.items():
        landed.execute(f"DELETE FROM {name} WHERE id IN (SELECT id FROM bad WHERE table_name = '{table}')")
    return {r[0]: r[1:] for r in landed.execute(f"""
        SELECT track_id, primary_genre, round(composite_popularity, 9), track_id IN (SELECT track_id FROM ({gold.FACT_AUDIO_FEATURES_SQL}))
        FROM ({gold.DIM_TRACKS_SQL})""").fetchall()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_refresh_matches_sql_and_repeats(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    store = PassStore(spark, str(tmp_path))
    for _ in range(2):
        found = refresh_catalog(spark, Landed(spark, folder), store, AT)
        assert {r[0]: tuple(r)[1:] for r in found.select(
            "track_id", "primary_genre", F.round("composite_popularity", 9), "has_features").collect()} == stored_by_sql(folder)
    assert len(store.commits()) == 1
    assert found.columns == [*jobs.dim_tracks(spark, folder).columns, "has_features"]


def test_refresh_keeps_older_records(spark, tmp_path):
    store, old = PassStore(spark, str(tmp_path)), track(1, "20260301T000000Z", "a")
    artists = [{"file_path": "bronze/artists/2026-03-01/artists_20260301T000000Z.json", "pos": k, "data_type": "artists", "user_id": "u1",
                "batch_id": 1, "fetched_at": AT, "id": f"by-{n}", "name": n, "popularity": 10, "followers": {"total": 1}, "genres": ["rock"]}
               for k, n in enumerate("ab")]
    matches = [{"file_path": "m", "pos": 0, "batch_id": 1, "fetched_at": AT, "id": "p", "track_title": "a", "href": "https://x/track/a"}]
    features = [{"file_path": "f", "pos": 0, "batch_id": 1, "fetched_at": AT, "id": "p", **{c: 0.5 for c in (
        "danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence")},
        "key": 1, "mode": 1, "loudness": -5.0, "tempo": 100.0}]
    known = {"artist_records": artists, "provider_matches": matches, "provider_features": features}
    refresh_catalog(spark, Given(spark, track_records=[old], **known), store, AT)
    found = refresh_catalog(spark, Given(spark, track_records=[old, track(2, "20260401T000000Z", "b")], **known), store, AT)
    assert {(r.track_id, r.has_features) for r in found.collect()} == {("a", True), ("b", False)}
