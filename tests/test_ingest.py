"""Ingest operators against DuckDB SQL, and the whole ingest against a
run-by-run simulation in plain Python."""

import datetime as dt

import pytest

from cadenza import jobs
from cadenza.operators import ingest
from cadenza.sources.landed import Landed
from tests.compare import assert_same

CASES = [
    ("merge_artists", jobs.merge_artists, ingest.MERGE_ARTISTS_SQL),
    ("seed_genres", jobs.seed_genres, ingest.SEED_GENRES_SQL),
    ("expand_catalog", jobs.expand_catalog, ingest.EXPAND_CATALOG_SQL),
    ("merge_tracks", jobs.merge_tracks, ingest.MERGE_TRACKS_SQL),
    ("new_ids", jobs.new_ids, ingest.NEW_IDS_SQL),
    ("artist_worklist", jobs.artist_worklist, ingest.ARTIST_WORKLIST_SQL),
    ("resolve_features", jobs.resolve_features, ingest.RESOLVE_FEATURES_SQL),
    ("backfill_features", jobs.backfill_features, ingest.BACKFILL_FEATURES_SQL),
    ("ingest_run", jobs.ingest_run, ingest.INGEST_RUN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_update_manifest_matches_sql(spark, sf001, duck001):
    got = jobs.update_manifest(spark, sf001)
    assert_same(got, duck001, ingest.UPDATE_MANIFEST_SQL)


def _simulate(tracks, artists, manifest, resolved):
    """Run the ingest one run at a time with growing known sets."""
    known_t = {r["id"] for r in manifest if r["data_type"] == "tracks"}
    known_a = {r["id"] for r in manifest if r["data_type"] == "artists"}
    stamps = {}
    for r in tracks + artists:
        s = r["file_path"].rsplit("_", 1)[-1][:-5]
        stamps[r["batch_id"]] = min(stamps.get(r["batch_id"], s), s)
    out = set()
    by_pos = {(r["file_path"], r["pos"]): r for r in tracks}
    for b in sorted(stamps, key=lambda b: (stamps[b], b)):
        merged = _merge_tracks([r for r in tracks if r["batch_id"] == b])
        new_t = {t: row for t, row in merged.items() if t not in known_t}
        if not new_t:
            continue
        cands = set()
        for t, (fp, pos) in new_t.items():
            for a in by_pos[(fp, pos)]["artists"] or []:
                cands.add(a["id"])
        for r in artists:
            if (r["batch_id"] == b and r["data_type"] in ("user_top_artists", "followed_artists")
                    and r["id"]):
                cands.add(r["id"])
        cands = {a for a in cands if a and a not in known_a}
        for t in new_t:
            out.add(("tracks", t, b))
            if t in resolved:
                out.add(("audio_features", t, b))
        for a in cands:
            out.add(("artists", a, b))
        known_t |= set(new_t)
        known_a |= cands
    return out


def _merge_tracks(rows):
    search = {}
    for r in rows:
        if r["data_type"] == "search_results" and r["id"] and r["list_rank"] < 50:
            key = (r["file_path"], r["pos"])
            if r["id"] not in search or key > search[r["id"]]:
                search[r["id"]] = key
    chosen = dict(search)
    tops = sorted((r for r in rows if r["data_type"] == "user_top_tracks" and r["id"]),
                  key=lambda r: ({"short_term": 0, "medium_term": 1}.get(r["time_range"], 2), r["pos"],
                                 r["file_path"]))
    for r in tops:
        chosen.setdefault(r["id"], (r["file_path"], r["pos"]))
    return chosen


def test_ingest_matches_run_by_run_simulation(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.001")
    landed = Landed(spark, d)
    tracks = [r.asDict() for r in landed.track_records.collect()]
    artists = [r.asDict() for r in landed.artist_records.collect()]
    manifest = [r.asDict() for r in landed.catalog_manifest.collect()]
    requested = landed.track_records.where("id is not null and id <> ''").selectExpr("id as track_id")
    resolved = {r["track_id"] for r in ingest.resolve_features(
        requested, landed.provider_matches, landed.provider_features).collect()}
    want = _simulate(tracks, artists, manifest, resolved)
    got = {tuple(r) for r in jobs.ingest_run(spark, d).collect()}
    assert got == want and len(want) > 0


def test_second_ingest_lands_nothing(spark, sf001):
    landed = Landed(spark, sf001)
    plan = ingest.ingest_plan(landed.track_records, landed.artist_records, landed.catalog_manifest,
                              landed.provider_matches, landed.provider_features)
    first = plan["landed"]
    grown = landed.catalog_manifest.unionByName(
        first.where("data_type <> 'audio_features'").selectExpr("data_type", "id", "timestamp'2026-09-01' as updated_at"))
    again = ingest.ingest_plan(landed.track_records, landed.artist_records, grown,
                               landed.provider_matches, landed.provider_features)["landed"]
    assert first.count() > 0 and again.count() == 0


def test_manifest_update_is_idempotent(spark, sf001):
    landed = Landed(spark, sf001)
    at = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    new = ingest.new_ids(landed.track_records, landed.artist_records, landed.catalog_manifest)
    grown = ingest.update_manifest(landed.catalog_manifest, new, at)
    as_manifest = grown.selectExpr("data_type", "id", "added_at as updated_at")
    assert ingest.new_ids(landed.track_records, landed.artist_records, as_manifest).count() == 0
    again = ingest.update_manifest(as_manifest, ingest.new_ids(landed.track_records, landed.artist_records,
                                                               as_manifest), at)
    assert again.count() == grown.count()


def test_merge_artists_unions_tags_in_first_seen_order(spark):
    rows = spark.createDataFrame(
        [("f1", 0, "user_top_artists", "short_term", 1, "a1", "A", 5, ["synthwave"]),
         ("f2", 0, "user_top_artists", "medium_term", 1, "a1", "A2", 6, ["indie pop", "synthwave"]),
         ("f3", 0, "followed_artists", None, 1, "a1", "A3", 7, ["dream pop"]),
         ("f1", 1, "user_top_artists", "short_term", 1, "a2", "B", 1, ["x", "x"]),
         ("f0", 0, "followed_artists", None, 1, "a3", "C", 2, None)],
        "file_path string, pos int, data_type string, time_range string, batch_id long, id string, "
        "name string, popularity long, genres array<string>").selectExpr("*", "cast(null as struct<total:long>) as followers")
    got = {r["artist_id"]: r for r in ingest.merge_artists(rows).collect()}
    assert got["a1"]["genres"] == ["synthwave", "indie pop", "dream pop"] and got["a1"]["name"] == "A"
    assert got["a2"]["genres"] == ["x", "x"]
    assert got["a3"]["genres"] == []


def test_seed_genres_counts_and_fallback(spark):
    merged = spark.createDataFrame(
        [(1, "a", ["pop", "indie pop"]), (1, "b", ["pop", "rock"]), (1, "c", ["pop"]), (2, "d", [])],
        "batch_id long, artist_id string, genres array<string>")
    records = spark.createDataFrame([(1,), (2,), (3,)], "batch_id long")
    got = sorted(tuple(r) for r in ingest.seed_genres(records, merged).collect())
    assert got[:3] == [(1, 1, "pop", 3), (1, 2, "indie pop", 1), (1, 3, "rock", 1)]
    assert [g for b, _, g, _ in got if b == 2] == ingest.FALLBACK_SEED_GENRES
    assert [g for b, _, g, _ in got if b == 3] == ingest.FALLBACK_SEED_GENRES


def test_catalog_growth_matches_sql(spark, sf001, duck001):
    assert_same(jobs.catalog_growth_daily(spark, sf001), duck001, ingest.CATALOG_GROWTH_DAILY_SQL)


@pytest.mark.parametrize("name", ["land_artists", "ingest_run_counts"])
def test_landed_artists_and_counts(spark, sf001, duck001, odd, duck_odd, name):
    sql = getattr(ingest, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, sf001), duck001, sql)
    assert_same(getattr(jobs, name)(spark, odd), duck_odd, sql)


def test_a_manifest_belongs_to_its_input(spark, sf001, duck001, odd, duck_odd):
    assert_same(jobs.update_manifest(spark, sf001), duck001, ingest.UPDATE_MANIFEST_SQL)
    assert_same(jobs.update_manifest(spark, odd), duck_odd, ingest.UPDATE_MANIFEST_SQL)


def test_an_earlier_result_stays_readable(spark, sf001, odd):
    first = jobs.contract_violations(spark, sf001)
    before = first.count()
    jobs.contract_violations(spark, odd)
    assert first.count() == before


def test_given_genres_replace_derived_ones(spark):
    records = spark.createDataFrame([("a",), ("b",)], "batch_id string")
    merged = spark.createDataFrame([("a", "x", ["pop", "rock"])], "batch_id string, artist_id string, genres array<string>")
    got = sorted(tuple(r) for r in ingest.seed_genres(records, merged, genres=["rock", "folk"]).collect())
    assert got == [("a", 1, "rock", 1), ("a", 2, "folk", 0), ("b", 1, "rock", 0), ("b", 2, "folk", 0)]
    assert ingest.seed_genres(records, merged, genres=[]).count() == 0
