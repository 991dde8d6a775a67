"""Reports and approximate statistics against DuckDB or exact answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import reports
from tests.compare import assert_same

CASES = [
    ("feature_histogram", jobs.feature_histogram, reports.FEATURE_HISTOGRAM_SQL),
    ("model_users", jobs.model_users, reports.MODEL_USERS_SQL),
    ("artist_detail", jobs.artist_detail, reports.ARTIST_DETAIL_SQL),
    ("data_freshness", jobs.data_freshness, reports.DATA_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, name, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_quantiles_within_rank_error(spark, sf001):
    fact = jobs.fact_audio_features(spark, sf001).toPandas()
    got = {r["feature"]: r for r in jobs.approx_feature_quantiles(spark, sf001).collect()}
    for f in reports.HISTOGRAM_FEATURES:
        values = sorted(v for v in fact[f].tolist() if v == v and v is not None)
        n = len(values)
        assert got[f]["count"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[f][col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_within_five_percent(spark, sf001):
    from cadenza.sources.landed import Landed
    tr = Landed(spark, sf001).track_records.where(
        "data_type = 'search_results' and id is not null and id <> ''")
    exact = {r[0]: (r[1], r[2]) for r in tr.groupBy("seed_genre").agg(
        F.countDistinct("id"), F.count(F.lit(1))).collect()}
    got = jobs.approx_distinct_tracks_per_genre(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        d, hits = exact[r["seed_genre"]]
        assert abs(r["tracks"] - d) <= 0.05 * d and r["hits"] == hits


def test_approx_neighbours_recall(spark, sf001):
    exact = jobs.similar_tracks(spark, sf001).toPandas()
    approx = jobs.approx_similar_tracks(spark, sf001).toPandas()
    found = set(zip(approx.track_id, approx.neighbor_id))
    hits = exact.assign(hit=[(a, b) in found for a, b in zip(exact.track_id, exact.neighbor_id)])
    assert hits.groupby("track_id").hit.mean().mean() >= 0.9
    assert not approx.duplicated(["track_id", "neighbor_id"]).any()
    assert not (approx.track_id == approx.neighbor_id).any()
    merged = approx.merge(exact, on=["track_id", "neighbor_id"], suffixes=("_a", "_e"))
    assert (merged.similarity_a - merged.similarity_e).abs().max() < 1e-12


def test_export_json_round_trips(spark, sf001):
    import json
    docs = jobs.export_json(spark, sf001).collect()
    assert docs
    for d in docs[:20]:
        parsed = json.loads(d["json"])
        assert set(parsed) == {"user_id", "count", "recommendations"}
        assert parsed["count"] == len(parsed["recommendations"])
        for item in parsed["recommendations"]:
            assert set(item) == {"track_id", "score", "reason", "name", "primary_artist_name", "primary_genre",
                                 "composite_popularity"}


def test_metrics_shape(spark, sf001):
    rows = jobs.recommendation_metrics(spark, sf001).collect()
    assert len(rows) == 1
    r = rows[0]
    assert 0 <= r["precision_at_k"] <= 1 and 0 < r["vector_coverage"] <= 1 and r["requests"] > 0


def test_track_detail_nests_features(spark, sf001):
    from cadenza.operators import reports as rep
    rows = jobs.track_detail(spark, sf001).collect()
    assert rows
    with_features = [r for r in rows if r["audio_features"] is not None]
    assert with_features
    assert "track_id" not in with_features[0]["audio_features"].asDict()
    assert set(rep.TRACK_KEY_COLUMNS).isdisjoint(with_features[0]["audio_features"].asDict())
    found = {r["track_id"] for r in rows}
    missing = {r["track_id"] for r in jobs.tracks_not_found(spark, sf001).collect()}
    assert found.isdisjoint(missing)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_and_rejections_match_sql(spark, request, which):
    from cadenza.operators import recommend as rec
    folder = request.getfixturevalue(which)
    duck = request.getfixturevalue("duck001" if which == "sf001" else "duck_odd")
    assert_same(jobs.listener_profile_latest(spark, folder), duck, reports.LATEST_PROFILES_SQL)
    assert_same(jobs.request_rejections(spark, folder), duck, rec.REQUEST_REJECTIONS_SQL)


def test_genre_coverage_counts_both_sides(spark):
    from cadenza.operators import recommend as rec
    enriched = spark.createDataFrame(
        [("pop",), ("pop",), ("rock",), (None,), ("jazz",), ("pop",)], "primary_genre string")
    dim = spark.createDataFrame(
        [("pop",), ("rock",), ("rock",), ("rock",), ("classical",), (None,), ("unknown",), ("pop",)],
        "primary_genre string")
    got = {r["primary_genre"]: r.asDict() for r in rec.genre_coverage(enriched, dim).collect()}
    recs = enriched.toPandas()["primary_genre"].tolist()
    cat = dim.toPandas()["primary_genre"].tolist()
    assert set(got) == set(recs) | set(cat)
    for genre, row in got.items():
        r, c = recs.count(genre), cat.count(genre)
        assert (row["recommended"], row["catalog_tracks"]) == (r, c)
        assert row["recommended_share"] == pytest.approx(r / len(recs))
        assert row["catalog_share"] == pytest.approx(c / len(cat))
        if c:
            assert row["lift"] == pytest.approx((r / len(recs)) / (c / len(cat)))
        else:
            assert row["lift"] is None


def test_genre_coverage_of_empty_batch(spark):
    from cadenza.operators import recommend as rec
    enriched = spark.createDataFrame([], "primary_genre string")
    dim = spark.createDataFrame([("pop",), ("rock",)], "primary_genre string")
    rows = rec.genre_coverage(enriched, dim).collect()
    assert {r["primary_genre"] for r in rows} == {"pop", "rock"}
    assert all(r["recommended"] == 0 and r["recommended_share"] is None for r in rows)


def test_rec_coverage_by_genre_totals(spark, sf001):
    rows = jobs.rec_coverage_by_genre(spark, sf001).collect()
    assert rows
    assert sum(r["recommended_share"] for r in rows) == pytest.approx(1.0)
    assert sum(r["catalog_share"] for r in rows) == pytest.approx(1.0)
    assert sum(r["recommended"] for r in rows) == jobs.recommend(spark, sf001).count()
