"""Trends, related artists, cold-start lists and explanations against SQL and plain Python."""

import collections

import numpy as np
import pytest

from cadenza import jobs
from cadenza.operators import gold, taste
from cadenza.operators.features import FEATURE_NAMES
from tests.compare import assert_same, duck_for


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same(jobs.listening_trends(spark, folder), duck_for(folder), taste.LISTENING_TRENDS_SQL)
    assert_same(jobs.related_artists(spark, folder), duck_for(folder), taste.RELATED_ARTISTS_SQL)


def cosine(a, b):
    length = np.linalg.norm(a) * np.linalg.norm(b)
    return float(a @ b / length) if length else 0.0


def test_cold_start(spark, sf001, duck001):
    vectors = {r.track_id: np.array(r.vector) for r in jobs.content_vectors(spark, sf001).collect()}
    heard = collections.defaultdict(set)
    for user, track in duck001.execute(f"SELECT DISTINCT user_id, track_id FROM ({gold.FACT_USER_TOP_TRACKS_SQL})").fetchall():
        heard[user].add(track)
    cold = sorted(vectors.keys() - set().union(*heard.values()))
    found = collections.defaultdict(list)
    for r in jobs.cold_start_recommendations(spark, sf001).orderBy("user_id", "rank").collect():
        found[r.user_id].append((r.track_id, r.score))
    expected = {}
    for user, tracks in heard.items():
        known = [vectors[t] for t in tracks if t in vectors]
        if known:
            mean = np.mean(known, axis=0)
            expected[user] = sorted((-round(cosine(mean, vectors[t]), 9), t) for t in cold)[:10]
    assert cold and found.keys() == expected.keys()
    for user, rows in expected.items():
        assert [t for t, _ in found[user]] == [t for _, t in rows]
        assert [s for _, s in found[user]] == pytest.approx([max(0, -s) for s, _ in rows], abs=1.01e-4)


def test_explanations(spark, sf001):
    vectors = {r.track_id: np.array(r.vector) for r in jobs.content_vectors(spark, sf001).collect()}
    values = {r.track_id: r.features for r in jobs.feature_matrix(spark, sf001).collect()}
    artists = {r.track_id: r.primary_artist_id for r in jobs.dim_tracks(spark, sf001).collect()}
    requests = {r.request_id: r for r in jobs.prepare_requests(spark, sf001).collect()}
    weights = collections.defaultdict(dict)
    for r in spark.read.parquet(f"{sf001}/taste_weights.parquet").distinct().collect():
        weights[r.user_id].setdefault(r.feature, 0.0)
        weights[r.user_id][r.feature] += r.weight or 0.0
    rows = jobs.explain_recommendations(spark, sf001).collect()
    given = {(r.request_id, r["rank"], r.track_id) for r in jobs.recommend(spark, sf001).collect()}
    assert len(rows) == len(given) and {(r.request_id, r["rank"], r.track_id) for r in rows} == given
    for r in rows:
        liked = [t for t in requests[r.request_id].liked_ids if t != r.track_id]
        near = min(((-round(cosine(vectors[r.track_id], vectors[t]), 9), t) for t in liked if t in vectors), default=(None, None))
        assert r.similar_to == near[1]
        assert r.similarity == (None if near[0] is None else pytest.approx(-near[0], abs=1e-8))
        assert r.liked_artist == any(artists.get(t) is not None and artists.get(t) == artists[r.track_id] for t in liked)
        taste_of = weights.get(requests[r.request_id].user_id, {})
        top = min(((-round(taste_of.get(f, 0.0) * x, 9), f) for f, x in zip(FEATURE_NAMES, values[r.track_id])))
        assert r.taste_feature == (top[1] if top[0] < 0 else None)


def test_pairs_of_artists_are_counted_by_number(spark):
    fans = [(f"u{u}", f"artist-{a}", "followed_artists") for u in range(3) for a in range(4)]
    artists = spark.createDataFrame([(f"artist-{a}",) for a in range(4)], "artist_id string")
    found = taste.related_artists(spark.createDataFrame(fans, "user_id string, id string, data_type string"), artists)
    assert sorted((r.artist_id, r.rank, r.related_id) for r in found.collect())[:3] == [
        ("artist-0", 1, "artist-1"), ("artist-0", 2, "artist-2"), ("artist-0", 3, "artist-3")]
    counted = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "AS shared_fans" in line]
    assert counted and "artist_id" not in counted[0]
