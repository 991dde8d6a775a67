"""The listening model against NumPy, and the reports built on recommendation lists."""

import collections

import numpy as np
import pytest

from cadenza import jobs
from cadenza.operators import gold, recommend
from cadenza.plans.listening import recommend_cold


def plain_lists(heard, k=20, n=10):
    """user_id -> ranked (track_id, score), from a dense SVD."""
    users, tracks = sorted({u for u, _ in heard}), sorted({t for _, t in heard})
    a = np.zeros((len(users), len(tracks)))
    for u, t in heard:
        a[users.index(u), tracks.index(t)] = 1
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    k = min(k, min(a.shape) - 1)
    scores = (u[:, :k] * s[:k]) @ vt[:k]
    return {name: sorted(((-round(scores[i, j], 9), t) for j, t in enumerate(tracks) if not a[i, j]))[:n] for i, name in enumerate(users)}


def test_listening_model(spark, sf001, duck001):
    heard = set(duck001.execute(f"SELECT DISTINCT user_id, track_id FROM ({gold.FACT_USER_TOP_TRACKS_SQL})").fetchall())
    found = collections.defaultdict(list)
    for r in jobs.listening_model(spark, sf001).orderBy("user_id", "rank").collect():
        found[r.user_id].append((r.track_id, r.score))
    expected = plain_lists(heard)
    assert found.keys() == expected.keys()
    for user, rows in expected.items():
        assert [t for t, _ in found[user]] == [t for _, t in rows]
        assert [s for _, s in found[user]] == pytest.approx([-s for s, _ in rows], abs=1.01e-4)


def test_diverse_lists(spark):
    genres = {f"t{i}": g for i, g in enumerate("pppppprpjjkc")}
    dim = spark.createDataFrame(list(genres.items()), "track_id string, primary_genre string")
    asked = {1: (6, "t0 t1 t2 t3 t4 t5 t6 t7 t8 t9 t10 t11"), 2: (3, "t0 t1 t2 t6 t8 t10"), 3: (4, "t0 t1 t2 t3 t4"), 4: (4, "t0 t6 t8 t10 t1")}
    rows = [(r, n, t, 1 - i / 100, "hybrid", i + 1) for r, (n, tracks) in asked.items() for i, t in enumerate(tracks.split())]
    found = recommend.diversify(spark.createDataFrame(rows, "request_id long, n int, track_id string, score double, reason string, place int"), dim)
    lists = collections.defaultdict(list)
    for r in found.orderBy("request_id", "rank").collect():
        lists[r.request_id].append(r.track_id)
    for request, (n, tracks) in asked.items():
        tracks, seen, firsts = tracks.split(), set(), []
        for t in tracks:
            if genres[t] not in seen:
                seen.add(genres[t])
                firsts.append(t)
        chosen = firsts[: min(4, n)]
        chosen += [t for t in tracks if t not in chosen][: n - len(chosen)]
        assert lists[request] == sorted(chosen, key=tracks.index)
    assert lists[4] == ["t0", "t6", "t8", "t10"] and lists[3] == ["t0", "t1", "t2", "t3"]


def test_compare_lists(spark):
    lists = {"a": {"u": "x y", "v": "x"}, "b": {"u": "z", "v": "y z"}}
    likes = [("u", "x"), ("u", "x"), ("u", "q"), ("v", "y"), ("w", "x")]
    dim = spark.createDataFrame([("x", "pop"), ("y", "pop"), ("z", "rock"), ("q", "jazz")], "track_id string, primary_genre string")
    rows = [(name, user, t) for name, users in lists.items() for user, tracks in users.items() for t in tracks.split()]
    rows = spark.createDataFrame(rows, "recommender string, user_id string, track_id string")
    liked = spark.createDataFrame(likes, "user_id string, track_id string")
    found = {r.recommender: tuple(r)[1:] for r in recommend.compare_lists(rows, liked, dim, ["a", "b", "c"]).collect()}
    assert found == {"a": (2, 0.05, 0.25, 1.0, 0.5), "b": (2, 0.05, 0.5, 1.5, 0.5), "c": (0, None, None, None, None)}


def test_cold_tracks_need_the_listening_table_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    heard = spark.createDataFrame([("u1", "t1"), ("u1", "t1"), ("u2", "t2"), ("u2", "t9")], "user_id string, track_id string")
    vectors = spark.createDataFrame([(f"t{i}", [float(i == j) + 0.1 * (i == j + 4) for j in range(22)]) for i in range(1, 7)], "track_id string, vector array<double>")
    found = recommend_cold(heard.mapInPandas(counted, heard.schema), vectors, n=1).collect()
    assert {(r.user_id, r.rank, r.track_id) for r in found} == {("u1", 1, "t5"), ("u2", 1, "t6")}
    assert read.value == 4
