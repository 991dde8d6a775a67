"""The exact index against plain ranking, and how much of the work it leaves out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import track_index as ti


def plain_best(tracks, query, k):
    scored = sorted((-round(float(np.dot(query, v)), 9), name) for name, v in tracks)
    return [name for _, name in scored[: max(k, 0)]]


def ranked(rows, k):
    return [r.track_id for r in sorted(rows, key=lambda r: (-round(r.score, 9), r.track_id))][: max(k, 0)]


@pytest.fixture
def clustered():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 6))
    vectors = [centres[i % 20] + rng.normal(size=6) * 0.05 for i in range(1200)] + [np.zeros(6)] * 5 + [centres[0]] * 30
    return [(f"t{i:04d}", [float(x) for x in v]) for i, v in enumerate(vectors)]


def test_same_tracks_as_plain_ranking(spark, monkeypatch, clustered):
    monkeypatch.setattr(ti, "SAMPLE", 200)
    monkeypatch.setattr(ti, "GROUP", 40)
    monkeypatch.setattr(ti, "BLOCK", 50)
    rng = np.random.default_rng(4)
    asked = [(i, [float(x) for x in rng.normal(size=6)], int(k)) for i, k in enumerate([1, 5, 30, 0, 250, 5000] * 4)]
    asked += [(100, clustered[0][1], 40), (101, [0.0] * 6, 3)]
    index = ti.build_index(spark.createDataFrame(clustered, "track_id string, vector array<double>"), "vector")
    queries = spark.createDataFrame(asked, "request_id long, query array<double>, k int")
    found = {}
    for row in ti.best_tracks(index, queries, "request_id").collect():
        found.setdefault(row.request_id, []).append(row)
    for name, query, k in asked:
        assert ranked(found.get(name, []), k) == plain_best(clustered, query, k), name
    vectors = {name: query for name, query, _ in asked}
    for row in ti.score_ranges(index, queries, "request_id").collect():
        scores = [np.dot(vectors[row.request_id], v) for _, v in clustered]
        assert (row.lo, row.hi) == pytest.approx((min(scores), max(scores)))


def test_most_blocks_are_never_scored(spark, monkeypatch, clustered):
    monkeypatch.setattr(ti, "GROUP", 20)
    index = ti.build_index(spark.createDataFrame(clustered, "track_id string, vector array<double>"), "vector")
    queries = index.rows.selectExpr("track_id AS asked_id", "vector AS query", "10 AS k")
    met = ti._route(index, queries, ["asked_id"]).select("home", "cell", "part").distinct().collect()
    assert len(met) < 0.3 * len({row.home for row in met}) * index.parts.sum()


def test_few_queries_share_one_copy_of_the_tracks(spark, monkeypatch, clustered):
    monkeypatch.setattr(ti, "GROUP", 20)
    index = ti.build_index(spark.createDataFrame(clustered, "track_id string, vector array<double>"), "vector")
    queries = index.rows.selectExpr("track_id AS asked_id", "vector AS query", "10 AS k")
    asked, _ = ti._deal(ti._settle(index, queries, ["asked_id"]).checkpoint(), ["asked_id"])
    found = asked.selectExpr("count(distinct home) AS homes", "count(distinct crowd) AS crowds", "count(*) AS n").first()
    assert found.homes > 10 and (found.crowds, found.n) == (1, len(clustered))


def test_only_few_tracks_compete_for_the_sample(spark, monkeypatch):
    monkeypatch.setattr(ti, "SAMPLE", 200)
    tracks = spark.range(20000).selectExpr("concat('t', id) AS track_id")
    assert 200 <= ti._low_hashed(tracks, 20000).count() < 800
    plain = tracks.orderBy(F.xxhash64("track_id"), "track_id").limit(200).collect()
    assert ti._first_hashed(tracks, 20000).collect() == plain
    alike = spark.range(20000).selectExpr("'t1' AS track_id")
    assert ti._first_hashed(alike, 20000).count() == 200


def test_empty_index(spark):
    index = ti.build_index(spark.createDataFrame([], "track_id string, vector array<double>"), "vector")
    queries = spark.createDataFrame([(1, [1.0], 2)], "request_id long, query array<double>, k int")
    assert ti.best_tracks(index, queries, "request_id").collect() == []
