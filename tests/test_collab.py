"""Collaborative model against a NumPy SVD, and the four serving cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cadenza.operators import features
from cadenza.operators.blocks import top_candidates_rows


def _dense(pdf, value):
    users = sorted(pdf.user_id.unique())
    tracks = sorted(pdf.track_id.unique())
    return pdf.pivot(index="user_id", columns="track_id", values=value).loc[users, tracks].to_numpy()


def _small_world(spark):
    rng = np.random.default_rng(7)
    tracks = [f"{i:022d}" for i in range(12)]
    fm = spark.createDataFrame(
        [(t, [float(x) for x in rng.uniform(0, 1, features.N_FEATURES)]) for t in tracks],
        "track_id string, features array<double>")
    weights = spark.createDataFrame(
        [("u1", "energy", 0.9), ("u1", "valence", 0.2), ("u2", "tempo", 0.7), ("u2", "energy", 0.1),
         ("u3", "acousticness", 0.8), ("u3", "Energy", 5.0),  # mis-cased name, ignored
         ("u3", "danceability", None)],
        "user_id string, feature string, weight double")
    return tracks, fm, weights


def test_ties_in_a_block_go_by_id_and_stay_within_k():
    scores = np.array([[0.5, 0.9, 0.9 + 1e-12, 0.9, 0.1], [0.0] * 5, [1.0, 2.0, 3.0, 4.0, 5.0]])
    rows, cols = top_candidates_rows(scores, np.array([2, 3, 0]), np.array(["e", "d", "c", "b", "a"], object))
    assert list(zip(rows.tolist(), cols.tolist())) == [(0, 3), (0, 2), (1, 4), (1, 3), (1, 2)]


def _long(spark, a):
    rows = [(f"u{i}", f"t{j:03d}", float(a[i, j])) for i in range(a.shape[0]) for j in range(a.shape[1])
            if a[i, j] != 0]
    return spark.createDataFrame(rows, "user_id string, track_id string, score double")


def _rebuild(users, items, shape):
    u = {r["user_id"]: r["factors"] for r in users.collect()}
    v = {r["track_id"]: r["factors"] for r in items.collect()}
    out = np.zeros(shape)
    for i in range(shape[0]):
        for j in range(shape[1]):
            if f"u{i}" in u and f"t{j:03d}" in v:
                out[i, j] = np.dot(u[f"u{i}"], v[f"t{j:03d}"])
    return out


def test_unit_vectors_work_out_each_length_once(spark):
    from cadenza.operators.recommend import unit_vector
    rows = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<double>").select(unit_vector(F.col("v")).alias("u"))
    assert [r.u for r in rows.collect()] == [[0.6, 0.8], [0.0, 0.0]]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
