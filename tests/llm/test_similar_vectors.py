import numpy as np
import pytest

from cadenza.llm import similar_vectors as sv

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int"


def plain_links(rows):
    """vec_id -> (links, smallest reachable id), from all pairs."""
    good = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v}
    good = {i: v for i, v in good.items() if np.isfinite(v).all() and v.any()}
    labels = {i: label for i, _, label in rows}
    near = {i: [j for j in good if j != i and i in good and labels[i] == labels[j] and len(good[i]) == len(good[j])
                and good[i] @ good[j] / (np.linalg.norm(good[i]) * np.linalg.norm(good[j])) >= 0.98] for i in labels}
    least = {i: i for i in labels}
    for _ in labels:
        least = {i: min([least[i], *[least[j] for j in near[i]]]) for i in labels}
    return {i: (len(near[i]), least[i], least[i] == i) for i in labels}


@pytest.mark.parametrize("block, axes", [(8, 3), (2048, 8)])
def test_matches_all_pairs(spark, monkeypatch, block, axes):
    monkeypatch.setattr(sv, "BLOCK", block)
    monkeypatch.setattr(sv, "TILE", 3)
    monkeypatch.setattr(sv, "FAN", 2)
    monkeypatch.setattr(sv, "AXES", axes)
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.normal(size=(25, 6)):
        for _ in range(rng.integers(1, 9)):
            vector = np.float32(centre + rng.normal(size=6) * rng.choice([0.0, 0.1, 0.3]))
            rows.append((len(rows), [float(x) for x in vector], int(rng.integers(2))))
    same = rows[0][1]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [float("inf")] * 6, [None] * 6, same[:4], same[:4], [2 * x for x in same]]
    rows += [(1000 + i, vector, rows[0][2]) for i, vector in enumerate(odd)] + [(2000, same, None), (2001, same, None)]
    table = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA).repartition(5)
    assert {r.vec_id: tuple(r)[1:] for r in sv.similar_vectors(table).collect()} == plain_links(rows)


def test_odd_tables(spark):
    assert sv.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(None, [1.0, 0.0], 1, 0), (2, [1.0, 0.0], 1, 0), (2, [1.0, 0.0], 1, 0)], SCHEMA)
    assert sorted(map(tuple, sv.similar_vectors(rows).collect()), key=str) == [(2, 1, 2, True), (2, 1, 2, True), (None, 0, None, True)]
