import random

import numpy as np
import pytest

from cadenza.llm import near_duplicates as near
from cadenza.llm.components import components


def brute_force(rows, size, percent):
    """doc_id -> (shingles, smallest reachable id), comparing every two documents."""
    sets = {}
    for name, text in rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\v", " ").replace("\f", " ")
        words = [w for w in words.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        sets[name] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {name: name for name in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and label[a] != label[b]:
                    common = len(sets[a] & sets[b])
                    if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                        label[a] = label[b] = min(label[a], label[b])
                        changed = True
    return {name: (len(sets[name]), label[name]) for name in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("size", [4, 5])
def test_matches_brute_force(spark, size):
    rng = random.Random(7)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE "), (6, "one two three"), (7, "É a b c d e"), (8, "é a b c d e")]
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 120, 400]))]
        for copy in range(rng.choice([1, 3, 9])):
            rows.append((100 * base + copy + 10, " ".join(edited(rng, words, rng.randrange(1 + len(words) // 25)))))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("'x' AS family", "*", "1 AS blocks")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs, size).collect()}
    assert got == brute_force(rows, size, 80)


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", 5)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(edited(rng, words, rng.randrange(12)))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs, 4).collect()}
    assert got == brute_force(rows, 4, 80)


def test_repeated_and_nameless_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "q r s t u v")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 2, True), (None, 1, False)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**63, 800).astype(np.uint64)
    other = [np.concatenate([shared, rng.integers(0, 2**63, 100).astype(np.uint64)]) for _ in range(2)]
    found = near.signatures(np.concatenate(other), np.array([0, 900, 1800]))
    assert abs((found[0] == found[1]).mean() - 0.8) < 0.15


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(100, i) for i in range(101, 150)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}
