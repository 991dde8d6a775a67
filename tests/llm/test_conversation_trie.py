import random
from hashlib import sha256

import pytest

from cadenza.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long"


def plain_trie(paths):
    """All nodes, found by listing every beginning of every conversation."""
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == node)
        parents = {other[:-1] for other in members if other}
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(other[:-1] == node for other in members if other),
            sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), sha256(ends.encode()).hexdigest())
    return out


def found(turns, conversations=None):
    rows = trie.conversation_trie(turns, conversations).collect()
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.mark.parametrize("container", [6, 4096])
def test_matches_plain_trie(spark, monkeypatch, container):
    monkeypatch.setattr(trie, "CONTAINER", container)
    monkeypatch.setattr(trie, "BATCH", 5)
    rng = random.Random(container)
    paths = {c: tuple((rng.choice(["user", ""]), "é" * rng.randrange(3)) for _ in range(rng.randrange(5))) for c in range(90)}
    paths |= {c: paths[3] for c in range(200, 230)} | {300: (("user", "x"),) * (container // 60), 301: (("user", "x"),) * (container // 61)}
    rows = [(c, None if t == 0 else t, role or None, text or None, 1) for c, path in paths.items() for t, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    assert found(spark.createDataFrame(rows, SCHEMA), ids) == plain_trie(paths)


def test_odd_tables(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == {}
    repeated = [(1, 1, "user", "b", 0), (1, 1, "user", "b", 0), (1, None, None, None, 0), (None, 1, "user", "b", 0)]
    assert found(spark.createDataFrame(repeated, SCHEMA)) == plain_trie({1: (("", ""), ("user", "b"), ("user", "b"))})
