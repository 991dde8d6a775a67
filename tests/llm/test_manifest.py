import random
from hashlib import sha256

import pytest

from cadenza.llm import manifest as m
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and, for each leaf, the sibling digests on its way up, by walking the whole list level by level."""
    level, proofs, at = list(leaves), [""] * len(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = range(place - place % 3, min(place - place % 3 + 3, len(level)))
            proofs[leaf] += "".join(level[i] for i in run if i != place)
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
        at = [place // 3 for place in at]
    return level[0], proofs


def plain_manifest(rows):
    leaves = {}
    for row in rows:
        texts = [None if v is None else str(v) for v in row[:5]]
        leaf = digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))
        leaves.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(leaves[s])]) for s in sources]
    root, above = plain_tree([top for top, _ in trees])
    return sorted((leaf, top, root, proof + rest) for s, (top, proofs), rest in zip(sources, trees, above)
                  for (*_, leaf), proof in zip(sorted(leaves[s]), proofs))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    rng = random.Random(levels)
    rows = [(i, rng.choice(["web", "web", "web", "é", "", None]), rng.choice(["en", None]), rng.randrange(99), f"text {i}\n", "x")
            for i in range(60)]
    rows += [(100, "lone", None, None, None, None), (None, "web", None, None, "", None), (7, "web", "en", 1, "again", None), rows[0]]
    found = m.manifest(spark.createDataFrame(rows, SCHEMA)).select("leaf", "subroot", "root", m.proof_digests(F.col("proof")))
    assert sorted(map(tuple, found.collect())) == plain_manifest(rows)


def test_only_unchanged_rows_fit(spark):
    docs = spark.createDataFrame([(i, "s" if i % 4 else None, "en", 3, f"a\n{i}", None) for i in range(30)], SCHEMA)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("other")).otherwise(F.col("text"))
    docs = docs.withColumn("now", m.leaf_digest(*[changed if c == "text" else F.col(c) for c in m.FIELDS]))
    rows = m.manifest(docs, keep=("doc_id", "now")).select(
        "row.doc_id", (m.folded(F.col("row.now"), F.col("proof")) == F.col("root")).alias("fits")).collect()
    assert {r.doc_id: r.fits for r in rows} == {i: i % 5 != 0 for i in range(30)}


def test_empty_and_single(spark):
    assert m.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    row = m.manifest(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == digest("1:1----") and row.proof == []
