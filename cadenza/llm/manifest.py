"""Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it is among them.

Rows are leaves of a tree. Each source has a tree of its own, and the roots of the
sources are the leaves of a last one, so a source can be checked by itself.
Digests are lower-case hexadecimal SHA-256, and a parent is the digest of its
children's digests one after the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.order import ranked
from cadenza.session import ensure_checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children per node, and levels that are nested in one row: blocks of 3**7 = 2187 leaves.
ARITY, LEVELS = 3, 7
NO_STEPS = "CAST(array() AS array<struct<before string, after string>>)"


def leaf_digest(*values: Column) -> Column:
    """Digest of one row's values. Their lengths are part of it, so no two different rows agree."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_digests(proof: Column) -> Column:
    """All sibling digests of a proof as one text, from the leaf to the root and left to right."""
    return F.concat_ws("", F.transform(proof, lambda step: F.concat(step.before, step.after)))


def _nested_blocks(nodes: DataFrame) -> DataFrame:
    """Rolls up to ARITY**LEVELS neighbours into one row: tree, size, block, node.

    The place of a node in its tree is split into digits, which are grouped away one
    after the other, lowest first; each step nests the structs of the children. A
    tree that has come down to one node stays as it is. All steps work on the same
    partitions, since a block's rows are together from the start.
    """
    digits = [f"_d{k}" for k in range(LEVELS)]
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / ARITY**LEVELS).alias("block"),
                        *[(F.floor(F.col("rank") / ARITY**k) % ARITY).alias(d) for k, d in enumerate(digits)],
                        F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for k, digit in enumerate(digits):
        rows = rows.groupBy("tree", "size", "block", *digits[k + 1 :]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("_run"))
        children = F.transform("_run", lambda child: child.node)
        digests = F.transform("_run", lambda child: child.node.digest)
        digest = F.when(F.col("size") > ARITY**k, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), children.alias("children"))).drop("_run")
    return rows


def _leaves(node: Column, level: int, steps: Column) -> Column:
    """The leaves below a nested node, each with its proof: the siblings at every level, then the given steps."""
    if level == 0:
        return F.array(F.struct(node.item.alias("item"), node.digest.alias("digest"), steps.alias("steps")))
    digests = F.transform(node.children, lambda child: child.digest)

    def below(child: Column, i: Column) -> Column:
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                        F.array_join(F.slice(digests, i + 2, F.lit(ARITY)), "").alias("after"))
        own = F.when(F.col("size") > ARITY ** (level - 1), F.concat(F.array(step), steps)).otherwise(steps)
        return _leaves(child, level - 1, own)

    return F.flatten(F.transform(node.children, below))


def _proofs(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Builds the trees over ``nodes`` (tree, rank, size, digest, item): tree, item, digest, top, root, steps.

    Blocks are the nodes of a smaller tree, until every tree is one block. ``beyond``
    takes the tops (tree, digest) and continues their proofs (tree, root, steps).
    Proofs pass from block to block in joins of one row a block; inside a block they
    need none.
    """
    blocks = _nested_blocks(nodes).checkpoint()
    largest = blocks.agg(F.max("size")).first()[0] or 0
    top = F.col("node.digest")
    if largest > ARITY**LEVELS:
        smaller = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / ARITY**LEVELS).alias("size"),
                                top.alias("digest"), F.col("block").alias("item"))
        above = _proofs(smaller, beyond).select("tree", F.col("item").alias("block"), "top", "root", "steps")
        blocks = blocks.join(above, ["tree", "block"])
    elif beyond:
        blocks = blocks.withColumn("top", top).join(beyond(blocks.select("tree", top.alias("digest"))), "tree")
    else:
        blocks = blocks.withColumns({"top": top, "root": top, "steps": F.expr(NO_STEPS)})
    return (blocks.select("tree", "top", "root", F.explode(_leaves(F.col("node"), LEVELS, F.col("steps"))).alias("leaf"))
            .select("tree", "leaf.item", "leaf.digest", "top", "root", "leaf.steps"))


def manifest(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row's place in the manifest: row, leaf, subroot, root, proof.

    ``row`` is a struct of the columns named in ``keep``. ``leaf`` is the digest of
    the row's FIELDS, ``subroot`` that of its source, ``root`` that of the dataset.
    ``proof`` lists, level by level, the sibling digests before and after. To check a
    copy of a row, compare ``folded(leaf_digest(...), proof)`` with ``root``.

    In a source, rows go by doc_id, and those that repeat one by their digests. A
    null source comes first and is a source like any other, as nulls are values of
    their own everywhere. Other columns than FIELDS change nothing. An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # A null source sorts before the others, which all start with "=".
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(source.alias("tree"), F.col("doc_id").alias("_order"), leaf_digest(*map(F.col, FIELDS)).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in keep]).alias("item")).checkpoint()

    def over_sources(tops: DataFrame) -> DataFrame:
        sources = tops.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
        return _proofs(ranked(sources, "tree", ["item"])).select(F.col("item").alias("tree"), "root", "steps")

    return _proofs(ranked(leaves, "tree", ["_order", "digest"]), over_sources).select(
        F.col("item").alias("row"), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.col("steps").alias("proof"))
