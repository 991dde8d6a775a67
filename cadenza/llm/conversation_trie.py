"""Prefix trie of conversations: which of them begin alike, for how long, and what sharing those turns saves.

A burst trie. Containers hold what is left of conversations below one trie head. A
container with too many bursts: each next turn becomes a head of its own. The
remaining ones are sorted, and one sweep over each task's containers makes the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir

#: Different continuations that stay together under one head.
CONTAINER = 1 << 12
#: Bytes of a turn's digest.
TURN = 16
#: Rows sent back to Spark at once, and conversation ids written into one text.
BATCH = 1 << 14

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, end_conv_id long, parent string")


def _digest(*texts: Column) -> Column:
    return F.substring(F.sha2(F.concat(*texts), 256), 1, 2 * TURN)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the digests of its turns, in order, and their lengths: conv_id, turns, lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), _digest(F.length(role).cast("string"), F.lit(":"), role, text).alias("digest"),
                    F.length(text).cast("long").alias("length"))
    rows = turns.select("conv_id", turn.alias("_turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("_turns.digest", "")).alias("turns"), F.col("_turns.length").alias("lengths"))


class _Node:
    """A node whose conversations are still coming in."""

    def __init__(self, depth: int, length: int):
        self.depth, self.length = depth, length
        self.first = self.end = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.closed: list[list] = []

    def add(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs

    def row(self, parent_conv: int | None, parent: str | None) -> list:
        return [self.first, self.depth, parent_conv, self.convs, self.children, self.leaves or 1,
                self.saved + (self.convs - 1) * self.length, self.end, parent]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers, from continuations sorted by head and turns.

    Keeps the path to the current continuation, and the closed children of its nodes.
    """
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODES.split(", ")])
    path: list[_Node] = []
    done: list[list] = []
    head = before = None

    def close(depth: int) -> None:
        """Takes the path back to ``depth`` nodes."""
        while len(path) > depth:
            node = path.pop()
            for child in node.closed:
                child[2] = node.first
            done.extend(node.closed)
            row = node.row(head["parent_conv"], head["parent"]) if not path else node.row(None, None)
            if path:
                up = path[-1]
                up.add(node.first, node.convs)
                up.children, up.leaves, up.saved = up.children + 1, up.leaves + row[5], up.saved + row[6]
                up.closed.append(row)
            else:
                done.append(row)

    def flush() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*done), schema)]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            turns, lengths = row["turns"], row["lengths"]
            if head is None or row["head"] != head["head"]:
                close(0)
                head, before = row, b""
                path.append(_Node(row["depth"], row["length"]))
            same, most = 0, min(len(turns), len(before))
            while same < most and turns[same : same + TURN] == before[same : same + TURN]:
                same += TURN
            same //= TURN
            close(same + 1)
            for k in range(same, len(lengths)):
                path.append(_Node(head["depth"] + k + 1, lengths[k]))
            path[-1].add(row["conv_id"], row["convs"])
            path[-1].end = row["conv_id"]
            before = turns
            if len(done) >= BATCH:
                yield flush()
    close(0)
    if done:
        yield flush()


def _burst(rows: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Splits containers until all are small enough: the heads that burst, by depth, and the containers that are left."""
    heads, ready = [], []
    while True:
        crowded = rows.groupBy("head").agg(
            F.count("*").alias("_n"), F.sum("convs").alias("_convs"), F.min("conv_id").alias("_first"),
            F.min(F.when(F.length("turns") == 0, F.col("conv_id"))).alias("_end")).where(F.col("_n") > CONTAINER).checkpoint()
        if crowded.isEmpty():
            return heads, [*ready, rows]
        ready.append(rows.join(crowded, "head", "left_anti"))
        burst = rows.join(crowded, "head")
        heads.append(burst.groupBy("head").agg(*[F.first(c).alias(c) for c in (
            "depth", "length", "parent", "parent_conv", "_convs", "_first", "_end")]).checkpoint())
        turn = F.substring("turns", 1, TURN)
        rows = burst.where(F.length("turns") > 0).select(
            _digest("head", F.hex(turn)).alias("head"), (F.col("depth") + 1).alias("depth"), F.col("lengths")[0].alias("length"),
            F.col("head").alias("parent"), F.col("_first").alias("parent_conv"), F.expr(f"substring(turns, {TURN + 1})").alias("turns"),
            F.expr("slice(lengths, 2, size(lengths))").alias("lengths"), "convs", "conv_id").checkpoint()


def _equal_ends(rows: DataFrame) -> DataFrame:
    """For all conversations of equal turns: the smallest conv_id, and the SHA-256 of all, ascending and comma-joined.

    Ids are dealt by ranges and joined to longer texts first, so that of a group of
    any size one task hashes only a few texts, one after the other.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids = None, []
        out: list[tuple] = []
        for batch in batches:
            for path, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if path != last or len(ids) == BATCH:
                    if ids:
                        out.append((last, ids[0], ",".join(map(str, ids))))
                    last, ids = path, []
                ids.append(conv)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["path", "first", "ids"])
                out = []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])], ["path", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, state = None, None, None
        for batch in batches:
            out = []
            for path, conv, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if path == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    out.append((first, state.hexdigest()))
                last, first, state = path, conv, hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["end_conv_id", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([state.hexdigest()])], ["end_conv_id", "ends_sha256"])

    pieces = (rows.select(_digest(F.hex("turns")).alias("path"), "conv_id").repartitionByRange("path", "conv_id")
              .sortWithinPartitions("path", "conv_id").mapInArrow(join, "path string, first long, ids string"))
    return pieces.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digest, "end_conv_id long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, turn, role and text. A node stands for the first ``depth``
    turns of all conversations that begin with them, the smallest of which is its
    conv_id; so these two columns name it. The root is the beginning without turns.
    saved_tokens tells how many characters need not be stored again, in the node and
    all below it, if conversations share their common turns. ends_sha256 is the
    digest of the conversations that end at the node, to compare two tries.

    Turns go by turn, nulls first, and those that share a number by role and digest. A null
    role or text is an empty one. ``conversations`` may name (conv_id) further ones
    without turns. Rows without a conv_id belong to none and are left out. Without
    conversations there are no nodes. A task holds the turns of one conversation as
    digests of 16 bytes each, never their texts.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    each = sequences(turns, conversations).checkpoint()
    rows = each.groupBy("turns").agg(F.first("lengths").alias("lengths"), F.count("*").alias("convs"), F.min("conv_id").alias("conv_id")).select(
        F.lit("").alias("head"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("length"),
        F.lit(None).cast("string").alias("parent"), F.lit(None).cast("long").alias("parent_conv"), "turns", "lengths", "convs", "conv_id").checkpoint()
    heads, containers = _burst(rows)
    rest = containers[0]
    for more in containers[1:]:
        rest = rest.union(more)
    nodes = rest.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_sweep, NODES).checkpoint()
    parts, below = [nodes], nodes.where("parent IS NOT NULL")
    for level in reversed(heads):
        sums = below.groupBy("parent").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("_saved"))
        made = level.join(sums.withColumnRenamed("parent", "head"), "head").select(
            F.col("_first").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), F.col("_convs").alias("n_convs"), "n_children",
            "n_leaves", (F.col("_saved") + (F.col("_convs") - 1) * F.col("length")).alias("saved_tokens"), F.col("_end").alias("end_conv_id"), "parent").checkpoint()
        parts.append(made)
        below = made.union(nodes.where("parent IS NOT NULL"))
    for more in parts[1:]:
        nodes = nodes.union(more)
    ended = nodes.where("end_conv_id IS NOT NULL").join(_equal_ends(each), "end_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    passed = nodes.where("end_conv_id IS NULL").withColumn("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return ended.select(columns).union(passed.select(columns))
