"""Connected components of a graph too large for one machine, and exact clustering of bounded groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: node, component. ``edges`` has columns a and b.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to its smallest neighbour. Work and rows stay
    in proportion to the edges in every step, for a hub as well as for a chain.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = larger.checkpoint()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a")
        edges = (moved.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroups a stream sorted by its first ``keys`` columns: tables of whole groups, and the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, len(table) - 1), bool)
        for k in range(keys):
            column = table.column(k).to_numpy()
            new |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        first, last = held[0], held[-1]
        if all(first.column(k)[0] == last.column(k)[-1] for k in range(keys)):
            continue
        table = pa.Table.from_batches(held)
        cuts = bounds(table)
        yield table.slice(0, cuts[-2]), cuts[:-1]
        held = table.slice(cuts[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


def cluster(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component label of ``n`` items, where ``similar(i, others)`` says which of the others link to item i.

    Walks each component once; an item is compared only with those not reached yet.
    """
    label, rest, made = np.full(n, -1), np.arange(n), 0
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        label[queue[0]] = made
        while queue and len(rest):
            found = similar(queue.pop(), rest)
            new = rest[found]
            label[new] = made
            queue.extend(new.tolist())
            rest = rest[~found]
        made += 1
    return label


def links(ids: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Pairs (member, smallest id of its component), without the smallest ids themselves."""
    order = np.lexsort((ids, label))
    ids, label = ids[order], label[order]
    first = np.ones(len(ids), bool)
    first[1:] = label[1:] != label[:-1]
    root = ids[np.flatnonzero(first)][np.cumsum(first) - 1]
    return np.stack([ids, root])[:, ids != root]
