"""Finds passages of benchmark items in documents, and drops documents that hold any.

Windows of words slide over documents and are compared with parts of the items by
SimHash: each bit of a fingerprint is the one that most of the window's words have.
Fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks, which index
the parts. What the index finds is decided by the share of the item's five-word
shingles, weighted by their letters, that the passage holds. Parts are so short that a passage
of enough similarity holds one of them unchanged, wherever the item was cut or edited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.words import SLICE, TERMS, hash_words, row_slices, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Words of a window. Parts of an item start three words apart, so that each has three shingles of its own.
PART_WORDS = 7
#: Fingerprints of four 16-bit blocks, of which three differing bits leave one alone.
RADIUS = 3
#: Windows looked up at once.
SPAN = 1 << 15
#: Characters of benchmark text that a task holds at once; more items take another pass over the documents.
PASS_CHARACTERS = 1 << 24


def _lower_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pc.utf8_lower(texts))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = (total ^ words[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
    return total


def _most(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Every bit as at least two of three numbers have it."""
    return (a & b) | (c & (a ^ b))


def _fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words, seven at most; fewer are filled up with ones and zeros in turn."""
    n = max(0, len(words) - size + 1)
    fill = [np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0)] * 3
    a, b, c, d, e, f, g = [words[k : k + n] for k in range(size)] + fill[: PART_WORDS - size]
    # Counts the ones of all 64 bits side by side: four or more of seven set the highest digit.
    return _most(_most(a, b, c), _most(d, e, f), _most(a ^ b ^ c, d ^ e ^ f, g))


class Parts:
    """Fingerprints of items' parts of one size, found by any of their blocks."""

    def __init__(self, prints: np.ndarray, owners: np.ndarray):
        self.prints, self.owners, self.blocks = prints, owners, []
        for block in prints.view(np.uint16).reshape(-1, RADIUS + 1).T:
            self.blocks.append((np.argsort(block, kind="stable"), np.searchsorted(np.sort(block), np.arange((1 << 16) + 1))))

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every window within the radius of a part, with the item of that part."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first in range(0, len(windows), SPAN):
            some = windows[first : first + SPAN]
            for (order, starts), block in zip(self.blocks, some.view(np.uint16).reshape(-1, RADIUS + 1).T):
                low, n = starts[block], starts[block.astype(np.int64) + 1] - starts[block]
                at = np.repeat(np.arange(len(some)), n)
                part = order[np.arange(len(at)) - np.repeat(np.cumsum(n) - n - low, n)]
                close = np.bitwise_count(some[at] ^ self.prints[part]) <= RADIUS
                found.append((first + at[close], self.owners[part[close]]))
        at, items = (np.concatenate(column) for column in zip(*found))
        return at, items


class Items:
    """Benchmark items with an index of their parts, by shingle length and part size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, groups = [], defaultdict(list)
        for item_id, text in items:
            data, offsets = _lower_bytes(pa.array([text]))
            words, starts, _ = hash_words(data, offsets, TERMS)
            if not len(words):
                continue
            letters = np.add.reduceat((TERMS[data] > 0).astype(float), starts)
            length = min(SHINGLE_WORDS, len(words))
            placed = np.convolve(letters, np.ones(length), "valid")
            shingles, first, which = np.unique(_shingles(words, length), return_index=True, return_inverse=True)
            size, chosen = _parts(placed, length)
            groups[length, size].append((_fingerprints(words, size)[chosen], len(self.items)))
            self.items.append((item_id, len(words), shingles, np.bincount(which, placed), first))
        self.longest = np.array([_longest(size) for _, size, *_ in self.items])
        self.index = {key: Parts(np.concatenate([prints for prints, _ in parts]), np.repeat([item for _, item in parts], [len(prints) for prints, _ in parts]))
                      for key, parts in groups.items()}

    def find(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """(row, position of the item) -> (similarity, first word of the passage)."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        for (length, size), parts in self.index.items():
            shingles = _shingles(words, length)
            at, items = parts.near(_fingerprints(words, size))
            rows = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[rows + 1]
            at, rows, items = at[inside], rows[inside], items[inside]
            if not len(at):
                continue
            order = np.lexsort((at, items))
            at, rows, items = at[order], rows[order], items[order]
            most = self.longest[items]
            new = np.flatnonzero((np.diff(items) != 0) | (np.diff(rows) != 0) | (np.diff(at) > most[1:])) + 1
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(at)]):
                row, item = int(rows[a]), int(items[a])
                start = max(int(bounds[row]), int(at[a] - most[a]))
                end = min(int(bounds[row + 1]), int(at[b - 1] + most[a]))
                share, first = self._best(item, shingles[start : end - length + 1], int(most[a]) - length + 1)
                if share >= SIMILARITY and share > found.get((row, item), (0, 0))[0]:
                    found[row, item] = share, max(0, start + first - int(bounds[row]))
        return found

    def _best(self, item: int, shingles: np.ndarray, span: int) -> tuple[float, int]:
        """Largest share of the item within ``span`` shingles in a row, each counted once, and where the item starts there."""
        _, _, own, weights, first = self.items[item]
        which = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        at = np.flatnonzero(own[which] == shingles)
        if not len(at):  # the same words in another order have the same fingerprint
            return 0.0, 0
        which = which[at]
        order = np.argsort(which, kind="stable")
        before = np.full(len(at), -1)
        again = np.flatnonzero(np.diff(which[order]) == 0)
        before[order[again + 1]] = at[order[again]]
        since = np.maximum(before, at - span) + 1
        size = len(shingles) + 1
        held = np.cumsum(np.bincount(np.maximum(since, 0), weights[which], size) - np.bincount(at + 1, weights[which], size))[at]
        best = int(np.argmax(held))
        return float(held[best] / weights.sum()), int(at[best] - first[which[best]])


def _parts(weights: np.ndarray, length: int) -> tuple[int, np.ndarray]:
    """Size of an item's parts and where they start, given the weights of its shingles in order.

    A passage that changes every part lacks a shingle of each. If that may leave it
    similar enough, as in some short items, every shingle is a part.
    """
    own = PART_WORDS - length + 1
    whole = len(weights) // own
    least = weights[: whole * own].reshape(whole, own).min(axis=1).sum() if length == SHINGLE_WORDS else 0
    if least > (1 - SIMILARITY + 1e-9) * weights.sum():
        return PART_WORDS, np.arange(whole) * own
    return length, np.arange(len(weights))


def _longest(words: int) -> int:
    """Words that a passage of an item may span, since words can be put in between."""
    return words + max(2 * SHINGLE_WORDS, words // 4)


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    items = benchmark.select("item_id", F.col("text").cast("string")).where("text IS NOT NULL")
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS)
    for k in range(passes):
        yield Items([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()])


def _search(items: Items, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
    data, offsets = _lower_bytes(texts)
    for a, b in row_slices(offsets, SLICE):
        own = offsets[a : b + 1]
        words, _, bounds = hash_words(data[own[0] : own[-1]], own - own[0], TERMS)
        for (row, item), (share, start) in items.find(words, bounds).items():
            yield a + row, items.items[item][0], share, start


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, similarity, start_word.

    similarity is the share (0.8 to 1) of the item's five-word shingles, weighted
    by their letters, that the passage holds; start_word is where it begins. An item
    of fewer words is one shingle.
    Case, white space and punctuation do not matter. Null or empty texts and items match
    nothing. Repeated rows are reported as often as they occur.
    """
    spark, found = docs.sparkSession, None
    schema = "doc_id long, item_id long, similarity double, start_word long"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(_search(shared.value, batch.column(1)))
                rows, names, shares, starts = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, pa.int64()),
                     pa.array(shares, pa.float64()), pa.array(starts, pa.int64())],
                    ["doc_id", "item_id", "similarity", "start_word"])

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], schema) if found is None else found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, in which no benchmark item is found."""
    text_at = docs.columns.index("text")
    for items in _passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[hit[0] for hit in _search(shared.value, batch.column(text_at))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
