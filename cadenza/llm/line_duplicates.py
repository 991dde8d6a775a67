"""Removal of lines that many documents share, kept up to date as documents come and go.

The exact state is a table of reference counts: in how many documents each
line occurs. Lines that reach the threshold also sit in cuckoo filters, dealt
to shards by line hash, which tell in memory whether a line has to go. Cuckoo
filters support deletion, so removing documents undoes what adding them did.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import ensure_checkpoint_dir

MIN_DOCUMENTS = 10
SLOTS = 4
BUCKETS = 1 << 15
#: Frequent lines for which one shard's filter is laid out: half of its slots.
SHARD_KEYS = BUCKETS * SLOTS // 2
#: Shards whose filters a task holds at once, half a megabyte each; further ones take another pass.
PASS_SHARDS = 128
MAX_KICKS = 500


def line_key(line: bytes) -> bytes:
    """128-bit hash of a line without white space at its ends and with A-Z lower-cased; empty for an empty line."""
    line = line.strip().lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else b""


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and the two candidate buckets of each 16-byte key."""
    halves = keys.view("<u8").reshape(-1, 2)
    prints = (halves[:, 0] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    first = (halves[:, 0] & np.uint64(BUCKETS - 1)).astype(np.int64)
    return prints, first, first ^ _step(prints)


def _step(prints: np.ndarray) -> np.ndarray:
    return (prints * np.uint32(0x5BD1E995) >> np.uint32(17)).astype(np.int64)


class CuckooFilter:
    """A set of 16-byte keys in four-slot buckets of 32-bit fingerprints, with insertion and deletion.

    What finds no slot after ``MAX_KICKS`` moves stays in a small overflow list, so no key is ever lost.
    """

    def __init__(self, table: bytes | None = None, overflow: bytes = b""):
        self.table = (np.frombuffer(table, np.uint32).copy() if table else np.zeros(BUCKETS * SLOTS, np.uint32)
                      ).reshape(BUCKETS, SLOTS)
        self.overflow = [tuple(x) for x in np.frombuffer(overflow, np.int64).reshape(-1, 2).tolist()]

    def insert(self, key: bytes) -> None:
        prints, first, second = _places(np.frombuffer(key, np.uint8))
        mark, at = prints[0], int(first[0])
        for bucket in (at, int(second[0])):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.table[at, slot] = self.table[at, slot], mark
            at ^= int(_step(np.array([mark]))[0])
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return
        self.overflow.append((at, int(mark)))

    def delete(self, key: bytes) -> None:
        """Removes one earlier insertion of the key."""
        prints, first, second = _places(np.frombuffer(key, np.uint8))
        for bucket in (int(first[0]), int(second[0])):
            if (bucket, int(prints[0])) in self.overflow:
                self.overflow.remove((bucket, int(prints[0])))
                return
            found = np.flatnonzero(self.table[bucket] == prints[0])
            if len(found):
                self.table[bucket, found[0]] = 0
                return
        raise KeyError(key)

    def state(self) -> tuple[bytes, bytes]:
        return self.table.tobytes(), np.array(self.overflow, np.int64).tobytes()


class FilterBank:
    """Filters of consecutive shards, probed for a whole batch of keys at once."""

    def __init__(self, first: int, shards: int, rows: list):
        self.first, self.shards = first, shards
        self.tables = np.zeros((PASS_SHARDS if rows else 1, BUCKETS, SLOTS), np.uint32)
        self.overflow = set()
        for shard, table, overflow in rows:
            self.tables[shard - first] = np.frombuffer(table, np.uint32).reshape(BUCKETS, SLOTS)
            self.overflow.update((shard, *x) for x in np.frombuffer(overflow, np.int64).reshape(-1, 2).tolist())

    def contains(self, keys: list[bytes]) -> np.ndarray:
        packed = np.frombuffer(b"".join(keys), np.uint8)
        if not len(packed):
            return np.zeros(0, bool)
        prints, one, two = _places(packed)
        shard = _shard_of(packed, self.shards)
        mine = (shard >= self.first) & (shard < self.first + len(self.tables))
        at = np.where(mine, shard - self.first, 0)
        found = ((self.tables[at, one] == prints[:, None]) | (self.tables[at, two] == prints[:, None])).any(axis=1)
        if self.overflow:
            found |= [(s, a, p) in self.overflow or (s, b, p) in self.overflow
                      for s, a, b, p in zip(shard.tolist(), one.tolist(), two.tolist(), prints.tolist())]
        return found & mine


def _shard_of(packed: np.ndarray, shards: int) -> np.ndarray:
    return (packed.view("<u8").reshape(-1, 2)[:, 1] % np.uint64(shards)).astype(np.int64)


def line_counts(docs: DataFrame) -> DataFrame:
    """In how many rows of ``docs`` each non-empty line occurs: key, documents."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[bytes, int] = {}
            for text in batch.column(0).cast(pa.large_binary()):
                for key in {line_key(line) for line in (text.as_py() or b"").split(b"\n")} - {b""}:
                    counts[key] = counts.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())],
                                             ["key", "documents"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(keys, "key binary, documents long")
            .groupBy("key").agg(F.sum("documents").alias("documents")))


@dataclass(frozen=True)
class LineIndex:
    """Reference counts of lines, and the filters of those in at least ``min_documents`` documents."""

    counts: DataFrame
    filters: DataFrame
    shards: int = 1
    min_documents: int = MIN_DOCUMENTS

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = MIN_DOCUMENTS) -> LineIndex:
        ensure_checkpoint_dir(spark)
        return cls(spark.createDataFrame([], "key binary, documents long"),
                   spark.createDataFrame([], "shard int, filter binary, overflow binary"), 1, min_documents)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index after these documents came in."""
        return self._changed(line_counts(docs))

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index after these documents, added earlier, were deleted."""
        return self._changed(line_counts(docs).withColumn("documents", -F.col("documents")))

    def _changed(self, delta: DataFrame) -> LineIndex:
        least = self.min_documents
        both = (self.counts.withColumn("change", F.lit(0).cast("long"))
                .unionByName(delta.select("key", F.lit(0).cast("long").alias("documents"),
                                          F.col("documents").alias("change")))
                .groupBy("key").agg(F.sum("documents").alias("before"), F.sum("change").alias("change"))
                .withColumn("documents", F.col("before") + F.col("change")).checkpoint())
        counts = both.where("documents > 0").select("key", "documents")
        frequent = counts.where(F.col("documents") >= least)
        shards = self.shards
        while frequent.count() > shards * SHARD_KEYS:
            shards *= 2
        if shards > self.shards:  # too full: lay the filters out anew from the exact counts
            moved, filters = frequent.select("key", F.lit(True).alias("comes")), self.filters.limit(0)
        else:
            moved = both.where((F.col("before") >= least) != (F.col("documents") >= least)).select(
                "key", (F.col("documents") >= least).alias("comes"))
            filters = self.filters

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                packed = np.frombuffer(b"".join(batch["key"]), np.uint8)
                yield batch.assign(shard=_shard_of(packed, shards).astype(np.int32) if len(batch) else 0)

        def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            kept = CuckooFilter(old["filter"].iloc[0], old["overflow"].iloc[0]) if len(old) else CuckooFilter()
            for key, comes in zip(changes["key"], changes["comes"]):
                (kept.insert if comes else kept.delete)(bytes(key))
            shard = (old if len(old) else changes)["shard"].iloc[0]
            return pd.DataFrame([(shard, *kept.state())], columns=["shard", "filter", "overflow"])

        dealt = moved.mapInPandas(deal, "key binary, comes boolean, shard int")
        filters = (filters.groupBy("shard").cogroup(dealt.groupBy("shard"))
                   .applyInPandas(update, "shard int, filter binary, overflow binary").checkpoint())
        return replace(self, counts=counts, filters=filters, shards=shards)

    def strip(self, docs: DataFrame) -> DataFrame:
        """The documents without their frequent lines, with n_lines (before) and n_dropped.

        Texts split at newlines only. A null or empty text is one empty line, and
        empty lines always stay. Other columns pass unchanged. A filter can take
        another line for a frequent one; such lines are looked up among the exact
        counts beforehand (about one in a billion) and stay. Input columns named n_lines
        or n_dropped are replaced.
        """
        spark, docs = docs.sparkSession, docs.drop("n_lines", "n_dropped")
        spans = (F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                 F.lit(0).cast("long").alias("n_dropped"))
        out = docs.select("*", *spans)
        for first in range(0, self.shards, PASS_SHARDS):
            rows = self.filters.where(F.col("shard").between(first, first + PASS_SHARDS - 1)).collect()
            bank = spark.sparkContext.broadcast(FilterBank(first, self.shards, [tuple(r) for r in rows]))
            rare = self.counts.where(F.col("documents") < self.min_documents).select("key")
            mistaken = {bytes(r.key) for r in rare.mapInArrow(_held(bank), "key binary").collect()}
            out = out.mapInArrow(_without_lines(bank, mistaken, out.columns), out.schema)
            if first + PASS_SHARDS < self.shards:
                out = out.checkpoint()
        return out


def _held(bank):
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bank.value.contains(batch.column(0).to_pylist())))
    return held


def _without_lines(bank, mistaken: set[bytes], columns: list[str]):
    text_at, dropped_at = columns.index("text"), len(columns) - 1

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(t.as_py() or b"").split(b"\n") for t in batch.column(text_at).cast(pa.large_binary())]
            keys = [[line_key(line) for line in row] for row in lines]
            asked = list({k for row in keys for k in row} - mistaken - {b""})
            gone = {k for k, held in zip(asked, bank.value.contains(asked)) if held}
            kept = [b"\n".join(line for line, key in zip(row, own) if key not in gone) for row, own in zip(lines, keys)]
            dropped = np.array([sum(k in gone for k in own) for own in keys], np.int64)
            arrays = list(batch.columns)
            arrays[text_at] = pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(batch.schema.types[text_at])
            arrays[dropped_at] = pa.array(dropped + arrays[dropped_at].to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(arrays, batch.schema.names)
    return strip


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = LineIndex.empty(spark).add(docs).strip(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


KEPT_LINES_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos FROM documents),
k AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
f AS (SELECT key FROM k WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE f.key IS NULL), '')) AS kept_sha256
FROM k LEFT JOIN f USING (key) GROUP BY doc_id
"""
