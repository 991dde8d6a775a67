"""Near-duplicate documents: circulant MinHash finds candidates, whole shingle sets decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.components import cluster, components, links, whole_groups
from cadenza.llm.words import SLICE, hash_words, mix64, row_slices, shingle_sets, text_bytes
from cadenza.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 24, 4
#: Documents, and shingles, of one group that a task compares at once; larger groups are split into pairs of blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 20
#: Distance of neighbouring circular shifts on the ring of 32-bit integers.
SHIFT = 0x9E3779B1


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Circulant MinHash: one row of BANDS * BAND_ROWS minima per non-empty set.

    A first permutation spreads the shingles over a ring of 32-bit integers. Every
    coordinate is the minimum under the same second permutation after another
    circular shift, so two permutations give the whole signature.
    """
    ring = (mix64(sets) >> np.uint64(32)).astype(np.uint32)
    at = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(at), BANDS * BAND_ROWS), np.uint32)
    for k in range(out.shape[1]):
        x = ring + np.uint32(k * SHIFT & 0xFFFFFFFF)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[:, k] = np.minimum.reduceat(x, at)
    return out


def profiles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, set_hash (128 bits over the whole set), signature bytes and band hashes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_slices(offsets, SLICE):
                own = offsets[a : b + 1]
                words, _, bounds = hash_words(data[own[0] : own[-1]], own - own[0])
                sets, bounds = shingle_sets(words, bounds, shingle_words)
                sizes = np.diff(bounds)
                full = sizes > 0
                hashes, marks = np.zeros((b - a, 2), np.uint64), np.zeros((b - a, BANDS * BAND_ROWS), np.uint8)
                bands = np.zeros((b - a, BANDS), np.uint64)
                if full.any():
                    at = bounds[:-1][full]
                    hashes[full, 0] = np.add.reduceat(sets, at)
                    hashes[full, 1] = np.add.reduceat(mix64(sets + np.uint64(1)), at)
                    minima = signatures(sets, bounds)
                    marks[full] = minima & np.uint32(255)
                    band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(at), BANDS))
                    for k in range(BAND_ROWS):
                        band = mix64(band ^ minima[:, k::BAND_ROWS])
                    bands[full] = band
                flat = pa.array(bands.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes.astype(np.int64)),
                     pa.array([h.tobytes() for h in hashes]), pa.array([m.tobytes() for m in marks], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, flat.__len__() + 1, BANDS, dtype=np.int32), flat)],
                    ["doc_id", "n_shingles", "set_hash", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        profile, "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>")


def _in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Deals the rows of each group to ``blocks`` blocks so that every two of them meet in one sorted run."""
    mine, other = F.pmod(F.xxhash64("doc_id"), F.col(blocks)), F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    dealt = rows.withColumn("_mine", mine.cast("int")).withColumn("_other", other)
    dealt = dealt.withColumn("_i", F.least("_mine", "_other")).withColumn("_j", F.greatest("_mine", "_other"))
    keys = [key, "_i", "_j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).select(*keys, *[c for c in rows.columns if c not in (key, blocks)])


def _families(classes: DataFrame, similarity: float) -> DataFrame:
    """Groups that hold every pair of likely near-duplicates: doc_id, family.

    Documents that share a band meet, block by block, and are linked where their
    signatures agree often enough; five standard deviations of slack keep true pairs.
    """
    size = BANDS * BAND_ROWS
    least = math.floor(size * similarity - 5 * math.sqrt(size * similarity * (1 - similarity)))
    rows = classes.select(F.explode("bands").alias("bucket"), "doc_id", "signature")
    crowded = (rows.groupBy("bucket").count().where("count > 1")
               .select("bucket", F.ceil(F.col("count") / BLOCK_DOCUMENTS).cast("int").alias("blocks")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, 3):
            ids = table["doc_id"].to_numpy()
            marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, size)
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = marks[a:b]
                found.append(links(ids[a:b], cluster(b - a, lambda i, rest: (own[rest] == own[i]).sum(axis=1) >= least)))
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    edges = _in_blocks(rows.join(crowded, "bucket"), "bucket", "blocks").mapInArrow(link, "a long, b long")
    return components(edges).toDF("doc_id", "family")


def _verified(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between texts of one family whose whole shingle sets are similar enough: a, b."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, 3):
            ids, text = table["doc_id"].to_numpy(), table["text"]
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                words, _, bounds = hash_words(*text_bytes(text.slice(a, b - a)))
                found.append(links(ids[a:b], cluster(b - a, similar_sets(*shingle_sets(words, bounds, shingle_words), percent))))
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return texts.mapInArrow(link, "a long, b long")


def similar_sets(sets: np.ndarray, bounds: np.ndarray, percent: int):
    """Which other sets share at least ``percent`` of the union with set i, as a function of i and the others."""
    sizes = np.diff(bounds)
    terms, member = np.unique(sets, return_inverse=True)
    flag = np.zeros(len(terms), np.int32)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        out = np.zeros(len(others), bool)
        near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        near &= (sizes[others] > 0) & (sizes[i] > 0)
        if near.any():
            rows = others[near]
            flag[member[bounds[i] : bounds[i + 1]]] = 1
            n = sizes[rows]
            ends = np.cumsum(n)
            at = np.arange(ends[-1]) + np.repeat(bounds[rows] - (ends - n), n)
            common = np.add.reduceat(flag[member[at]], ends - n)
            flag[member[bounds[i] : bounds[i + 1]]] = 0
            out[near] = 100 * common >= percent * (n + sizes[i] - common)
        return out

    return similar


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Every row's group of near-duplicates: doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 times the shingles they share is at least
    ``similarity_percent`` times those in either. component_id is the smallest
    doc_id reachable over links; that document is kept. A text of fewer words is
    one shingle. Null or wordless texts are linked with nothing, as are rows
    without a doc_id. Rows that repeat a doc_id count as one document, so what
    links to one links to all of them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = profiles(docs, shingle_words).checkpoint()
    classes = (rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_hash")
               .agg(F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("first"))
               .select("set_hash", "first.*").checkpoint())
    families = _families(classes, similarity_percent / 100).checkpoint()
    sizes = families.join(classes, "doc_id").groupBy("family").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(families, "doc_id")
             .join(sizes, "family"))
    found = components(_verified(_in_blocks(texts, "family", "blocks"), shingle_words, similarity_percent))
    labels = (classes.select("set_hash", F.col("doc_id").alias("node")).join(found, "node", "left")
              .select("set_hash", F.coalesce("component", "node").alias("component")).checkpoint())
    return (rows.select("doc_id", "n_shingles", "set_hash").join(labels, "set_hash", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table over shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without near-duplicates of a kept one. Rows without a doc_id stay."""
    gone = near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
