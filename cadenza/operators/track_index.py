"""Exact search for the tracks of highest score, where a score is a dot product.

The index groups tracks around pivots and knows how far each group reaches. No track
of a group can score more than its pivot does plus the length of the query times that
reach. Neighbouring groups make up a cell. A query first searches the cell that looks
best, which tells it a score that it can surely reach, and then only meets the other
cells that may hold better tracks. Tracks and queries travel in large blocks, so that
few copies of them are made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.ordering import RANK_DIGITS
from cadenza.operators.blocks import matrix
from cadenza.session import ensure_checkpoint_dir

#: Tracks that every task knows, the first of which are pivots: a fixed number, whatever the catalog's size.
SAMPLE = 4096
#: Pivots per cell as long as there are pivots enough.
PIVOTS = 32
#: Tracks per cell, and the most tracks or queries of one block.
GROUP, BLOCK = 32768, 32768
#: The most results of one block of queries, as a multiple of its size.
RESULTS = 32
#: Rows compared at a time with everything that all tasks know: few enough for the processor's cache.
ROWS = 128
#: Scores are ranked after rounding to nine places; what lies this close may still be needed.
SLACK = 2e-9


@dataclass
class TrackIndex:
    """``rows`` (track_id, vector, cell, part) and what all tasks know: a sample, each pivot's reach and cell, each cell's parts."""

    rows: DataFrame
    sample: np.ndarray
    pivots: np.ndarray
    reach: np.ndarray
    cells: np.ndarray
    parts: np.ndarray


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sizes, turned = (pivots**2).sum(axis=1), -2 * pivots.T
    some = [np.argmin(vectors[at : at + ROWS] @ turned + sizes, axis=1) for at in range(0, len(vectors), ROWS)]
    return np.concatenate(some)


def _cells(pivots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each pivot's cell: pivots are halved along their widest direction until a cell has at most ``GROUP`` tracks."""
    cells, todo, n = np.zeros(len(pivots), int), [np.arange(len(pivots))], 0
    while todo:
        some = todo.pop()
        if len(some) == 1 or sizes[some].sum() <= GROUP:
            cells[some], n = n, n + 1
            continue
        spread = np.nan_to_num(pivots[some] - pivots[some].mean(axis=0))
        some = some[np.argsort(spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1], kind="stable")]
        total = np.cumsum(sizes[some])
        half = np.clip(np.searchsorted(total, total[-1] / 2) + 1, 1, len(some) - 1)
        todo += [some[:half], some[half:]]
    return cells


def _low_hashed(tracks: DataFrame, size: int) -> DataFrame:
    """About ``2 * SAMPLE`` of the ``size`` tracks: those whose ids have the lowest hashes."""
    if size <= 2 * SAMPLE:
        return tracks
    return tracks.where(F.xxhash64("track_id") < -(1 << 63) + (1 << 65) * SAMPLE // size)


def _first_hashed(tracks: DataFrame, size: int) -> DataFrame:
    """The ``SAMPLE`` tracks whose ids have the lowest hashes."""
    # Every task sends its first rows to the driver, so those that can't be among the first of all are left out before.
    low = _low_hashed(tracks, size)
    low = low if low.count() >= min(SAMPLE, size) else tracks
    return low.orderBy(F.xxhash64("track_id"), "track_id").limit(SAMPLE)


def build_index(tracks: DataFrame, column: str) -> TrackIndex:
    """Index ``tracks`` (track_id and an array ``column``) for any number of searches."""
    spark = tracks.sparkSession
    ensure_checkpoint_dir(spark)
    tracks = tracks.select("track_id", F.col(column).alias("vector")).checkpoint()
    size = tracks.count()
    sample = matrix(_first_hashed(tracks, size).toPandas()["vector"])
    pivots = sample[: min(math.ceil(size * PIVOTS / GROUP), SAMPLE)]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                vectors = matrix(pdf["vector"])
                pivot = _nearest(vectors, pivots)
                yield pdf.assign(pivot=pivot, far=np.linalg.norm(vectors - pivots[pivot], axis=1))

    # Stored, since a pivot's reach must hold for the very rows that are searched.
    rows = tracks.mapInPandas(assign, "track_id string, vector array<double>, pivot int, far double").checkpoint()
    found = rows.groupBy("pivot").agg(F.max("far").alias("far"), F.count("*").alias("n")).toPandas()
    reach, sizes = np.full(len(pivots), -np.inf), np.zeros(len(pivots), int)
    reach[found["pivot"]], sizes[found["pivot"]] = found["far"], found["n"]
    cells = _cells(pivots, sizes)
    parts = np.ceil(np.bincount(cells, sizes) / BLOCK).astype(int)
    places = spark.createDataFrame([(i, int(c), int(parts[c])) for i, c in enumerate(cells)], "pivot int, cell int, parts int")
    part = F.pmod(F.xxhash64("track_id"), F.col("parts")).cast("int")
    rows = rows.join(F.broadcast(places), "pivot").select("track_id", "vector", "cell", part.alias("part"))
    return TrackIndex(rows, sample, pivots, reach, cells, parts)


def _with_fields(df: DataFrame, **kinds: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, *[T.StructField(name, kind) for name, kind in kinds.items()]])


def _settle(index: TrackIndex, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Queries with the cell that looks best (home) and the score that their ``k`` best tracks surely reach."""
    sample, pivots, cells, reach = index.sample, index.pivots, index.cells, index.reach

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), ROWS):
                some = pdf.iloc[start : start + ROWS]
                vectors, k = matrix(some["query"]), some["k"].to_numpy()
                at = len(sample) - np.clip(k, 1, len(sample))
                scores = vectors @ sample.T
                scores = np.partition(np.where(np.isfinite(scores), scores, -np.inf), np.unique(at), axis=1)
                sure = np.where(k > len(sample), -np.inf, scores[np.arange(len(k)), at])
                best = np.argmax(np.where(np.isneginf(reach), -np.inf, vectors @ pivots.T), axis=1)
                yield some.assign(home=cells[best], sure=sure)

    asked = queries.select(*keys, "query", F.col("k").cast("int")).where("k > 0")
    return asked.mapInPandas(settle, _with_fields(asked, home=T.IntegerType(), sure=T.DoubleType()))


def _deal(asked: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Settled queries with a ``crowd`` of bounded size, and per home the first and the number of its crowds.

    Every crowd needs its own copy of the tracks, so small neighbouring homes share one.
    """
    load = asked.groupBy("home").agg(F.greatest(F.count("*"), F.ceil(F.sum("k") / RESULTS)).alias("n")).orderBy("home").toPandas()
    first, times = (load["n"].cumsum() - load["n"]) // BLOCK, -(-load["n"] // BLOCK)
    crowds = asked.sparkSession.createDataFrame([tuple(map(int, x)) for x in zip(load["home"], first, times)], "home int, _first int, _times int")
    crowd = (F.col("_first") + F.pmod(F.xxhash64(*keys), F.col("_times"))).cast("int")
    return asked.join(F.broadcast(crowds), "home").withColumn("crowd", crowd).drop("_first", "_times"), crowds


def _route(index: TrackIndex, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Every query once per block of tracks (cell, part) that may hold one of its ``k`` best."""
    pivots, reach, parts = index.pivots, index.reach, index.parts
    order = np.argsort(index.cells, kind="stable")
    starts = np.searchsorted(index.cells[order], np.arange(len(parts)))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), ROWS):
                some = pdf.iloc[start : start + ROWS]
                vectors = matrix(some["query"])
                most = vectors @ pivots.T + np.linalg.norm(vectors, axis=1)[:, None] * reach * (1 + 1e-12)
                # What can't be compared may hold anything.
                near = ~(most < some["sure"].to_numpy()[:, None] - SLACK) & ~np.isneginf(reach)
                rows, cells = np.nonzero(np.logical_or.reduceat(near[:, order], starts, axis=1))
                times = parts[cells]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield some.iloc[np.repeat(rows, times)].assign(cell=np.repeat(cells, times), part=part)

    asked = queries if "sure" in queries.columns else _settle(index, queries, keys)
    return asked.mapInPandas(send, _with_fields(asked, cell=T.IntegerType(), part=T.IntegerType()))


def _best(at: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the tracks ``at`` some places, the ``k`` of highest score, best first; equal ones keep their order."""
    finite = np.isfinite(scores)
    at, scores = at[finite], scores[finite]
    if len(at) > k:
        near = scores >= np.partition(scores, len(at) - k)[len(at) - k] - SLACK
        at, scores = at[near], scores[near]
    order = np.argsort(-np.round(scores, RANK_DIGITS), kind="stable")[:k]
    return at[order], scores[order]


def _search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
    """One block of queries against one block of tracks: each query with the tracks found and their scores."""
    if not len(asked) or not len(given):
        return asked.iloc[:0].assign(found=pd.Series(dtype=object), scores=pd.Series(dtype=object))
    given = given.sort_values("track_id")
    vectors, ids = np.ascontiguousarray(matrix(given["vector"]).T), given["track_id"].to_numpy()
    queries, ks, least = matrix(asked["query"]), asked["k"].to_numpy(), asked["sure"].to_numpy() - SLACK
    found, scores = [], []
    space = np.empty((64, len(ids)))
    for start in range(0, len(asked), len(space)):
        some = queries[start : start + len(space)]
        tile = np.matmul(some, vectors, out=space[: len(some)])
        high = tile >= least[start : start + len(some), None]
        for row, hit, k in zip(tile, high, ks[start:]):
            at = np.flatnonzero(hit)
            at, best = _best(at, row[at], k)
            found.append(ids[at])
            scores.append(best)
    return asked.assign(found=pd.Series(found, asked.index, object), scores=pd.Series(scores, asked.index, object))


def best_tracks(index: TrackIndex, queries: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, track_id, score)``: among them, for each query, the ``k`` tracks of highest score.

    ``queries`` has the ``keys`` that name a query, ``query`` (an array) and ``k``. Highest
    means by score rounded to nine places, then by track_id. The caller ranks what
    comes back, which may be more than ``k``.
    """
    if not len(index.sample):
        kinds = T.StructType([*queries.select(*keys).schema.fields, T.StructField("track_id", T.StringType()), T.StructField("score", T.DoubleType())])
        return queries.sparkSession.createDataFrame([], kinds)
    asked = _settle(index, queries, list(keys)).checkpoint()
    asked, crowds = _deal(asked, list(keys))
    kinds = _with_fields(asked, found=T.ArrayType(T.StringType()), scores=T.ArrayType(T.DoubleType()))
    at_home = crowds.select(F.col("home").alias("cell"), F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_times") - 1)).alias("_crowd"))
    tracks = index.rows.where("part = 0").join(F.broadcast(at_home), "cell")
    found = asked.groupBy("home", "crowd").cogroup(tracks.groupBy("cell", "_crowd")).applyInPandas(_search, kinds)
    if index.parts.sum() > 1:
        found = found.checkpoint()
        reached = F.when(F.size("scores") == F.col("k"), F.greatest("sure", F.array_min("scores"))).otherwise(F.col("sure"))
        routed = _route(index, found.withColumn("sure", reached).drop("found", "scores"), list(keys)).where("cell <> home OR part > 0")
        wanted = routed.select(F.col("crowd").alias("_crowd"), "cell", "part").distinct()
        tracks = index.rows.join(F.broadcast(wanted), ["cell", "part"])  # a row per crowd and block
        more = (routed.groupBy("crowd", "cell", "part").cogroup(tracks.groupBy("_crowd", "cell", "part"))
                .applyInPandas(lambda some, given: _search(some, given).drop(columns=["cell", "part"]), kinds))
        found = found.unionByName(more)
    return found.select(*keys, F.explode(F.arrays_zip("found", "scores")).alias("_best")).select(
        *keys, F.col("_best.found").alias("track_id"), F.col("_best.scores").alias("score"))


def score_ranges(index: TrackIndex, queries: DataFrame, key: str) -> DataFrame:
    """``(key, lo, hi)``: every query's least and highest score over all tracks."""
    both = queries.select(key, "query", F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("_sign")).select(
        key, "_sign", F.transform("query", lambda x: x * F.col("_sign")).alias("query"), F.lit(1).alias("k"))
    score = F.col("score") * F.col("_sign")
    return best_tracks(index, both, key, "_sign").groupBy(key).agg(F.min(score).alias("lo"), F.max(score).alias("hi"))
