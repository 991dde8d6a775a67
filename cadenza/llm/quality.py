"""Document quality by ordinal cumulative-link regression on graded ratings.

One weight per hashed feature places a document on a line; ordered thresholds
cut the line into grades. The same weights thus serve every grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.words import SLICE, SYMBOLS, TERMS, hash_words, mix64, row_slices, stems, text_bytes

#: Grades of a rated document.
TOXIC, POOR, GOOD = 0, 1, 2
FEATURES = 1 << 18
#: At most about this many rated documents are used to fit the weights.
SAMPLE = 16_000
#: Leading bytes of a term that form a feature of their own; repetitions in a row that count as a run.
STEM, RUN = 4, 4
#: Features in fewer rated documents than this have no weight.
MIN_DOCUMENTS = 4
MIN_TAIL = 0.5
STEPS, BATCH, RATE, SHRINK = 600, 256, 0.1, 1e-3


def _feature(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) % np.uint64(FEATURES)).astype(np.int64)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, then the row and number of each distinct feature of a text.

    Features are hashed: terms, their first bytes, runs of symbols, and whether a term is repeated at once and again.
    """
    data, offsets = text_bytes(texts)
    for a, b in row_slices(offsets, SLICE):
        own = offsets[a : b + 1]
        part, own = data[own[0] : own[-1]], own - own[0]
        keys = []
        for kind in (TERMS, SYMBOLS):
            words, starts, bounds = hash_words(part, own, kind)
            row = np.repeat(np.arange(b - a), np.diff(bounds)) * FEATURES
            keys.append(row + _feature(words + np.uint64(len(keys))))
            if kind is TERMS:
                keys.append(row + _feature(stems(part, own, starts, STEM, TERMS)))
                if len(words) > RUN:
                    same = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
                    run = np.lib.stride_tricks.sliding_window_view(same, RUN).all(axis=1)
                    keys.append(row[: len(run)][run] + _feature(np.array([RUN], np.uint64)))
        keys = np.unique(np.concatenate(keys))
        yield a, b, keys // FEATURES, keys % FEATURES


class GradeModel:
    """Shared feature weights and ordered thresholds: P(grade > k) = sigmoid(score - threshold k)."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, texts: pa.Array) -> np.ndarray:
        """Per row, the probability of each grade beyond the lowest: P(grade > 0), P(grade > 1), ..."""
        score = np.zeros(len(texts))
        for a, b, row, feature in features(texts):
            score[a:b] = np.bincount(row, self.weights[feature], b - a)
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int) -> GradeModel:
    """Maximum likelihood by mini-batches with a step size per weight; small weights shrink to zero."""
    used = np.bincount(np.concatenate(rows), minlength=FEATURES) >= MIN_DOCUMENTS
    rows = [r[used[r]] for r in rows]
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    share = np.array([(grades > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)
    rng = np.random.default_rng(0)
    for _ in range(-(-STEPS * BATCH // len(rows))):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            n = np.array([len(rows[i]) for i in own])
            feature, row = np.concatenate([rows[i] for i in own]), np.repeat(np.arange(len(own)), n)
            score = np.bincount(row, weights[feature], len(own))
            # With F(k) = P(grade > k), a grade's likelihood is F(grade - 1) - F(grade), F(-1) = 1, F(last) = 0.
            f = np.hstack([np.ones((len(own), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(own), 1))])
            y, i = grades[own], np.arange(len(own))
            chance = np.maximum(f[i, y] - f[i, y + 1], 1e-9)
            slope = f * (1 - f)
            pull = (slope[i, y] - slope[i, y + 1]) / chance
            step = np.bincount(feature, pull[row], FEATURES) / len(own)
            seen += step**2
            weights += RATE * step / np.sqrt(seen)
            weights = np.sign(weights) * np.maximum(np.abs(weights) - SHRINK * RATE / np.sqrt(seen), 0)
            for k in range(levels - 1):
                gain = ((y == k) * slope[:, k + 1] - (y == k + 1) * slope[:, k + 1]) / chance
                thresholds[k] += 0.5 * gain.mean()
            thresholds.sort()
    return GradeModel(weights, thresholds)


def fit_grades(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Learns grades from rated documents: toxic, else poor, else good.

    Of more than ``sample`` ratings, a share chosen by a hash of doc_id is used.
    Ratings without a quality or a document do not count, and repeated ones count once. Without any, every
    document gets the top grade.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    rated = labels.select(F.col("doc_id").cast("long"), grade.alias("grade")).where("grade IS NOT NULL AND doc_id IS NOT NULL").distinct()
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rated.count()))) < sample)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id").distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [f for a, b, row, feature in features(batch.column(0))
                    for f in np.split(feature, np.searchsorted(row, np.arange(1, b - a)))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([r.astype("<i4").tobytes() for r in rows], pa.binary())],
                                             ["grade", "features"])

    found = texts.select("text", "grade").mapInArrow(extract, "grade int, features binary").toArrow().sort_by([("grade", "ascending"), ("features", "ascending")])
    if not len(found):
        return GradeModel(np.zeros(FEATURES), np.array([-30.0, -29.0]))
    rows = [np.frombuffer(f.as_py(), "<i4") for f in found["features"]]
    return fit(rows, found["grade"].to_numpy(), GOOD + 1)


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The documents with expected_grade (0 toxic to 2 good) and p_good, the probability of the top grade.

    A null or empty text has no feature and gets what the thresholds alone give. Columns
    of the documents that have one of these two names are replaced.
    """
    docs = docs.drop("expected_grade", "p_good")
    shared, text_at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.above(batch.column(text_at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                                             [*batch.schema.names, "_grade", "_good"])

    out = docs.mapInArrow(grade, docs.select("*", F.lit(0.0).alias("_grade"), F.lit(0.0).alias("_good")).schema)
    return out.withColumnsRenamed({"_grade": "expected_grade", "_good": "p_good"})


def good_documents(docs: DataFrame, labels: DataFrame, min_tail: float = MIN_TAIL) -> DataFrame:
    """The documents, all columns as they are, whose probability of the top grade reaches ``min_tail``."""
    rows = docs.select("text", F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    return graded(rows, fit_grades(docs, labels)).where(F.col("p_good") >= min_tail).select("row.*")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade of every document of the documents table: doc_id, expected_grade, p_good, kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_grades(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return graded(docs, model).select("doc_id", "expected_grade", "p_good", (F.col("p_good") >= MIN_TAIL).alias("kept"))
