"""Language of a text by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularised-leader under an elastic-net
penalty, which leaves most of them zero; a temperature fitted on texts kept
apart then makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAMS = 1 << 16
ORDERS = (1, 2, 3)
#: At most about this many labelled texts train the weights; the n-gram statistics use all of them.
SAMPLE = 4000
#: Each language has about this many of them, or all it has, however rare it is.
LEAST = 50
#: Characters that are spread out to n-grams at once.
SPAN = 1 << 20
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.5, 1.0, 0.02, 0.05


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashed character n-grams of a whole text, in pieces of bounded length."""
    for at in range(0, len(text), SPAN):
        part = text[at : at + SPAN + max(ORDERS) - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        for order in ORDERS:
            key = np.full(max(0, len(codes) - order + 1), order, np.uint32)
            for k in range(order):
                key = (key ^ codes[k : k + len(key)]) * np.uint32(0x9E3779B1)
            yield (key[:SPAN] >> np.uint32(16)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each n-gram occurs, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(GRAMS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                there = np.zeros(GRAMS + 1, bool)
                there[GRAMS] = True
                for part in grams(text.as_py() or ""):
                    there[part] = True
                seen += there
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["gram", "texts"])

    table = (docs.select("text").mapInArrow(count, "gram long, texts long")
             .groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow())
    out = np.zeros(GRAMS + 1, np.int64)
    out[table["gram"].to_numpy()] = table["texts"].to_numpy()
    return out[:GRAMS], int(out[GRAMS])


class LanguageModel:
    """Weights per n-gram and language, with the inverse document frequencies folded in."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for part in grams(text):
            total += np.bincount(part, minlength=GRAMS) @ self.weights if len(part) > GRAMS else self.weights[part].sum(axis=0)
            n += len(part)
        chance = _softmax((total / n + self.bias) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _ftrl(rows: list, truth: np.ndarray, idf: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (n-grams and a bias row by classes) after per-coordinate follow-the-regularised-leader steps."""
    z, n = np.zeros((GRAMS + 1, classes)), np.zeros((GRAMS + 1, classes))

    def leader(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= L1, 0, (np.sign(own) * L1 - own) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            at, share = rows[i]
            at, x = np.append(at, GRAMS), np.append(share * idf[at] * 100, 1.0)
            w = leader(at)
            slope = x[:, None] * (_softmax(x @ w) - (np.arange(classes) == truth[i]))
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    every = leader(np.arange(GRAMS + 1))
    return every[:GRAMS] * idf[:, None] * 100, every[GRAMS]


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learns from texts whose lang is known.

    All of them give the document frequencies; about ``sample`` of them, by a
    hash of the text, train the weights, a fifth of these only the temperature.
    Languages have their share of the sample, but at least ``LEAST`` texts if there are as many,
    so each is learned. Copies of a text count once there, and the sample stays as small as that.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    seen, texts = document_frequencies(docs)
    idf = np.log((1 + texts) / (1 + seen))
    sizes = {r.lang: r.texts for r in docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    shares = [(lang, max(1, n), max(LEAST, sample * n // max(1, sum(sizes.values())))) for lang, n in sizes.items()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, texts long, share long")
    # One row per language, each of which has a column of weights in the driver anyway.
    chosen = docs.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.col("texts")) < F.col("share")).select("text", "lang").distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                counts = np.zeros(GRAMS, np.int64)
                for part in grams(text.as_py()):
                    counts += np.bincount(part, minlength=GRAMS)
                at = np.flatnonzero(counts)
                found.append((at.astype("<i4").tobytes(), (counts[at] / max(1, counts.sum())).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(1), *[pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)]],
                                             ["lang", "at", "share"])

    rows = chosen.mapInArrow(extract, "lang string, at binary, share binary").toArrow().sort_by([("lang", "ascending"), ("at", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0)), np.zeros(0))
    truth = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    points = [(np.frombuffer(a.as_py(), "<i4").astype(np.int64), np.frombuffer(s.as_py(), "<f4").astype(float))
              for a, s in zip(rows["at"], rows["share"])]
    # Counted within each language, so that none is left to the temperature alone.
    apart = (np.arange(len(points)) - np.searchsorted(truth, truth)) % 5 == 4
    weights, bias = _ftrl([p for p, out in zip(points, apart) if not out], truth[~apart], idf, len(languages))
    temperature = 1.0
    if apart.any():
        scores = np.array([s @ weights[a] + bias for (a, s), out in zip(points, apart) if out])
        grid = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(scores / t)[np.arange(len(scores)), truth[apart]] + 1e-12).mean() for t in grid]
        temperature = float(grid[int(np.argmin(loss))])
    return LanguageModel(languages, weights, bias, temperature)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row from its text alone: doc_id, lang_pred, score (0 to 1).

    A null text, or one without letters, gives ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def fold(doc_id: str, folds: int) -> Column:
    """Fixed fold of a document: the checksum of its id as text, modulo the number of folds."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the second of three folds is held out of the training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs.where(fold("doc_id", 3) != 1))
    return identify(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
