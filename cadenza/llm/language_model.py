"""Log-probability of texts under a log-bilinear neural language model.

A word's class is the word itself if it is among the most frequent, else its
first letters. The neural model predicts the class from the two before it; inside
a class, words follow their smoothed counts. Each task trains by noise-contrastive
estimation on its share of the corpus, and the parameters are averaged. For
scoring, one batch of matrix products normalises every context over all classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.language import fold
from cadenza.llm.words import hash_words, mix64, row_slices, stems, text_bytes
from cadenza.session import ensure_checkpoint_dir

#: Hash that stands for the end of a text.
END = np.uint64(0x51ED270B0A1F39C5)
CLASSES, STEM_CLASSES, STEM = 256, 64, 3
#: Most words whose counts every task holds; rarer ones are looked up by a join.
TABLE_WORDS = 1 << 20
WIDTH, NOISE, BATCH, RATE = 16, 64, 1024, 0.2


def _stem_class(stem: np.ndarray) -> np.ndarray:
    return (CLASSES - STEM_CLASSES + mix64(stem + np.uint64(1)) % np.uint64(STEM_CLASSES)).astype(np.int64)


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row range, hash and stem class of every token, and the rows' bounds; each row closes with ``END``."""
    data, offsets = text_bytes(texts)
    for a, b in row_slices(offsets):
        own = offsets[a : b + 1]
        part, own = data[own[0] : own[-1]], own - own[0]
        words, starts, bounds = hash_words(part, own)
        kinds = _stem_class(stems(part, own, starts, STEM))
        yield (a, b, np.insert(words, bounds[1:], END), np.insert(kinds, bounds[1:], 0), bounds + np.arange(b - a + 1))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: word (hash), kind (stem class), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, kinds, _ in tokens(batch.column(0)):
                found, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(kinds[first].astype(np.int32)), pa.array(n)], ["word", "kind", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, kind int, n long")
            .groupBy("word", "kind").agg(F.sum("n").alias("n")))


class Vocabulary:
    """Counts of frequent words, and the class of every token."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        rank = np.lexsort((self.words, -self.counts))
        top = rank[self.words[rank] != END][: CLASSES - STEM_CLASSES - 1]
        self.classes = np.full(len(words), -1, np.int64)
        self.classes[top] = np.arange(1, len(top) + 1)

    def look_up(self, words: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its count, or -1 if only the whole table of counts has it."""
        found, back = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, found), max(0, len(self.words) - 1))
        known = self.words[at] == found if len(self.words) else np.zeros(len(found), bool)
        counts = np.where(known, self.counts[at], -1)[back] if len(self.words) else np.full(len(words), -1)
        own = np.where(known, self.classes[at], -1)[back] if len(self.words) else counts
        return np.where(words == END, 0, np.where(own > 0, own, kinds)), counts


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the last and the last but one token; a text starts after two ends."""
    one, two = np.append(0, classes[:-1]), np.append([0, 0], classes[:-2])[: len(classes)]
    two[bounds[:-1]] = 0
    return one, two


class LogBilinear:
    """Word vectors, one matrix per context position, and a bias per class."""

    def __init__(self, share: np.ndarray, values: np.ndarray | None = None):
        self.share = share
        rng = np.random.default_rng(0)
        shapes = [(CLASSES, WIDTH), (CLASSES, WIDTH), (WIDTH, WIDTH), (WIDTH, WIDTH), (CLASSES,)]
        if values is None:
            self.parts = [(rng.normal(0, 0.1, s) if len(s) > 1 else np.log(share)).astype(np.float32) for s in shapes]
        else:
            ends = np.cumsum([int(np.prod(s)) for s in shapes])
            self.parts = [v.reshape(s).astype(np.float32) for v, s in zip(np.split(values, ends[:-1]), shapes)]
        self.steps = [np.full(p.shape, 1e-3, np.float32) for p in self.parts]

    def train(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation: tell each true class from noise drawn by frequency."""
        context, output, near, far, bias = self.parts
        noise = rng.choice(CLASSES, NOISE, p=self.share)
        guess = context[one] @ near + context[two] @ far
        odds = np.log(NOISE * self.share).astype(np.float32)
        true = 1 / (1 + np.exp(odds[target] - bias[target] - (guess * output[target]).sum(axis=1))) - 1
        false = 1 / (1 + np.exp(odds[noise] - bias[noise] - guess @ output[noise].T))
        pull = true[:, None] * output[target] + false @ output[noise]
        grads = [np.zeros_like(p) for p in self.parts]
        _add(grads[0], one, pull @ near.T)
        _add(grads[0], two, pull @ far.T)
        _add(grads[1], target, true[:, None] * guess)
        np.add.at(grads[1], noise, false.T @ guess)
        grads[2], grads[3] = context[one].T @ pull, context[two].T @ pull
        grads[4] += np.bincount(target, true, CLASSES) + np.bincount(noise, false.sum(axis=0), CLASSES)
        for part, grad, step in zip(self.parts, grads, self.steps):
            grad /= len(target)
            step += grad**2
            part -= RATE * grad / np.sqrt(step)

    def log_probabilities(self) -> np.ndarray:
        """log10 P(class | last, last but one) for every context, normalised over all classes."""
        context, output, near, far, bias = self.parts
        out = np.empty((CLASSES, CLASSES, CLASSES), np.float32)
        for one in range(CLASSES):
            scores = (context[one] @ near + context @ far) @ output.T + bias
            scores -= scores.max(axis=1, keepdims=True)
            out[one] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
        return out


def _add(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    order = np.argsort(at.astype(np.uint16), kind="stable")
    own = at[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    total[own[first]] += np.add.reduceat(rows[order], first, axis=0)


def fit(docs: DataFrame, vocabulary, share: np.ndarray) -> LogBilinear:
    """Trains on every token of every text; averages what the tasks learnt, weighted by their tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear(share), np.random.default_rng(1), 0
        for batch in batches:
            for _, _, words, kinds, bounds in tokens(batch.column(0)):
                classes, _ = vocabulary.value.look_up(words, kinds)
                one, two = _contexts(classes, bounds)
                order = rng.permutation(len(classes))
                for at in range(0, len(order), BATCH):
                    own = order[at : at + BATCH]
                    model.train(one[own], two[own], classes[own], rng)
                seen += len(classes)
        if seen:
            values = np.concatenate([p.ravel() for p in model.parts]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))],
                                             ["i", "value", "weight"])

    found = (docs.select(F.col("text").cast("string")).mapInArrow(learn, "i long, value double, weight long")
             .groupBy("i").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow().sort_by("i"))
    return LogBilinear(share, found["value"].to_numpy() if len(found) else None)


_tables: dict = {}


def log_likelihoods(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every text after learning from ``training``: the columns of ``docs`` but text, and

    n_tokens and n_known (tokens seen in training; the end of a text is a token),
    train_tokens, base_score (log10 probability under add-one word frequencies)
    and score (log10 probability under the neural model). A null text is empty and
    has one token. Without any training text all scores come from smoothing alone.
    Input columns named like these results are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    ensure_checkpoint_dir(spark)
    counts = word_counts(training).checkpoint()
    sizes = {r.scale: r.words for r in counts.groupBy(F.floor(F.log2("n")).alias("scale")).agg(F.count("*").alias("words")).collect()}
    scale = max(sizes, default=0) + 1
    while scale > 0 and sum(n for s, n in sizes.items() if s >= scale - 1) <= TABLE_WORDS:
        scale -= 1
    held = (F.col("n") >= 2**scale) | (F.col("word") == int(END.astype(np.int64)))
    table = counts.where(held).select("word", "n").toArrow()
    words = Vocabulary(table["word"].to_numpy().astype(np.int64).view(np.uint64), table["n"].to_numpy().astype(np.int64))
    kinds = {r.kind: (r.n, r.words) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    total, distinct = sum(n for n, _ in kinds.values()), sum(w for _, w in kinds.values())

    # Tokens and distinct words of each class: whole words leave their stem's class.
    tokens_in, words_in = np.zeros(CLASSES), np.zeros(CLASSES)
    for kind, (n, own) in kinds.items():
        tokens_in[kind], words_in[kind] = n, own
    top = np.flatnonzero(words.classes > 0)
    moved = {r.word: r.kind for r in counts.where(F.col("word").isin(words.words[top].view(np.int64).tolist())).select("word", "kind").collect()}
    for i in top:
        kind = moved[int(words.words[i].view(np.int64))]
        tokens_in[kind] -= words.counts[i]
        words_in[kind] -= 1
        tokens_in[words.classes[i]] = words.counts[i]
    share = (tokens_in + 1) / (tokens_in + 1).sum()
    inside = np.log10(tokens_in + words_in + 1)
    shared = spark.sparkContext.broadcast(words)
    model = spark.sparkContext.broadcast(fit(training, shared, share))

    text_at, names = docs.columns.index("text"), [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model.value.share is not _tables.get("share"):
            _tables.update(share=model.value.share, chances=model.value.log_probabilities())
        chances = _tables["chances"]
        for batch in batches:
            for a, b, own, kind, bounds in tokens(batch.column(text_at)):
                classes, n = shared.value.look_up(own, kind)
                one, two = _contexts(classes, bounds)
                stem = classes >= CLASSES - STEM_CLASSES
                logs = np.log10(np.maximum(n, 0) + 1)
                chance = chances[one, two, classes] + np.where(stem, logs - inside[classes], 0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in ((n > 0).astype(np.int64), logs, chance)]
                rare = n < 0
                ends = np.append(0, np.cumsum(rare))[bounds].astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(own[rare].view(np.int64)))
                kept = [c.slice(a, b - a) for i, c in enumerate(batch.columns) if i != text_at]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(sums[0]), pa.array(np.diff(bounds)), pa.array(sums[1]), pa.array(sums[2].astype(float)), lists],
                    [*names, "_known", "_tokens", "_base", "_score", "_rare"])

    schema = docs.drop("text").select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("_known", "long"), ("_tokens", "long"), ("_base", "double"), ("_score", "double"), ("_rare", "array<long>"))]).schema
    scored = docs.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts.where(~held), "word")
            .groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_logs")))
    logs = F.coalesce("_logs", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *[f"`{c}`" for c in names], F.col("_tokens").alias("n_tokens"), (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + logs - F.col("_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("_score") + logs).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; the third of seven folds is held out of the training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    return log_likelihoods(docs, docs.where("NOT held_out"))
