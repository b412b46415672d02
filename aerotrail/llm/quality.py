"""Quality classifier: random-indexing word vectors, pooled per document, scored by a small network.

1. Random indexing. Every word has a fixed sparse random index vector, and its
   word vector is the sum of its neighbours' index vectors over the whole
   corpus. Words are hashed to a fixed number of slots, so what a task sends on
   and what reaches the driver has a fixed size however large the corpus is.
2. Pooling. A document is the mean of its word vectors, the mean product of
   adjacent ones (which tells repetition from prose), and its length.
3. A two-layer network is fitted with numpy on a bounded sample of labelled
   documents. A temperature fitted on a part of the sample that the network
   did not see calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrail.llm.common import fresh_name, send_library
from aerotrail.llm.words import in_pieces, split_words

SLOTS = 1 << 15
WIDTH = 24
NONZEROS = 2
FEATURES = 2 * WIDTH + 1
SAMPLE_DOCUMENTS = 20_000


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of each slot's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (SLOTS, NONZEROS)), rng.choice([-1.0, 1.0], (SLOTS, NONZEROS))


def slots_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, marks=True)
    return (words.hashes & np.uint64(SLOTS - 1)).astype(np.int64), words.text_starts


def _context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    places, signs = index_vectors()
    total = np.zeros(SLOTS * WIDTH)
    for batch in batches:
        for _, texts in in_pieces(batch["text"].fillna("")):
            slots, starts = slots_of(texts)
            inside = np.ones(max(len(slots) - 1, 0), bool)
            cuts = starts[1:-1]
            inside[cuts[(cuts > 0) & (cuts < len(slots))] - 1] = False
            left, right = slots[:-1][inside], slots[1:][inside]
            for word, near in ((left, right), (right, left)):
                for k in range(NONZEROS):
                    total += np.bincount(word * WIDTH + places[near, k], signs[near, k], SLOTS * WIDTH)
    table = total.reshape(SLOTS, WIDTH)
    used = np.flatnonzero(table.any(axis=1))
    if len(used):
        yield pd.DataFrame(table[used], columns=[f"v{i}" for i in range(WIDTH)]).assign(slot=used)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector per slot from all texts: its own index vector and the direction of its summed contexts."""
    send_library(docs.sparkSession)
    names = [f"v{i}" for i in range(WIDTH)]
    schema = T.StructType([*(T.StructField(n, T.DoubleType()) for n in names), T.StructField("slot", T.LongType())])
    sums = (
        docs.select(F.col(text).cast("string").alias("text"))
        .mapInPandas(_context_sums, schema)
        .groupBy("slot")
        .agg(*(F.sum(n).cast("float").alias(n) for n in names))
        .toPandas()
    )
    context = np.zeros((SLOTS, WIDTH))
    context[sums["slot"].to_numpy(int)] = sums[names].to_numpy(float)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    places, signs = index_vectors()
    own = np.zeros((SLOTS, WIDTH))
    np.add.at(own, (np.arange(SLOTS)[:, None], places), signs)
    return (context / np.maximum(length, 1e-9) + own).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """The features of each text; a text without words gets zeros."""
    slots, starts = slots_of(texts)
    counts = np.diff(starts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if not len(slots):
        return out
    full = np.flatnonzero(counts)
    each = vectors[slots]
    product = np.zeros_like(each)
    np.multiply(each[:-1], each[1:], out=product[:-1])
    product[starts[1:][full] - 1] = 0
    n = counts[full, None]
    out[full, :WIDTH] = np.add.reduceat(each, starts[:-1][full], axis=0) / n
    out[full, WIDTH : 2 * WIDTH] = np.add.reduceat(product, starts[:-1][full], axis=0) / np.maximum(n - 1, 1)
    out[full, -1] = np.log1p(counts[full])
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return np.tanh(x @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, units: int = 24, steps: int = 1500) -> QualityModel:
    """Fit on four fifths of the rows by Adam with weight decay, calibrate on the rest.

    Without rows the model answers 0.5; with labels of one kind only, nearly that label.
    """
    rng = np.random.default_rng(5)
    if not len(y):
        x, y = np.zeros((1, FEATURES)), np.array([0.5])
    order = rng.permutation(len(y))
    held = order[: len(y) // 5]
    used = order[len(y) // 5 :]
    mean, scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-3
    z, t = (x[used] - mean) / scale, y[used]
    weights = [rng.normal(0, FEATURES**-0.5, (FEATURES, units)), np.zeros(units), np.zeros(units), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(t), min(len(t), 512))
        a = np.tanh(z[rows] @ weights[0] + weights[1])
        wrong = (1 / (1 + np.exp(-(a @ weights[2] + weights[3][0]))) - t[rows]) / len(rows)
        back = np.outer(wrong, weights[2]) * (1 - a * a)
        slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), a.T @ wrong + 1e-4 * weights[2], np.array([wrong.sum()])]
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if len(held):
        logits = model.logits(x[held])
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda c: _loss(logits / c, y[held])))
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> QualityModel:
    """Learn from ``labels`` (1 good, 0 bad) of at most ``sample_documents`` documents, chosen by a hash of their id.

    Word vectors come from every text. Labels that are null, or whose id is null
    or in no document, teach nothing.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs, text)
    sent = spark.sparkContext.broadcast(vectors)
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y"))
        .where(F.col("id").isNotNull() & F.col("y").isin(0.0, 1.0))
        .orderBy(F.xxhash64("id", F.lit(3)), "id", "y")
        .limit(sample_documents)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in in_pieces(batch["text"].fillna("")):
                x = pooled(texts, sent.value).astype(float)
                yield pd.DataFrame({"x": list(x), "y": batch["y"].iloc[first : first + len(texts)].to_numpy()})

    rows = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
        .join(F.broadcast(chosen), "id")  # at most sample_documents ids
        .mapInPandas(features, "x array<double>, y double")
        .limit(2 * sample_documents)
        .toPandas()
    )
    rows = rows.iloc[np.lexsort([*np.stack([*rows["x"]]).T, rows["y"]])] if len(rows) else rows
    x = np.stack([*rows["x"]]) if len(rows) else np.zeros((0, FEATURES))
    return fit_network(x, rows["y"].to_numpy(float), vectors)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good; a null text counts as empty.

    An input column that is named like ``score`` is replaced.
    """
    send_library(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [sent.value.probabilities(pooled(t, sent.value.vectors)) for _, t in in_pieces(batch.fillna(""))]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score, probability(F.col(text).cast("string")))


def held_out_fold(doc_id: Column) -> Column:
    """The quarter of all documents that labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """Score every document with a model that never saw the held-out fold's labels."""
    model = fit_quality(docs, labels.where(~held_out_fold(F.col("doc_id"))))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= keep_from).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = 0.7) -> DataFrame:
    """The documents that score at least ``keep_from``, with their columns as they were."""
    model = fit_quality(docs, labels.where(~held_out_fold(F.col("doc_id"))))
    score = fresh_name("score", docs.columns)
    return score_quality(docs, model, score=score).where(F.col(score) >= keep_from).drop(score)
